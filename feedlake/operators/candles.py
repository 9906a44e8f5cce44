"""Candles and trade aggregates over normalized trades.

Windows are half-open UTC intervals aligned to the epoch.  Open and close
are the first and last trade by ``(event_ts, seq)``; ``min_by``/``max_by``
keep one running candidate per group, so the aggregate is partial before
its shuffle and works the same on a stream with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas

INTERVALS = {"1m": "1 minute", "5m": "5 minutes", "15m": "15 minutes", "1h": "1 hour", "1d": "1 day"}


def _ohlcv(order):
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").cast(schemas.VOLUME).alias("volume"),
        F.count(F.lit(1)).alias("n"),
    ]


def candle_build(trades: DataFrame, interval: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """OHLCV per provider, symbol and ``interval`` window; empty windows give no row.

    With ``watermark`` (streams) a window is emitted once the watermark
    passes its end; trades behind the watermark are dropped there and kept
    by the raw archive for a batch rebuild.
    """
    if watermark is not None:
        trades = trades.withWatermark("event_ts", watermark)
    order = F.struct("event_ts", "seq")
    grouped = trades.groupBy("provider", "symbol", F.window("event_ts", interval).alias("_w"))
    return grouped.agg(*_ohlcv(order)).select(
        "provider", "symbol", F.col("_w.start").alias("start_ts"), F.col("_w.end").alias("end_ts"),
        "open", "high", "low", "close", "volume", "n")


def candle_parts(trades: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Candles of some of the trades, with ``first_at`` and ``last_at``, so that :func:`candle_fold` can put them together."""
    order = F.struct("event_ts", "seq")
    grouped = trades.groupBy("provider", "symbol", F.window("event_ts", interval).alias("_w"))
    return grouped.agg(*_ohlcv(order), F.min(order).alias("first_at"), F.max(order).alias("last_at")).select(
        "provider", "symbol", F.col("_w.start").alias("start_ts"), F.col("_w.end").alias("end_ts"),
        "open", "high", "low", "close", "volume", "n", "first_at", "last_at")


def candle_fold(parts: DataFrame, *more) -> DataFrame:
    """One row per window from :func:`candle_parts` of separate trades, with ``more`` aggregates."""
    return parts.groupBy("provider", "symbol", "start_ts", "end_ts").agg(
        F.min_by("open", "first_at").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last_at").alias("close"), F.sum("volume").cast(schemas.VOLUME).alias("volume"),
        F.sum("n").cast("bigint").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *more)


def candle_rollup(candles: DataFrame, interval: str) -> DataFrame:
    """Coarser candles from finer ones: first open, last close, max high, min low, summed volume and count.

    Exact whenever ``interval`` is a multiple of the finer width, since
    every fine window then lies inside one coarse window.
    """
    grouped = candles.groupBy("provider", "symbol", F.window("start_ts", interval).alias("_w"))
    return grouped.agg(
        F.min_by("open", "start_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "start_ts").alias("close"), F.sum("volume").cast(schemas.VOLUME).alias("volume"),
        F.sum("n").cast("bigint").alias("n"),
    ).select("provider", "symbol", F.col("_w.start").alias("start_ts"), F.col("_w.end").alias("end_ts"),
             "open", "high", "low", "close", "volume", "n")


def candle_multi_interval(trades: DataFrame, intervals: dict[str, str] = INTERVALS) -> DataFrame:
    """Candles at several intervals in one table, tagged by ``interval``.

    Trades are aggregated once, into the first (finest) interval; the
    others are rolled up from those candles, which the intervals must divide.
    """
    labels = list(intervals)
    finest = candle_build(trades, intervals[labels[0]])
    cols = ["provider", "symbol", "start_ts", "open", "high", "low", "close", "volume", "n"]
    out = finest.select(F.lit(labels[0]).alias("interval"), *cols)
    for label in labels[1:]:
        out = out.unionByName(candle_rollup(finest, intervals[label]).select(F.lit(label).alias("interval"), *cols))
    return out


def trade_volume_daily(trades: DataFrame) -> DataFrame:
    return (trades.groupBy("provider", "symbol", F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("qty").cast(schemas.VOLUME).alias("volume"),
                 F.sum(F.col("price").cast("double") * F.col("qty").cast("double")).alias("notional"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def trade_vwap_hourly(trades: DataFrame) -> DataFrame:
    notional = F.sum(F.col("price").cast("double") * F.col("qty").cast("double"))
    qty_sum = F.sum("qty").cast(schemas.VOLUME)
    return (trades.groupBy("provider", "symbol", F.date_trunc("hour", "event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trades"), qty_sum.alias("qty_sum"), notional.alias("_notional"))
            .withColumn("vwap", F.when(F.col("qty_sum") != 0, F.col("_notional") / F.col("qty_sum").cast("double")))
            .drop("_notional"))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile quantity per symbol.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    ``1/accuracy``), so no symbol's trades are gathered in one place; groups
    smaller than the summary are exact.
    """
    q = F.percentile_approx(F.col("qty").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (trades.groupBy("provider", "symbol")
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("provider", "symbol", "trades", F.col("_q")[0].alias("q50"),
                    F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


def normalized_union(trades: DataFrame, book_levels: DataFrame, candles: DataFrame) -> DataFrame:
    """Trades, book levels and candles as one tagged table, one nullable struct per kind."""
    null = F.lit(None)
    trade_t = "struct<seq:bigint,price:decimal(28,10),qty:decimal(28,10)>"
    book_t = "struct<seq:bigint,item:int,side:string,pos:int,price:double,qty:double,checksum:bigint>"
    candle_t = ("struct<open:decimal(28,10),high:decimal(28,10),low:decimal(28,10),close:decimal(28,10),"
                "volume:decimal(38,10),n:bigint>")
    t = trades.select(F.lit("trade").alias("kind"), "provider", "symbol", F.col("event_ts").alias("ts"),
                      F.struct("seq", "price", "qty").alias("trade"),
                      null.cast(book_t).alias("book"), null.cast(candle_t).alias("candle"))
    b = book_levels.select(F.lit("book").alias("kind"), "provider", "symbol", F.col("event_ts").alias("ts"),
                           null.cast(trade_t).alias("trade"),
                           F.struct("seq", "item", "side", "pos", "price", "qty", "checksum").alias("book"),
                           null.cast(candle_t).alias("candle"))
    c = candles.select(F.lit("candle").alias("kind"), "provider", "symbol", F.col("start_ts").alias("ts"),
                       null.cast(trade_t).alias("trade"), null.cast(book_t).alias("book"),
                       F.struct("open", "high", "low", "close", "volume", "n").alias("candle"))
    return t.unionByName(b).unionByName(c)
