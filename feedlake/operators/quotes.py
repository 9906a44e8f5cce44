"""Quotes in force at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.intervals import nearest_mark


def with_quotes(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """``rows`` with ``quote_ts``, ``bid`` and ``ask`` of the newest ticker item of their provider and symbol.

    Only items that had arrived by the row's ``recv_ts`` count, however old; without one the three are null.
    """
    quote = F.struct("feed_symbol", "seq", "item", F.col("recv_ts").alias("quote_ts"), "bid", "ask")
    quotes = tickers.select("provider", "symbol", "recv_ts", quote.alias("mark"))
    return nearest_mark(rows, quotes, ["provider", "symbol"], ["recv_ts"]).select("*", "mark.quote_ts", "mark.bid", "mark.ask").drop("mark")


def trades_with_quotes(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each trade with the quote in force when it arrived.

    ``side`` is ``buy`` at or above the ask, ``sell`` at or below the bid,
    else null; a trade without a quote stays.
    """
    price = F.col("price").cast("double")
    side = F.when(price >= F.col("ask"), "buy").when(price <= F.col("bid"), "sell")
    return (with_quotes(trades.select("provider", "symbol", "seq", "recv_ts", "price", "qty"), tickers)
            .withColumn("side", side))


def backtest_panel(candles: DataFrame, tickers: DataFrame, interval: str) -> DataFrame:
    """Candles of all symbols on one gap-free grid of windows, each with the last quote that arrived inside or before it.

    The grid runs from the earliest to the latest candle of any symbol.  A
    window without trades repeats the close before it, null if there is none.
    ``candles`` is read several times, so pass a stored table.
    """
    key, step = ["provider", "symbol"], F.expr(f"INTERVAL {interval}")
    ends = candles.agg(F.unix_micros(F.min("start_ts")), F.unix_micros(F.max("start_ts"))).first()
    first, last = (F.timestamp_micros(F.lit(end).cast("bigint")) for end in ends)
    grid = candles.select(*key).distinct().select(*key, F.explode(F.sequence(first, last, step)).alias("start_ts"))
    # One row per window of the time span, whatever the number of trades.
    so_far = Window.partitionBy(*key).orderBy("start_ts")
    filled = (grid.join(candles.drop("end_ts"), [*key, "start_ts"], "left")
              .withColumn("end_ts", F.col("start_ts") + step)
              .withColumn("close", F.last("close", ignorenulls=True).over(so_far))
              .withColumns({name: F.coalesce(name, "close") for name in ("open", "high", "low")})
              .withColumns({name: F.coalesce(name, F.lit(0).cast(candles.schema[name].dataType)) for name in ("volume", "n")})
              .withColumn("recv_ts", F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")))
    return with_quotes(filled, tickers).select(*key, "start_ts", "end_ts", "open", "high", "low", "close", "volume", "n",
                                               "quote_ts", "bid", "ask")
