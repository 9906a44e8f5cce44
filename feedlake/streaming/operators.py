"""Streaming operators.  Each takes a streaming DataFrame and returns one.

Exactly-once results rely on the checkpoint: deduplication and aggregate
state live in the state store (RocksDB, see the runner), and
sinks either commit files through the file sink log or replace their
micro-batch on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import lifecycle as lc

KEY = schemas.FEED_KEY


def distinct_text_stream(frames: DataFrame) -> DataFrame:
    """Text frames, each ``(provider, symbol, feed_type, seq)`` once across all micro-batches."""
    return frames.where(F.col("frame_kind") == "text").dropDuplicates(schemas.FRAME_ID)


def distinct_trade_stream(trades: DataFrame) -> DataFrame:
    """Each normalized trade once across all micro-batches.  The state holds trades, not their payloads."""
    return trades.select("provider", "symbol", "seq", "event_ts", "price", "qty").dropDuplicates()


def messages_total_stream(frames: DataFrame) -> DataFrame:
    """Running count of distinct text frames per key (update mode)."""
    return distinct_text_stream(frames).groupBy(*KEY).agg(F.count(F.lit(1)).alias("messages"))


def feed_up_stream(lines: DataFrame) -> DataFrame:
    """Latest state-changing event per key by ``(ts, log_file, line_no)``, whatever the arrival order.

    ``max_by`` is unaffected by repeated lines, so no deduplication state is kept.
    """
    events = lc.lifecycle_events(lines, distinct=False)
    state = events.withColumn("_up", lc.up_value()).where(F.col("_up").isNotNull())
    return (state.groupBy(*KEY)
            .agg(F.max_by("_up", F.struct(*lc.ORDER)).cast("int").alias("up")))


def latest_ticker_stream(tickers: DataFrame) -> DataFrame:
    """Per (provider, item symbol): values of the newest item and the count of items (update mode)."""
    order = F.struct("event_ts", "recv_ts", "feed_symbol", "seq", "item")
    values = F.struct("event_ts", "bid", "ask", "last", "volume", "vwap")
    return (tickers.groupBy("provider", "symbol")
            .agg(F.max_by(values, order).alias("_v"), F.max(order).alias("_order"),
                 F.count(F.lit(1)).alias("updates"))
            .select("provider", "symbol", "_v.event_ts", "_v.bid", "_v.ask", "_v.last", "_v.volume", "_v.vwap",
                    "updates"))
