"""Feed counters and activity profiles computed from captured frames.

All of them are grouped aggregates whose partial (map-side) step runs
before the shuffle, so a hot feed key costs one row per task, not one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas


def batch_threshold(capacity: int, trigger: float) -> int:
    """Messages per full buffer: ``max(1, trunc(f32(capacity) * f32(trigger)))``.

    The collector multiplies 32-bit floats, so 100 x 0.29 gives 29 where
    doubles would give 28.  Capacity must be above 0 and trigger within [0, 1].
    """
    if isinstance(capacity, bool) or int(capacity) != capacity or capacity <= 0:
        raise ValueError(f"capacity must be an integer above 0, got {capacity!r}")
    if trigger is None or math.isnan(trigger) or not 0.0 <= trigger <= 1.0:
        raise ValueError(f"trigger must lie within 0 and 1, got {trigger!r}")
    product = np.float32(capacity) * np.float32(trigger)
    return max(1, int(np.trunc(np.float32(product))))


def messages_total(text: DataFrame) -> DataFrame:
    """Text messages per feed key; ``text`` holds distinct text frames."""
    return text.groupBy(*schemas.FEED_KEY).agg(F.count(F.lit(1)).alias("messages"))


def buffer_swaps_total(text: DataFrame, capacity: int = 1000, trigger: float = 0.8) -> DataFrame:
    """Full buffer batches per feed key: ``floor(messages / T)``."""
    t = batch_threshold(capacity, trigger)
    return messages_total(text).withColumn("swaps", F.floor(F.col("messages") / F.lit(t)).cast("bigint"))


def frame_kind_counts(frames: DataFrame) -> DataFrame:
    """Frames per key and kind, with how many had a null or an empty payload."""
    return (frames.groupBy(*schemas.FEED_KEY, "frame_kind")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.count_if(F.col("raw").isNull()).alias("null_raw"),
                 F.count_if(F.col("raw") == "").alias("empty_raw")))


def message_rate_minutely(text: DataFrame) -> DataFrame:
    return (text.groupBy(*schemas.FEED_KEY, F.date_trunc("minute", "recv_ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages")))


def top_symbols_by_messages(text: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (provider, symbol) pairs; ties broken by provider and symbol."""
    counts = text.groupBy("provider", "symbol").agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("provider").asc(), F.col("symbol").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is intended.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "provider", "symbol", "messages")


def hourly_message_profile(text: DataFrame) -> DataFrame:
    per_day = (text.groupBy("feed_type", F.hour("recv_ts").alias("hour_of_day"), F.to_date("recv_ts").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.groupBy("feed_type", "hour_of_day")
            .agg(F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("days"))
            .withColumn("avg_per_day", F.col("messages") / F.col("days")))


FEED_TYPES = ("trades", "book", "orders", "ticks")


def frames_by_feed_daily(text: DataFrame) -> DataFrame:
    """Per (provider, symbol, day): one count column per feed type and their total."""
    counts = [F.count_if(F.col("feed_type") == ft).alias(ft) for ft in FEED_TYPES]
    return (text.groupBy("provider", "symbol", F.to_date("recv_ts").alias("day")).agg(*counts)
            .withColumn("total", sum((F.col(ft) for ft in FEED_TYPES[1:]), F.col(FEED_TYPES[0]))))


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Stored rows against distinct frames per key, and the most copies of one frame."""
    per_seq = frames.groupBy(*schemas.FRAME_ID).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_seq.groupBy(*schemas.FEED_KEY)
            .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("frames"),
                 F.max("_copies").cast("bigint").alias("max_copies"))
            .withColumn("repeated", F.col("rows") - F.col("frames"))
            .select(*schemas.FEED_KEY, "rows", "frames", "repeated", "max_copies"))


def feed_staleness(frames: DataFrame, stale_seconds: float = 3600.0) -> DataFrame:
    """Latest text frame per key and its age behind the newest frame of any kind."""
    per_key = (frames.groupBy(*schemas.FEED_KEY)
               .agg(F.max("recv_ts").alias("_any"),
                    F.max(F.when(F.col("frame_kind") == "text", F.col("recv_ts"))).alias("last_recv_ts")))
    # One row per feed key: the global maximum over this small table needs no exchange of frames.
    now = F.max("_any").over(Window.partitionBy())
    age = (F.unix_micros(now) - F.unix_micros("last_recv_ts")) / 1e6
    return (per_key.withColumn("age_seconds", age).where(F.col("last_recv_ts").isNotNull())
            .select(*schemas.FEED_KEY, "last_recv_ts", "age_seconds",
                    (F.col("age_seconds") > stale_seconds).alias("stale")))


def subscription_coverage(text: DataFrame, subscriptions: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Each distinct subscription, whether its provider supports it, and what its key delivered."""
    subs = subscriptions.select(*schemas.FEED_KEY, "mode").dropDuplicates()
    caps = capabilities.select("provider", F.col("feed_types"))
    delivered = (text.groupBy(*schemas.FEED_KEY)
                 .agg(F.count(F.lit(1)).alias("text_frames"), F.min("recv_ts").alias("first_recv_ts"),
                      F.max("recv_ts").alias("last_recv_ts")))
    supported = F.coalesce(F.array_contains("feed_types", F.col("feed_type")), F.lit(False))
    reason = (F.when(supported, F.lit(None).cast("string"))
              .when(F.col("feed_types").isNull(), "no_provider").otherwise("feed_not_offered"))
    return (subs.join(caps, "provider", "left").join(delivered, schemas.FEED_KEY, "left")
            .select(*schemas.FEED_KEY, "mode", supported.alias("supported"), reason.alias("reason"),
                    F.coalesce("text_frames", F.lit(0)).cast("bigint").alias("text_frames"),
                    "first_recv_ts", "last_recv_ts"))


def unsupported_subscriptions(subscriptions: DataFrame, capabilities: DataFrame,
                              known_providers=("kraken", "databento")) -> DataFrame:
    """Subscriptions that can never be served, with the first reason and the number of copies."""
    subs = subscriptions.groupBy(*schemas.FEED_KEY, "mode").agg(F.count(F.lit(1)).alias("copies"))
    caps = capabilities.select("provider", "feed_types")
    reason = (F.when(~F.col("provider").isin(*known_providers), "unknown_provider")
              .when(F.col("feed_types").isNull(), "no_capability")
              .when(~F.array_contains("feed_types", F.col("feed_type")), "feed_not_offered"))
    return (subs.join(caps, "provider", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*schemas.FEED_KEY, "mode", "reason", "copies"))
