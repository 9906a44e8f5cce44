"""Raw archive: sizing, period rollover, replay ranges, and the partitioned archive writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas

SCHEDULES = {"daily": "day", "weekly": "week", "monthly": "month"}
PERIOD_STEP = {"daily": "INTERVAL 1 DAY", "weekly": "INTERVAL 7 DAYS", "monthly": "INTERVAL 1 MONTH"}

# Replay levels as feed sets, each adding to the one before it from TickOnly on.
REPLAY_LEVELS = {
    "None": (),
    "CandlesOnly": ("candles",),
    "TickOnly": ("ticks",),
    "TickAndBook": ("ticks", "book"),
    "TickBookAndTrade": ("ticks", "book", "trades"),
    "TickBookTradeAndOrder": ("ticks", "book", "trades", "orders"),
}
RESOLUTIONS = {"Second": "second", "Millisecond": "millisecond", "Microsecond": "microsecond"}

ARCHIVE_PARTITIONS = ["provider", "feed_type", "symbol", "day"]


def payload_bytes():
    return F.coalesce(F.octet_length("raw"), F.lit(0)).cast("bigint")


def _bytes(df: DataFrame):
    """Payload size: a precomputed ``_bytes`` column when present (payload already dropped), else from ``raw``."""
    return F.col("_bytes") if "_bytes" in df.columns else payload_bytes()


def archive_bytes_daily(text: DataFrame) -> DataFrame:
    return (text.groupBy(*schemas.FEED_KEY, F.to_date("recv_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("frames"), F.sum(_bytes(text)).cast("bigint").alias("raw_bytes"),
                 F.max(_bytes(text)).cast("bigint").alias("max_frame_bytes")))


def with_period(text: DataFrame, schedule: str) -> DataFrame:
    """Add ``period_start`` and ``period_end``: the UTC day, Monday week or month of ``recv_ts``."""
    if schedule not in SCHEDULES:
        raise ValueError(f"schedule must be one of {sorted(SCHEDULES)}, got {schedule!r}")
    start = F.date_trunc(SCHEDULES[schedule], "recv_ts")
    return (text.withColumn("period_start", start)
            .withColumn("period_end", F.col("period_start") + F.expr(PERIOD_STEP[schedule])))


def closed_periods(text: DataFrame, schedule: str, as_of: str) -> DataFrame:
    """Frames of periods whose end is at or before ``as_of``; open periods are left out."""
    return with_period(text, schedule).where(F.col("period_end") <= F.to_timestamp(F.lit(as_of)))


def rollover_manifest(closed: DataFrame) -> DataFrame:
    return (closed.groupBy("period_start", "period_end", *schemas.FEED_KEY)
            .agg(F.count(F.lit(1)).alias("frames"), F.min("recv_ts").alias("first_recv_ts"),
                 F.max("recv_ts").alias("last_recv_ts"), F.min("seq").alias("min_seq"),
                 F.max("seq").alias("max_seq"), F.sum(_bytes(closed)).cast("bigint").alias("raw_bytes")))


def write_cold(closed: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Write closed periods to cold storage, replacing exactly the periods present in ``closed``.

    Dynamic partition overwrite rewrites only the ``period_start``
    partitions being written, so a rerun replaces a period and leaves other
    (and open) periods untouched.
    """
    (closed.withColumn("period", F.date_format("period_start", "yyyy-MM-dd"))
     .drop("period_start", "period_end")
     .hint("rebalance", "period", *schemas.FEED_KEY).sortWithinPartitions(*schemas.FEED_KEY, "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows).partitionBy("period").parquet(path))


def ordinal_by(df: DataFrame, order: list[str], bucket) -> DataFrame:
    """Add ``ordinal``: the 0-based position of each row in ``order`` across the whole table.

    ``bucket`` must be monotone in the first order column (a time bucket
    of it).  Bucket sizes form a small table whose running totals give each
    bucket's first ordinal; rows are then numbered within their bucket, so
    no single task sees the whole table.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a single-partition running sum over this table is intended.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    w = Window.partitionBy("_bucket").orderBy(*order)
    return (b.join(offsets, "_bucket", "inner")
            .withColumn("ordinal", (F.col("_offset") + F.row_number().over(w) - 1).cast("bigint"))
            .drop("_bucket", "_offset"))


def archive_replay(text: DataFrame, level: str, resolution: str, start: str, end: str) -> DataFrame:
    """Frames of the feeds a replay level covers, ``start <= recv_ts < end``, numbered in time order."""
    if level not in REPLAY_LEVELS:
        raise ValueError(f"unknown replay level {level!r}")
    if resolution not in RESOLUTIONS:
        raise ValueError(f"unknown resolution {resolution!r}")
    feeds = list(REPLAY_LEVELS[level])
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    cond = F.col("feed_type").isin(feeds) & (F.col("recv_ts") >= lo) & (F.col("recv_ts") < hi)
    if "day" in text.columns:
        # Read from the partitioned archive: the day range prunes whole partitions before any file is opened.
        cond = cond & (F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(hi))
    picked = text.where(cond)
    numbered = ordinal_by(picked, ["recv_ts", "provider", "symbol", "feed_type", "seq"],
                          F.date_trunc("minute", "recv_ts"))
    return (numbered.select("ordinal", F.date_trunc(RESOLUTIONS[resolution], "recv_ts").alias("ts"),
                            "provider", "symbol", "feed_type", "seq", "raw")
            .orderBy("ordinal"))


def read_raw_archive(spark, path: str) -> DataFrame:
    """The archive written by :func:`write_raw_archive`, with its partition columns."""
    return spark.read.parquet(path)


def write_raw_archive(frames: DataFrame, path: str, max_rows: int = 100_000, mode: str = "overwrite") -> None:
    """Payloads unchanged, partitioned by provider, feed type, symbol and day, at most ``max_rows`` per file.

    Overwrite is dynamic per partition, so rewriting a day replaces it.
    The shuffle is a hint, so adaptive execution splits a large symbol-day.
    Partition values such as ``BTC/USD`` are escaped by Spark itself.
    """
    out = frames if "day" in frames.columns else frames.withColumn("day", F.to_date("recv_ts"))
    (out.hint("rebalance", *ARCHIVE_PARTITIONS).sortWithinPartitions(*ARCHIVE_PARTITIONS, "seq")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows)
     .partitionBy(*ARCHIVE_PARTITIONS).parquet(path))
