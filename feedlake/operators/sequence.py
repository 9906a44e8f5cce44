"""Order-dependent operators over a feed key's frames: count batches and silence gaps.

Ranking a key's frames with one window over the whole key would put a hot
symbol (a tenth of all rows) into a single task.  Instead each key's seq
range is cut into buckets of about ``target_rows`` frames; bucket sizes
are counted (a small table), their running totals give each bucket's
first rank, and the window runs per ``(key, bucket)``.  Buckets are seq
ranges, so they are ordered by seq whatever the arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.metrics import batch_threshold

KEY = schemas.FEED_KEY
TARGET_ROWS = 1_000_000
#: For frames that carry their payload: a task sorts and holds a bucket.
PAYLOAD_ROWS = 50_000


def seq_buckets(ids: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add ``_bucket`` (a seq range of about ``target_rows`` frames) and ``_n`` (frames of the key).

    ``ids`` holds distinct frames with at least the key and ``seq``.
    """
    stats = (ids.groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi")))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(target_rows)))
    stats = stats.withColumn("_width", F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / buckets)).cast("bigint"))
    return (ids.join(stats, KEY, "inner")
            .withColumn("_bucket", ((F.col("seq") - F.col("_lo")) / F.col("_width")).cast("bigint"))
            .drop("_lo", "_hi", "_width"))


def rank_by_seq(ids: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add ``rank``: the 0-based position of each distinct frame in its key's seq order, and ``_n``."""
    b = seq_buckets(ids, target_rows)
    sizes = b.groupBy(*KEY, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = Window.partitionBy(*KEY, "_bucket").orderBy("seq")
    return (b.join(offsets, KEY + ["_bucket"], "inner")
            .withColumn("rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_offset", "_bucket"))


def count_batches(text: DataFrame, capacity: int = 100, trigger: float = 0.29,
                  target_rows: int = TARGET_ROWS) -> DataFrame:
    """Number each key's distinct text frames into segments of ``T`` frames in seq order.

    ``segment_id = rank div T``, ``pos = rank mod T``; ``complete`` is false
    only for the unfinished last segment of a key.
    """
    t = batch_threshold(capacity, trigger)
    ids = text.select(*schemas.FRAME_ID).dropDuplicates()
    ranked = rank_by_seq(ids, target_rows)
    seg = F.floor(F.col("rank") / F.lit(t)).cast("bigint")
    return ranked.select(*schemas.FRAME_ID, seg.alias("segment_id"),
                         F.pmod(F.col("rank"), F.lit(t)).cast("int").alias("pos"),
                         ((seg + 1) * F.lit(t) <= F.col("_n")).alias("complete"))


def silence_gaps(text: DataFrame, min_seconds: float = 300.0, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Consecutive text frames of a key (by seq) more than ``min_seconds`` apart.

    Pairs inside a bucket come from a window over the bucket; pairs that
    straddle two buckets come from a small table of each bucket's first and
    last frame.
    """
    ids = text.select(*schemas.FRAME_ID, "recv_ts").dropDuplicates(schemas.FRAME_ID)
    b = seq_buckets(ids, target_rows)
    w = Window.partitionBy(*KEY, "_bucket").orderBy("seq")
    inner = (b.withColumn("gap_start", F.lag("recv_ts").over(w))
             .where(F.col("gap_start").isNotNull())
             .select(*KEY, F.col("seq").alias("after_seq"), "gap_start", F.col("recv_ts").alias("gap_end")))
    ends = (b.groupBy(*KEY, "_bucket")
            .agg(F.min_by("recv_ts", "seq").alias("_first_ts"), F.min("seq").alias("_first_seq"),
                 F.max_by("recv_ts", "seq").alias("_last_ts")))
    wb = Window.partitionBy(*KEY).orderBy("_bucket")
    across = (ends.withColumn("gap_start", F.lag("_last_ts").over(wb))
              .where(F.col("gap_start").isNotNull())
              .select(*KEY, F.col("_first_seq").alias("after_seq"), "gap_start", F.col("_first_ts").alias("gap_end")))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6
    return (inner.unionByName(across).withColumn("seconds", seconds)
            .where(F.col("seconds") > min_seconds)
            .select(*KEY, "after_seq", "gap_start", "gap_end", "seconds"))
