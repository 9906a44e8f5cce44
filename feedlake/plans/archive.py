"""Archive jobs: sizing, rollover manifests, replay ranges and the raw book capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import archive as arc
from feedlake.operators import sequence
from feedlake.operators.frames import distinct_text_frames, distinct_text_ids
from feedlake.operators.metrics import batch_threshold
from feedlake.operators.routing import routed_frames
from feedlake.plans.inputs import Capture


def archive_bytes_daily(spark: SparkSession, folder: str) -> DataFrame:
    sized = distinct_text_ids(Capture(spark, folder).frames, arc.payload_bytes().alias("_bytes"))
    return arc.archive_bytes_daily(sized)


def archive_rollover(spark: SparkSession, folder: str, schedule: str = "weekly",
                     as_of: str = "2025-03-31 00:00:00") -> DataFrame:
    """Manifest of the closed periods: frames, time and seq range and payload bytes per period and key."""
    sized = distinct_text_ids(Capture(spark, folder).frames, arc.payload_bytes().alias("_bytes"))
    closed = arc.closed_periods(sized, schedule, as_of)
    return arc.rollover_manifest(closed)


def archive_rollover_write(spark: SparkSession, folder: str, dest: str, schedule: str = "weekly",
                           as_of: str = "2025-03-31 00:00:00") -> DataFrame:
    """Write closed periods and their manifest below ``dest`` and return the stored manifest.

    A rerun replaces the periods it covers.  Each schedule has a folder of
    its own, with ``frames`` and ``manifest``, so periods never overlap.
    """
    closed = arc.closed_periods(distinct_text_frames(Capture(spark, folder).frames), schedule, as_of)
    arc.write_cold(closed, f"{dest}/{schedule}/frames")
    manifest = archive_rollover(spark, folder, schedule, as_of)
    (manifest.withColumn("period", F.date_format("period_start", "yyyy-MM-dd"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")
     .parquet(f"{dest}/{schedule}/manifest"))
    return spark.read.parquet(f"{dest}/{schedule}/manifest").select(manifest.columns)


def archive_replay(spark: SparkSession, folder: str, level: str = "TickAndBook", resolution: str = "Millisecond",
                   start: str = "2025-03-10 00:00:00", end: str = "2025-03-10 06:00:00") -> DataFrame:
    return arc.archive_replay(distinct_text_frames(Capture(spark, folder).frames), level, resolution, start, end)


def book_raw_capture(spark: SparkSession, folder: str, capacity: int = 1000, trigger: float = 0.8,
                     bucket_rows: int = sequence.PAYLOAD_ROWS) -> DataFrame:
    """Every text frame of raw book subscriptions, unchanged, numbered into count-based segments."""
    cap = Capture(spark, folder)
    t = batch_threshold(capacity, trigger)
    frames = routed_frames(cap.frames, cap.subscriptions, cap.capabilities, "raw", "book")
    ranked = sequence.rank_by_seq(frames.select(*schemas.FRAME_ID, "recv_ts", "raw"), bucket_rows)
    seg = F.floor(F.col("rank") / F.lit(t)).cast("bigint")
    return ranked.select(*schemas.FRAME_ID, "recv_ts", F.to_date("recv_ts").alias("day"), seg.alias("segment_id"),
                         F.pmod(F.col("rank"), F.lit(t)).cast("int").alias("pos"),
                         ((seg + 1) * F.lit(t) <= F.col("_n")).alias("complete"), "raw")


def book_raw_capture_write(spark: SparkSession, folder: str, dest: str, max_rows: int = 100_000) -> None:
    arc.write_raw_archive(book_raw_capture(spark, folder), dest, max_rows)


# Reference SQL (DuckDB, tables registered as views under their own names), used by the tests.

_TEXT = """
text AS (SELECT DISTINCT ON (provider, symbol, feed_type, seq) * FROM feed_frames WHERE frame_kind = 'text')
"""

ARCHIVE_BYTES_DAILY_SQL = "WITH" + _TEXT + """
SELECT provider, symbol, feed_type, recv_ts::DATE AS day, count(*)::BIGINT AS frames,
       sum(coalesce(octet_length(encode(raw)), 0))::BIGINT AS raw_bytes,
       max(coalesce(octet_length(encode(raw)), 0))::BIGINT AS max_frame_bytes
FROM text GROUP BY ALL
"""

ARCHIVE_ROLLOVER_SQL = "WITH" + _TEXT + """,
p AS (SELECT *, date_trunc('week', recv_ts) AS period_start FROM text)
SELECT period_start, period_start + INTERVAL 7 DAY AS period_end, provider, symbol, feed_type,
       count(*)::BIGINT AS frames, min(recv_ts) AS first_recv_ts, max(recv_ts) AS last_recv_ts,
       min(seq) AS min_seq, max(seq) AS max_seq, sum(coalesce(octet_length(encode(raw)), 0))::BIGINT AS raw_bytes
FROM p WHERE period_start + INTERVAL 7 DAY <= TIMESTAMPTZ '2025-03-31 00:00:00+00' GROUP BY ALL
"""

ARCHIVE_REPLAY_SQL = "WITH" + _TEXT + """
SELECT (row_number() OVER (ORDER BY recv_ts, provider, symbol, feed_type, seq) - 1)::BIGINT AS ordinal,
       date_trunc('millisecond', recv_ts) AS ts, provider, symbol, feed_type, seq, raw
FROM text WHERE feed_type IN ('ticks', 'book')
  AND recv_ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND recv_ts < TIMESTAMPTZ '2025-03-10 06:00:00+00'
"""

BOOK_RAW_CAPTURE_SQL = """
WITH usable AS (
  SELECT DISTINCT s.provider, s.symbol, s.feed_type FROM subscriptions s JOIN capabilities c USING (provider)
  WHERE s.mode = 'raw' AND s.feed_type = 'book' AND list_contains(c.feed_types, 'book')),
f AS (SELECT DISTINCT ON (provider, symbol, feed_type, seq) f.* FROM feed_frames f SEMI JOIN usable USING (provider, symbol, feed_type)
      WHERE frame_kind = 'text'),
r AS (SELECT *, row_number() OVER (PARTITION BY provider, symbol, feed_type ORDER BY seq) - 1 AS r,
             count(*) OVER (PARTITION BY provider, symbol, feed_type) AS n FROM f)
SELECT provider, symbol, feed_type, seq, recv_ts, recv_ts::DATE AS day, (r // 800)::BIGINT AS segment_id,
       (r % 800)::INT AS pos, ((r // 800) + 1) * 800 <= n AS complete, raw
FROM r
"""
