"""A raw archive of many small files, and their merging into few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.operators.archive import ARCHIVE_PARTITIONS, closed_periods, payload_bytes, with_period
from feedlake.operators.routing import routed_frames
from feedlake.plans.inputs import Capture
from feedlake.session import work_dir
from feedlake.sinks.ledger import Ledger

ARCHIVED = T.StructType([f for f in schemas.FRAMES.fields if f.name != "frame_kind"] + [T.StructField("day", T.DateType())])
GROUP = ["week", "provider", "feed_type"]


def _weekly(frames: DataFrame) -> DataFrame:
    return with_period(frames, "weekly").withColumn("week", F.to_date("period_start")).drop("period_start", "period_end")


def add_to_archive(store: Ledger, frames: DataFrame, dest: str) -> None:
    """Add the frames that the archive below ``dest`` lacks, partitioned by week, provider, feed type, symbol and day."""
    dated = _weekly(frames.withColumn("day", F.to_date("recv_ts")))
    if store.parts():
        # One value per week.
        weeks = {str(r.week) for r in dated.select("week").distinct().collect()}
        known = store.read(ARCHIVED, lambda facts: facts["week"] in weeks).select(*schemas.FRAME_ID)
        dated = dated.join(known, schemas.FRAME_ID, "left_anti")
    written = store.write(dated.hint("rebalance", "week", *ARCHIVE_PARTITIONS), f"{dest}/captured", ["week", *ARCHIVE_PARTITIONS])
    added = {part: {"week": week} for week, part in store.partitions(written).items()}
    if added:
        store.commit(added)


def _numbered(frames: DataFrame, max_rows: int) -> DataFrame:
    """Frames with the number of their ``file``, so that a group's files are full but for the last.

    Frames are counted by minute and symbol, and running totals of these
    counts say where each minute starts; no task ranks a whole group.
    """
    cell = [*GROUP, "minute", "symbol"]
    timed = frames.withColumn("minute", F.date_trunc("minute", "recv_ts"))
    before = Window.partitionBy(*GROUP).orderBy("minute", "symbol").rowsBetween(Window.unboundedPreceding, -1)
    starts = timed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("seq")) - 1
    return (timed.withColumn("place", place).join(starts, cell)
            .withColumn("file", F.floor((F.col("start") + F.col("place")) / max_rows)).drop("minute", "place", "start"))


def merge_closed_weeks(store: Ledger, dest: str, as_of: str, max_rows: int = 1_000_000) -> list[str]:
    """Merge the files of weeks that closed by ``as_of``; return the Mondays of the weeks that were rewritten.

    All frames of one provider, feed type and week come into the fewest
    files of at most ``max_rows`` rows, in the order of their arrival.  The
    merged files replace the small ones in one step, once they are complete.
    Weeks that are merged already, and open weeks, stay as they are.
    """
    held = store.parts()
    # A merged week that has got more frames since has a part that is not merged.
    loose = [(facts["week"],) for facts in held.values() if facts.get("max_rows") != max_rows]
    weeks = store.spark.createDataFrame(loose, "week string").distinct().withColumn("recv_ts", F.col("week").cast("timestamp"))
    closed = sorted(r.week for r in closed_periods(weeks, "weekly", as_of).select("week").collect())
    old = [part for part, facts in held.items() if facts["week"] in closed]
    if not old:
        return []
    frames = _numbered(_weekly(store.read_parts(ARCHIVED, old)), max_rows)
    merged = frames.repartition(*GROUP, "file").sortWithinPartitions(*GROUP, "file", "recv_ts", "symbol", "seq")
    written = store.write(merged, f"{dest}/merged", [*GROUP, "file"], max_rows)
    store.commit({part: {"week": week, "max_rows": max_rows} for week, part in store.partitions(written).items()}, old)
    return closed


def file_report(store: Ledger, as_of: str) -> DataFrame:
    """Files, frames and payload bytes of each provider, feed type and closed week, read from the archive."""
    stored = store.read(ARCHIVED).withColumns({"path": F.input_file_name(), "_bytes": payload_bytes()})
    return (closed_periods(stored, "weekly", as_of).groupBy("provider", "feed_type", F.col("period_start").alias("week_start"), "path")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("_bytes").alias("raw_bytes"))
            .groupBy("provider", "feed_type", "week_start")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("frames").alias("frames"), F.sum("raw_bytes").cast("bigint").alias("raw_bytes")))


def archive_compact(spark: SparkSession, folder: str, as_of: str = "2025-03-31 00:00:00", max_rows: int = 10_000,
                    loads: int = 2, run_dir: str | None = None) -> DataFrame:
    """Archive the frames of raw subscriptions in several loads, merge the closed weeks, and report their files."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "archive_compact")
    store = Ledger(spark, f"{run}/table")
    frames = routed_frames(cap.frames, cap.subscriptions, cap.capabilities, "raw").drop("frame_kind")
    for load in range(loads):
        add_to_archive(store, frames.where(F.pmod(F.xxhash64("seq"), F.lit(loads)) == load), f"{run}/archive")
    merge_closed_weeks(store, f"{run}/archive", as_of, max_rows)
    return file_report(store, as_of)
