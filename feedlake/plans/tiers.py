"""Frames in two tiers: a hot store for open periods and cold storage for closed ones.

Both tiers are one table (:class:`~feedlake.sinks.ledger.Ledger`).  A period
moves in a single commit, so at no time is a frame missing or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.operators import archive as arc
from feedlake.operators.frames import distinct_text_frames
from feedlake.plans.inputs import Capture
from feedlake.session import work_dir
from feedlake.sinks.ledger import Ledger

STORED = T.StructType([*schemas.FRAMES.fields, T.StructField("day", T.DateType())])
PERIOD_KEY = ["period_start", "period_end", *schemas.FEED_KEY]


def add_frames(store: Ledger, frames: DataFrame, hot: str) -> None:
    """Add the text frames that neither tier holds yet to the hot store below ``hot``, by day.

    Copies of a frame share its day, so only parts that hold one of the new
    days are searched.
    """
    new = distinct_text_frames(frames.select(*schemas.FRAME_COLUMNS)).withColumn("day", F.to_date("recv_ts"))
    held = store.parts()
    if held:
        # One value per calendar day.
        days = {str(r.day) for r in new.select("day").distinct().collect()}
        near = [part for part, facts in held.items() if any(facts["first_day"] <= day <= facts["last_day"] for day in days)]
        known = store.read_parts(STORED, near).where(F.col("day").isin(sorted(days))).select(*schemas.FRAME_ID)
        new = new.join(known, schemas.FRAME_ID, "left_anti")
    written = store.write(new.hint("rebalance", "day"), hot, ["day"])
    added = {part: {"tier": "hot", "first_day": day, "last_day": day} for day, part in store.partitions(written).items()}
    if added:
        store.commit(added)


def _manifest(frames: DataFrame, schedule: str) -> DataFrame:
    """The rollover manifest, with a checksum of all values of a period's frames."""
    closed = arc.with_period(frames, schedule)
    content = closed.groupBy(*PERIOD_KEY).agg(F.bit_xor(F.xxhash64(*schemas.FRAME_COLUMNS)).alias("content"))
    return arc.rollover_manifest(closed).join(content, PERIOD_KEY)


def offload(store: Ledger, cold: str, schedule: str, as_of: str) -> list[str]:
    """Move the periods that closed by ``as_of`` from the hot store to ``cold``; return the first days of those moved.

    Each period's frames and their manifest are written below ``cold`` and
    the frames are read back.  A period moves only if what was read gives
    the same manifest, down to a checksum of all values.  Otherwise its cold
    copy is deleted, it stays hot, and the next run tries again.  Without
    closed periods in the hot store nothing is written.
    """
    spark = store.spark
    hot = {part: facts["first_day"] for part, facts in store.parts().items() if facts["tier"] == "hot"}
    days = spark.createDataFrame([(part, day) for part, day in hot.items()], "part string, day string")
    closing = arc.closed_periods(days.withColumn("recv_ts", F.col("day").cast("timestamp")), schedule, as_of)
    # One row per part of the hot store: a day of a load.
    period_of = {r.part: str(r.period_start.date()) for r in closing.select("part", "period_start").collect()}
    if not period_of:
        return []
    frames = store.read_parts(STORED, list(period_of))
    dated = arc.with_period(frames, schedule).withColumn("period", F.to_date("period_start")).drop("period_start", "period_end")
    written = store.write(dated.hint("rebalance", "period", *schemas.FEED_KEY).sortWithinPartitions("period", "recv_ts"), cold, ["period"])
    listed = store.write(_manifest(frames, schedule), f"{cold}/manifest")

    copies = store.partitions(written)
    # A file that can't be read counts as missing rows.
    found = _manifest(store.read_parts(STORED, list(copies.values()), ignoreCorruptFiles="true", ignoreMissingFiles="true"), schedule)
    wanted = spark.read.parquet(listed)
    wrong = wanted.exceptAll(found.select(wanted.columns)).union(found.select(wanted.columns).exceptAll(wanted))
    failed = {str(r.period_start.date()) for r in wrong.select("period_start").distinct().collect()}
    range_of = {str(r.period_start.date()): (str(r.first.date()), str(r.last.date())) for r in wanted.groupBy("period_start").agg(
        F.min("first_recv_ts").alias("first"), F.max("last_recv_ts").alias("last")).collect()}
    moved = sorted(set(copies) - failed)
    if moved:
        added = {copies[p]: {"tier": "cold", "first_day": range_of[p][0], "last_day": range_of[p][1], "manifest": listed} for p in moved}
        store.commit(added, [part for part, period in period_of.items() if period in moved])
    for period in failed & set(copies):
        store.discard(copies[period])
    return moved


def tier_report(store: Ledger, schedule: str) -> DataFrame:
    """What each tier holds, by period and feed key: frames, payload bytes and their time range, read from the files."""
    held = [store.read(STORED, lambda facts, tier=tier: facts["tier"] == tier).withColumn("tier", F.lit(tier)) for tier in ("cold", "hot")]
    sized = held[0].unionByName(held[1]).withColumn("_bytes", arc.payload_bytes())
    return (arc.with_period(sized, schedule).groupBy("period_start", *schemas.FEED_KEY, "tier")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("_bytes").cast("bigint").alias("raw_bytes"),
                 F.min("recv_ts").alias("first_recv_ts"), F.max("recv_ts").alias("last_recv_ts")))


def replay(store: Ledger, level: str, resolution: str, start: str, end: str) -> DataFrame:
    """Frames of both tiers in time order, as :func:`~feedlake.operators.archive.archive_replay` gives them.

    Only parts whose days meet the time range are opened.
    """
    first, last = start[:10], str((dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)).date())
    frames = store.read(STORED, lambda facts: facts["first_day"] <= last and facts["last_day"] >= first)
    return arc.archive_replay(frames, level, resolution, start, end)


def archive_offload(spark: SparkSession, folder: str, schedule: str = "monthly",
                    as_of: tuple[str, ...] = ("2025-03-01 00:00:00", "2025-04-01 00:00:00"), run_dir: str | None = None) -> DataFrame:
    """Fill a hot store with all text frames, move its periods to cold storage as they close, and report both tiers."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "archive_offload")
    store = Ledger(spark, f"{run}/table")
    add_frames(store, cap.frames, f"{run}/hot")
    for moment in as_of:
        offload(store, f"{run}/cold", schedule, moment)
    return tier_report(store, schedule)
