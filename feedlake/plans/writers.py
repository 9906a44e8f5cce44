"""Writing the jobs' results as tables: typed capture tables with quarantine, candles, lifecycle
events, health snapshots and backfilled frames.

Captured rows are appended by key, so a rerun adds nothing and late rows join their day; candles
replace whole days (dynamic partition overwrite), as they are computed anew.  Streaming writers use the file sink with one checkpoint per
sink, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import candles as cdl
from feedlake.operators import decode
from feedlake.operators import lifecycle as lc
from feedlake.operators import segments as seg
from feedlake.operators.routing import split_routes, subscription_route
from feedlake.plans import health
from feedlake.plans.capture import normalized_frames
from feedlake.plans.inputs import Capture
from feedlake.plans.streams import frame_stream, routed_stream
from feedlake.plans.trades import normalized_trades
from feedlake.sinks.tables import append_new, register_table, replace_days
from feedlake.streaming.runner import run_available_now

#: Typed tables and the key of the frame that a row comes from.
FRAME_KEYS = {
    "tickers": ["provider", "feed_symbol", "seq"],
    "book_levels": ["provider", "feed_symbol", "seq"],
    "order_entries": ["provider", "feed_symbol", "seq"],
    "trades": ["provider", "symbol", "seq"],
    "rejects": ["provider", "symbol", "feed_type", "seq"],
}


def _typed(frames_by_feed) -> dict[str, DataFrame]:
    """Typed tables and the union of their rejects from per-feed frame sets."""
    tickers, r1 = decode.ticker_decode(frames_by_feed("ticks"))
    levels, r2 = decode.book_decode(frames_by_feed("book"))
    entries, r3 = decode.orders_decode(frames_by_feed("orders"))
    trades, r4 = decode.trade_normalize(frames_by_feed("trades"))
    out = {"tickers": tickers, "book_levels": levels, "order_entries": entries, "trades": trades,
           "rejects": r1.unionByName(r2).unionByName(r3).unionByName(r4)}
    return {name: df.withColumn("day", F.to_date("recv_ts")) for name, df in out.items()}


def write_normalized_capture(spark: SparkSession, folder: str, dest: str) -> dict[str, DataFrame]:
    """Decode all normalized subscriptions into day-partitioned tables under ``dest``, plus ``rejects``.

    Each table is registered for SQL under its name.  Only frames that a
    table does not hold yet are added.
    """
    cap = Capture(spark, folder)
    tables = _typed(lambda ft: normalized_frames(cap, ft))
    for name, df in tables.items():
        append_new(df, f"{dest}/{name}", FRAME_KEYS[name])
    return {name: register_table(spark, name, f"{dest}/{name}") for name in tables}


def stream_normalized_capture(spark: SparkSession, folder: str, dest: str, checkpoints: str) -> dict[str, DataFrame]:
    """The streaming form: one file-sink query per table, each with its own checkpoint."""
    cap = Capture(spark, folder)
    frames = frame_stream(cap)
    tables = _typed(lambda ft: routed_stream(cap, frames, "normalized", ft))
    for name, df in tables.items():
        writer = df.writeStream.format("parquet").outputMode("append").partitionBy("day")
        run_available_now(writer, f"{checkpoints}/{name}", f"{dest}/{name}")
    return {name: register_table(spark, name, f"{dest}/{name}") for name in tables}


def write_candles(spark: SparkSession, folder: str, dest: str, interval: str = "1 hour") -> DataFrame:
    """Candles partitioned by UTC day of ``start_ts``; a rerun replaces the days it covers."""
    candles = cdl.candle_build(normalized_trades(Capture(spark, folder)), interval)
    replace_days(candles.withColumn("day", F.to_date("start_ts")), dest)
    return register_table(spark, "candles", dest)


def write_lifecycle(spark: SparkSession, folder: str, dest: str) -> dict[str, DataFrame]:
    """Lifecycle events partitioned by day of ``ts``, and the lines that are no events, by log file.  Both keep earlier loads."""
    events, unparsed = lc.lifecycle_parse(Capture(spark, folder).log_lines)
    events = events.withColumn("day", F.to_date("ts"))
    append_new(events, f"{dest}/lifecycle", ["log_file", "line_no"])
    append_new(unparsed, f"{dest}/lifecycle_quarantine", ["log_file", "line_no"], ["log_file"])
    return {"lifecycle": register_table(spark, "lifecycle", f"{dest}/lifecycle", events.schema),
            "lifecycle_quarantine": register_table(spark, "lifecycle_quarantine", f"{dest}/lifecycle_quarantine", unparsed.schema)}


def write_health_snapshot(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    """The current health snapshot, replacing the previous one."""
    health.feed_health_snapshot(spark, folder).write.mode("overwrite").parquet(dest)
    return register_table(spark, "feed_health", dest)


def backfill_segments(spark: SparkSession, folder: str, frames_table: str, rejects_path: str,
                      provider: str = "kraken", segments: str | None = None) -> DataFrame:
    """Add the segment archive's messages to ``frames_table`` and return all of its frames; add rejected files to theirs.

    The archive is the capture's table of segment files, or the folder
    ``segments`` with such files of any size.  The table holds each file
    once.  Its messages get their ``seq`` on reading, so older files may be
    imported after newer ones.
    """
    cap = Capture(spark, folder)
    found = seg.segment_folder_messages(spark, segments, cap.aliases, provider) if segments else seg.segment_messages(cap.segments, cap.aliases, provider)
    messages, rejects = found[0].withColumn("day", F.to_date("recv_ts")), found[1]
    append_new(messages, frames_table, ["source_path"], ("feed_type", "day"))
    append_new(rejects, rejects_path, ["path"], [])
    return seg.number_messages(spark.read.schema(messages.schema).parquet(frames_table))


def _store_routes(cap: Capture, frames: DataFrame, dest: str) -> None:
    routed = subscription_route(frames, cap.subscriptions, cap.capabilities).withColumn("day", F.to_date("recv_ts"))
    append_new(routed, dest, [*schemas.FRAME_ID, "route"], ("route", "feed_type", "day"), same_day=True)


def write_routes(spark: SparkSession, folder: str, dest: str) -> dict[str, DataFrame]:
    """Text frames by route, each route in its own folder of ``dest``: ``raw``, ``normalized`` and ``unrouted``."""
    cap = Capture(spark, folder)
    _store_routes(cap, cap.frames, dest)
    return split_routes(spark.read.parquet(dest))


def stream_routes(spark: SparkSession, folder: str, dest: str, checkpoint: str) -> dict[str, DataFrame]:
    """The streaming form of :func:`write_routes`; a repeated micro-batch adds nothing."""
    cap = Capture(spark, folder)
    run_available_now(frame_stream(cap).writeStream.foreachBatch(lambda b, _: _store_routes(cap, b, dest)), checkpoint)
    return split_routes(spark.read.parquet(dest))
