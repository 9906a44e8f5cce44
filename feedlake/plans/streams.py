"""Streaming jobs.  Each reads a capture table as a stream, processes all of it from its checkpoint,
writes its sink under the session's checkpoint folder, and returns the sink's current table.

Run again with the same ``run_dir`` they resume from the checkpoint and add
nothing for input already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import decode
from feedlake.operators.archive import ARCHIVE_PARTITIONS
from feedlake.operators.routing import maybe_broadcast, routed_frames, usable_subscriptions
from feedlake.plans.inputs import Capture
from feedlake.session import work_dir
from feedlake.sinks.tables import append_new, frame_days, merge_frames, read_master_frames
from feedlake.sources import frame_scan, log_scan
from feedlake.sources.tables import table_path
from feedlake.streaming import operators as so
from feedlake.streaming.emission import CandleTable, LatestTable, SegmentTable
from feedlake.streaming.runner import run_available_now

#: Input of a micro-batch.  Each has fixed costs and looks into what is stored already, so small files are taken together.
BATCH_BYTES = 2 * 2 ** 30


def frame_stream(cap: Capture) -> DataFrame:
    return frame_scan(cap.spark, table_path(cap.folder, "feed_frames"), streaming=True,
                      max_bytes_per_trigger=BATCH_BYTES)


def subscribed(cap: Capture, frames: DataFrame, mode: str, feed_type: str | None = None) -> DataFrame:
    """Text frames of the stream with a usable subscription in ``mode``, copies included."""
    subs = usable_subscriptions(cap.subscriptions, cap.capabilities).where(F.col("mode") == mode)
    if feed_type is not None:
        subs = subs.where(F.col("feed_type") == feed_type)
        frames = frames.where(F.col("feed_type") == feed_type)
    keys = maybe_broadcast(subs.select(*schemas.FEED_KEY).dropDuplicates())
    return frames.where(F.col("frame_kind") == "text").join(keys, schemas.FEED_KEY, "left_semi")


def routed_stream(cap: Capture, frames: DataFrame, mode: str, feed_type: str | None = None) -> DataFrame:
    return so.distinct_text_stream(subscribed(cap, frames, mode, feed_type))


def _latest(df: DataFrame, run: str, key: list[str]) -> DataFrame:
    """Run a stream of changed rows to its end and return the latest row of each key."""
    table = LatestTable(df.sparkSession, run, key)
    run_available_now(df.writeStream.outputMode("update").foreachBatch(table.add), f"{run}/checkpoint")
    return table.current()


def messages_total_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per-key count of distinct text frames, kept current micro-batch by micro-batch."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "messages_total_stream")
    return _latest(so.messages_total_stream(frame_stream(cap)), run, schemas.FEED_KEY)


def feed_up_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Feed-up gauge per key from streamed log lines, with the running-feeds total on every row."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "feed_up_stream")
    lines = log_scan(spark, table_path(folder, "collector_log_lines"), streaming=True,
                     max_bytes_per_trigger=BATCH_BYTES)
    gauges = _latest(so.feed_up_stream(lines), run, schemas.FEED_KEY)
    # One row per feed key: the total over this small table needs no exchange of log lines.
    return gauges.withColumn("running", F.sum("up").over(Window.partitionBy()).cast("bigint"))


def count_batches_stream(spark: SparkSession, folder: str, capacity: int = 100, trigger: float = 0.29,
                         run_dir: str | None = None) -> DataFrame:
    """Finished count-based segments, appended as each key gathers ``T`` frames."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "count_batches_stream")
    table = SegmentTable(spark, run, capacity, trigger)
    run_available_now(frame_stream(cap).writeStream.foreachBatch(table.add), f"{run}/checkpoint")
    return table.segments()


def raw_archive_stream(spark: SparkSession, folder: str, max_rows: int = 100_000,
                       run_dir: str | None = None) -> DataFrame:
    """Text frames of raw subscriptions archived unchanged, partitioned by provider, feed, symbol and day."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "raw_archive_stream")
    archive = f"{run}/archive"

    def archived(frames: DataFrame) -> DataFrame:
        routed = routed_frames(frames, cap.subscriptions, cap.capabilities, "raw").withColumn("day", F.to_date("recv_ts"))
        return routed.select("provider", "symbol", "feed_type", "seq", "recv_ts", "day", "raw")

    def store(batch: DataFrame, _: int) -> None:
        # Copies are searched for in the archive's touched days, so no state grows with the stream.
        append_new(archived(batch), archive, schemas.FRAME_ID, ARCHIVE_PARTITIONS, max_rows, days=frame_days(batch))

    run_available_now(frame_stream(cap).writeStream.foreachBatch(store), f"{run}/checkpoint")
    columns = archived(cap.frames).schema
    return spark.read.schema(columns).parquet(archive).select(columns.names)


def frames_upsert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Merge the frame stream into a master frames table, one row per frame, micro-batch by micro-batch."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "frames_upsert")
    master = f"{run}/master"
    writer = frame_stream(cap).writeStream.foreachBatch(lambda b, i: merge_frames(spark, b, master))
    run_available_now(writer, f"{run}/checkpoint")
    return read_master_frames(spark, master)


def ticker_latest_upsert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Latest ticker values per (provider, item symbol) from normalized ticker frames as they stream in."""
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "ticker_latest_upsert")
    tickers = decode.ticker_rows(decode.classify_ticker(routed_stream(cap, frame_stream(cap), "normalized", "ticks")))
    return _latest(so.latest_ticker_stream(tickers), run, ["provider", "symbol"])


def candle_stream(spark: SparkSession, folder: str, interval: str = "1 hour", watermark: str = "10 minutes",
                  run_dir: str | None = None) -> DataFrame:
    """Candles from the normalized trade stream, each written once the newest trade is ``watermark`` past its window's end.

    A trade that comes later still counts: its candle is written again as a
    correction.  Returned is the latest version of each candle.
    """
    cap = Capture(spark, folder)
    run = run_dir or work_dir(spark, "candle_stream")
    table = CandleTable(spark, run, interval, watermark)
    trades = decode.trade_rows(decode.classify_trades(subscribed(cap, frame_stream(cap), "normalized", "trades")))
    run_available_now(so.distinct_trade_stream(trades).writeStream.foreachBatch(table.add_new), f"{run}/checkpoint")
    return table.current()
