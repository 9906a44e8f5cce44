import glob
import os

import pytest
from pyarrow.parquet import read_metadata
from pyspark.sql import functions as F

from feedlake.operators import decode
from feedlake.operators import lifecycle as lc
from feedlake.operators import metrics as m
from feedlake.operators import sequence
from feedlake.operators.frames import distinct_frames, distinct_text_frames
from feedlake.operators.routing import routed_frames
from feedlake.plans import streams, trades
from feedlake.plans.inputs import Capture
from feedlake.streaming import emission


BATCH_BYTES = streams.BATCH_BYTES


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    """The files of these small captures come in micro-batches of their own."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def split_capture(spark, odd, tmp_path_factory):
    """The odd capture with frames and log lines spread over several files, so streams see several micro-batches."""
    folder = str(tmp_path_factory.mktemp("capture"))
    for name in ("subscriptions", "capabilities", "symbol_aliases", "segment_files"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(folder, name))
    frames = spark.read.parquet(os.path.join(odd, "feed_frames.parquet"))
    frames.orderBy("recv_ts").repartition(3).write.parquet(os.path.join(folder, "feed_frames"))
    lines = spark.read.parquet(os.path.join(odd, "collector_log_lines.parquet"))
    lines.repartition(2).write.parquet(os.path.join(folder, "collector_log_lines"))
    return folder


def test_messages_total_stream_equals_batch_and_survives_restart(spark, split_capture, scratch_dir):
    run = os.path.join(scratch_dir, "messages")
    first = rows(streams.messages_total_stream(spark, split_capture, run_dir=run))
    again = rows(streams.messages_total_stream(spark, split_capture, run_dir=run))
    frames = spark.read.parquet(os.path.join(split_capture, "feed_frames"))
    assert first == again == rows(m.messages_total(distinct_text_frames(frames)))


def test_feed_up_stream_equals_batch(spark, split_capture, scratch_dir):
    got = rows(streams.feed_up_stream(spark, split_capture, run_dir=os.path.join(scratch_dir, "up")))
    events = lc.lifecycle_parse(spark.read.parquet(os.path.join(split_capture, "collector_log_lines")))[0]
    up = lc.feed_up(events)
    running = lc.feeds_running(up).first().running
    assert got == sorted(tuple(r) + (running,) for r in up.collect())


def test_count_batches_stream_laws(spark, split_capture, scratch_dir):
    got = streams.count_batches_stream(spark, split_capture, 100, 0.29, run_dir=os.path.join(scratch_dir, "cb"))
    frames = spark.read.parquet(os.path.join(split_capture, "feed_frames"))
    per_key = {(r.provider, r.symbol, r.feed_type): r.messages
               for r in m.messages_total(distinct_text_frames(frames)).collect()}
    emitted = got.groupBy("provider", "symbol", "feed_type").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("seq").alias("d"), F.max("segment_id").alias("last"),
        F.min("pos").alias("lo"), F.max("pos").alias("hi")).collect()
    for r in emitted:
        n = per_key[(r.provider, r.symbol, r.feed_type)]
        assert r.n == r.d == (n // 29) * 29 and r.last == n // 29 - 1 and (r.lo, r.hi) == (0, 28)
    assert {k for k, n in per_key.items() if n >= 29} == {(r.provider, r.symbol, r.feed_type) for r in emitted}


def test_count_batches_stream_in_seq_order_equals_complete_batch_rows(spark, odd, scratch_dir):
    got = streams.count_batches_stream(spark, odd, 100, 0.29, run_dir=os.path.join(scratch_dir, "cb1"))
    batch = sequence.count_batches(distinct_text_frames(spark.read.parquet(os.path.join(odd, "feed_frames.parquet"))),
                                   100, 0.29).where("complete").drop("complete")
    assert rows(got) == rows(batch)


def test_raw_archive_stream_equals_routed_frames(spark, split_capture, scratch_dir):
    run = os.path.join(scratch_dir, "raw")
    got = rows(streams.raw_archive_stream(spark, split_capture, max_rows=50, run_dir=run))
    again = rows(streams.raw_archive_stream(spark, split_capture, max_rows=50, run_dir=run))
    read = spark.read.parquet
    expected = routed_frames(read(os.path.join(split_capture, "feed_frames")),
                             read(os.path.join(split_capture, "subscriptions")),
                             read(os.path.join(split_capture, "capabilities")), "raw")
    cols = ["provider", "symbol", "feed_type", "seq", "raw"]
    assert [r[:4] + r[6:] for r in got] == rows(expected, cols) and got == again
    files = glob.glob(os.path.join(run, "archive", "**", "*.parquet"), recursive=True)
    assert files and all(read_metadata(f).num_rows <= 50 for f in files)


def test_frames_upsert_is_idempotent(spark, split_capture, scratch_dir):
    run = os.path.join(scratch_dir, "upsert")
    first = rows(streams.frames_upsert(spark, split_capture, run_dir=run))
    again = rows(streams.frames_upsert(spark, split_capture, run_dir=run))
    frames = spark.read.parquet(os.path.join(split_capture, "feed_frames"))
    assert first == again == rows(distinct_frames(frames))


def test_ticker_latest_upsert_equals_batch(spark, split_capture, scratch_dir):
    got = rows(streams.ticker_latest_upsert(spark, split_capture, run_dir=os.path.join(scratch_dir, "tick")))
    read = spark.read.parquet
    frames = routed_frames(read(os.path.join(split_capture, "feed_frames")),
                           read(os.path.join(split_capture, "subscriptions")),
                           read(os.path.join(split_capture, "capabilities")), "normalized", "ticks")
    tickers = decode.ticker_rows(decode.classify_ticker(frames))
    order = F.struct("event_ts", "recv_ts", "feed_symbol", "seq", "item")
    v = F.max_by(F.struct("event_ts", "bid", "ask", "last", "volume", "vwap"), order)
    expected = (tickers.groupBy("provider", "symbol").agg(v.alias("v"), F.count(F.lit(1)).alias("updates"))
                .select("provider", "symbol", "v.*", "updates"))
    assert got == rows(expected)


def test_closed_candles_equal_batch_with_late_trades_and_a_restart(spark, odd, split_capture, scratch_dir):
    folder, run = os.path.join(scratch_dir, "capture"), os.path.join(scratch_dir, "candles")
    for name in ("subscriptions", "capabilities"):
        spark.read.parquet(os.path.join(split_capture, name)).write.parquet(os.path.join(folder, name))
    frames = spark.read.parquet(os.path.join(odd, "feed_frames.parquet"))
    first = F.xxhash64("seq") % 2 == 0
    # The second delivery fills windows that the first one closed.
    for delivery in (frames.where(first), frames.where(~first)):
        delivery.write.mode("append").parquet(os.path.join(folder, "feed_frames"))
        got = rows(streams.candle_stream(spark, folder, run_dir=run))
        batch = trades.candle_refresh(spark, folder)
        newest = trades.normalized_trades(Capture(spark, folder)).agg(F.max("event_ts").alias("newest"))
        closed = batch.join(F.broadcast(newest), F.expr("end_ts <= newest - interval 10 minutes")).drop("newest")
        assert got == rows(closed) and got


def test_seen_frames_are_kept_on_disk(spark, split_capture, scratch_dir):
    settings = dict(spark.conf.getAll)
    streams.ticker_latest_upsert(spark, split_capture, run_dir=scratch_dir)
    with open(os.path.join(scratch_dir, "checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    # Only the stream itself uses this store.
    assert {k: v for k, v in spark.conf.getAll.items() if "stateStore.providerClass" in k and settings.get(k, v) != v} == {}


@pytest.mark.parametrize("name", ["messages_total_stream", "ticker_latest_upsert", "raw_archive_stream", "count_batches_stream", "candle_stream", "feed_up_stream", "frames_upsert"])
def test_small_files_share_a_micro_batch(spark, split_capture, scratch_dir, monkeypatch, name):
    table = "collector_log_lines" if name == "feed_up_stream" else "feed_frames"
    files = glob.glob(os.path.join(split_capture, table, "*.parquet"))
    job, got = getattr(streams, name), {}
    for size in (1, BATCH_BYTES):
        monkeypatch.setattr(streams, "BATCH_BYTES", size)
        run = os.path.join(scratch_dir, str(size))
        found = job(spark, split_capture, run_dir=run)
        # Which frames share a segment follows their arrival; how many do doesn't.
        got[size] = found.count() if name == "count_batches_stream" else rows(found)
        batches = glob.glob(os.path.join(run, "checkpoint", "commits", "[0-9]*"))
        assert len(batches) == (len(files) if size == 1 else 1) and len(files) > 1
    assert got[1] == got[BATCH_BYTES]


@pytest.mark.parametrize("name, table, at_the_end", [("candle_stream", "trades", 0)])
def test_micro_batches_do_not_read_what_earlier_ones_stored(spark, split_capture, scratch_dir, monkeypatch, name, table, at_the_end):
    wanted, read = [], emission._BatchTable.read
    monkeypatch.setattr(emission._BatchTable, "read", lambda self, table, *more: wanted.append(table) or read(self, table, *more))
    getattr(streams, name)(spark, split_capture, run_dir=scratch_dir)
    assert len(glob.glob(os.path.join(scratch_dir, "checkpoint", "commits", "[0-9]*"))) > 1
    # Only the caller's result reads the stored rows.
    assert wanted.count(table) == at_the_end
