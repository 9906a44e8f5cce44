import os
import shutil

import pytest

from feedlake.plans import capture, deliveries
from feedlake.plans.inputs import Capture


@pytest.fixture()
def two_days(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "capture")
    for name in ("subscriptions", "capabilities"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(folder, name))
    frames = spark.read.parquet(os.path.join(odd, "feed_frames.parquet"))
    frames.where("recv_ts >= '2025-03-24' and recv_ts < '2025-03-26'").coalesce(1).write.parquet(os.path.join(folder, "feed_frames"))
    return folder


def test_overlapping_deliveries_equal_a_single_load(spark, two_days, scratch_dir):
    run = os.path.join(scratch_dir, "run")
    routed = [r.recv_ts for r in capture.feed_router(spark, two_days).collect()]
    wanted = {"rejects": capture.frame_rejects(spark, two_days), "trades": capture.trade_normalized_capture(spark, two_days),
              "tickers": capture.ticker_normalized_capture(spark, two_days), "book_levels": capture.book_normalized_capture(spark, two_days),
              "order_entries": capture.orders_normalized_capture(spark, two_days)}
    wanted = {name: sorted(map(repr, df.collect())) for name, df in wanted.items()}
    for _ in range(2):
        rows = deliveries.capture_increment(spark, two_days, "2025-03-25 12:00:00", "2025-03-25 00:00:00", run).collect()
        assert sum(r.frames for r in rows) == len(routed)
        assert sum(r.added for r in rows) == sum((ts.day, ts.hour) >= (25, 12) for ts in routed) > 0
        assert sum(r.frames for r in rows if r.outcome == "rejected") == len(wanted["rejects"])
        loads = deliveries.Deliveries(Capture(spark, two_days), run)
        assert {name: sorted(map(repr, loads.table(name).drop("day").collect())) for name in wanted} == wanted
        assert wanted["trades"] and spark.sql("SELECT count(*) FROM trades").first()[0] == len(wanted["trades"])


def test_days_without_new_frames_are_not_opened(spark, two_days, scratch_dir):
    loads = deliveries.Deliveries(Capture(spark, two_days), os.path.join(scratch_dir, "run"))
    frames = Capture(spark, two_days).frames
    loads.load(frames.where("recv_ts < '2025-03-25'"))
    assert loads._known("2025-03-24", "2025-03-24").inputFiles() and not loads._known("2025-03-25", "2025-03-26").inputFiles()
