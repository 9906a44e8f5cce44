import os

import pytest

from feedlake.plans import archive, capture, health, metrics, trades
from tests.sql_oracle import assert_same

JOBS = [
    (capture, "feed_router"),
    (metrics, "messages_total"), (metrics, "buffer_swaps_total"), (metrics, "count_batches"),
    (metrics, "frame_kind_counts"), (metrics, "message_rate_minutely"), (metrics, "top_symbols_by_messages"),
    (metrics, "hourly_message_profile"), (metrics, "frames_by_feed_daily"), (metrics, "duplicate_frames"),
    (metrics, "feed_staleness"), (metrics, "feed_silence_gaps"), (metrics, "subscription_coverage"),
    (metrics, "unsupported_subscriptions"), (metrics, "extract_price"), (metrics, "extract_quantity"),
    (health, "lifecycle_ingest"), (health, "lifecycle_format"), (health, "reconnect_attempts_total"),
    (health, "feed_up"), (health, "feeds_running"), (health, "reconnects_hourly"), (health, "uptime_sessions"),
    (health, "reconnect_outcomes"), (health, "error_reason_counts"), (health, "uptime_ratio_daily"),
    (health, "frames_while_down"), (health, "stall_causes"), (health, "feed_health_snapshot"),
    (trades, "trade_normalized_capture"), (trades, "candle_refresh"), (trades, "trade_volume_daily"),
    (trades, "trade_vwap_hourly"), (trades, "candle_multi_interval"),
    (archive, "archive_bytes_daily"), (archive, "archive_rollover"), (archive, "archive_replay"),
    (archive, "book_raw_capture"),
]


def _sql(module, name):
    return getattr(module, f"{name.upper()}_SQL")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    path = os.path.join(data_root, folder)
    if name == "trade_normalized_capture":
        df = capture.trade_normalized_capture(spark, path)
    else:
        df = getattr(module, name)(spark, path)
    assert_same(df, path, _sql(module, name))
