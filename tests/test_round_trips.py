import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake import schemas
from feedlake.operators import lifecycle as lc
from feedlake.operators.archive import write_raw_archive

EVENT_SCHEMA = ("log_file string, line_no bigint, ts timestamp, level string, provider string, symbol string, "
                "feed_type string, mode string, event string, reason string, attempt bigint, max_attempts bigint")

_text = st.text(alphabet=st.characters(blacklist_categories=("Cc", "Cs", "Zl", "Zp")), min_size=1, max_size=12)
_events = st.tuples(
    st.sampled_from(["started", "stopped", "error", "reconnecting", "reconnected", "reconnect_failed"]),
    st.sampled_from(["trades", "book", "orders", "ticks", "candles"]),
    st.sampled_from([None, "raw", "normalized"]),
    st.integers(min_value=0, max_value=10**6),
    _text.filter(lambda s: " | " not in s and s.strip() == s),
    _text,
)


def _row(i, kind, feed_type, mode, secs, symbol, reason):
    level = {"started": "INFO", "stopped": "INFO", "error": "ERROR"}.get(kind, "WARN")
    attempt = (secs % 9 + 1) if kind == "reconnecting" else None
    return ("made-up.log", i + 1, dt.datetime(2025, 3, 1) + dt.timedelta(seconds=secs), level, "kraken", symbol,
            feed_type, mode, kind, reason if kind == "error" else None, attempt, 5 if attempt else None)


@settings(max_examples=15, deadline=None)
@given(st.lists(_events, min_size=1, max_size=20))
def test_format_then_parse_returns_the_events(spark, events):
    # Events are made up for the test; reasons hold arbitrary text, including " | ".
    rows = [_row(i, *e) for i, e in enumerate(events)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back, unparsed = lc.lifecycle_parse(lc.lifecycle_format(df))
    assert unparsed.count() == 0
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_raw_archive_round_trip(spark, scratch_dir):
    t0 = dt.datetime(2025, 3, 1, 23, 59, 59)
    rows = [("kraken", sym, "book", s, t0 + dt.timedelta(seconds=s), "text", raw)
            for s, (sym, raw) in enumerate([("BTC/USD", '{"a":1}'), ("BTC/USD", ""), ("ETH/USD", None),
                                            ("BTC/USD", "  padded  "), ("ETH/USD", "{cut")] * 7)]
    frames = spark.createDataFrame(rows, schemas.FRAMES)
    path = os.path.join(scratch_dir, "archive")
    write_raw_archive(frames, path, max_rows=3)
    write_raw_archive(frames, path, max_rows=3)
    back = spark.read.parquet(path)
    assert sorted((r.symbol, r.seq, r.raw) for r in back.collect()) == sorted((r[1], r[3], r[6]) for r in rows)
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert files and all(spark.read.parquet(f).count() <= 3 for f in files)
    assert any("BTC%2FUSD" in f for f in files)


def test_replay_from_archive_prunes_partitions(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from feedlake.operators.archive import archive_replay, read_raw_archive
    from feedlake.operators.frames import distinct_text_frames
    from tests.test_plans import plan_of

    text = distinct_text_frames(spark.read.parquet(os.path.join(odd, "feed_frames.parquet")))
    path = os.path.join(scratch_dir, "archive")
    write_raw_archive(text.select("provider", "symbol", "feed_type", "seq", "recv_ts", "raw"), path)
    args = ("TickAndBook", "Millisecond", "2025-03-10 00:00:00", "2025-03-10 06:00:00")
    from_archive = archive_replay(read_raw_archive(spark, path), *args)
    direct = archive_replay(text, *args)
    assert [tuple(r) for r in from_archive.collect()] == [tuple(r) for r in direct.collect()]
    plan = plan_of(from_archive)
    assert any(line.startswith("PartitionFilters") and "day" in line and "feed_type" in line
               for line in plan.splitlines()), plan
    assert direct.count() > 0 and from_archive.agg(F.min("ordinal")).first()[0] == 0
