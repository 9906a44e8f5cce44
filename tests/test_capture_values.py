import collections
import datetime as dt
import os

import duckdb
import pytest

from feedlake.plans import capture, latency
from tests import brute


def _ts(text):
    base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    frac = text[19:-1]
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros)


def _decoded(folder, feed_type, snapshot, normalized_only):
    path = os.path.join(folder, "feed_frames.parquet")
    con = duckdb.connect()
    sql = f"SELECT DISTINCT provider, symbol, seq, recv_ts, raw FROM '{path}' WHERE frame_kind = 'text' AND feed_type = ?"
    if normalized_only:
        sql = f"""SELECT DISTINCT f.provider, f.symbol, f.seq, f.recv_ts, f.raw FROM '{path}' f
                  JOIN (SELECT DISTINCT s.provider, s.symbol, s.feed_type FROM '{folder}/subscriptions.parquet' s
                        JOIN '{folder}/capabilities.parquet' c USING (provider)
                        WHERE s.mode = 'normalized' AND list_contains(c.feed_types, s.feed_type)) u
                  USING (provider, symbol, feed_type) WHERE f.frame_kind = 'text' AND f.feed_type = ?"""
    out = []
    for p, s, q, ts, raw in con.execute(sql, [feed_type]).fetchall():
        status, m = brute.classify(raw, *brute.RULES[feed_type], snapshot=snapshot)
        if status == "ok":
            out += [(p, s, q, ts.replace(tzinfo=None), m.get("type"), i, it) for i, it in enumerate(m["data"])]
    return out


def test_book_capture_values(spark, odd):
    expected = collections.Counter()
    for p, s, q, ts, typ, i, it in _decoded(odd, "book", False, True):
        for side, key in (("bid", "bids"), ("ask", "asks")):
            for pos, lv in enumerate(it[key]):
                expected[(p, s, q, i, side, pos, it["symbol"], ts, typ, _ts(it["timestamp"]), it["checksum"],
                          float(lv["price"]), float(lv["qty"]))] += 1
    got = collections.Counter(tuple(r) for r in capture.book_normalized_capture(spark, odd).collect())
    assert got == expected and expected


def test_ticker_capture_values(spark, odd):
    expected = collections.Counter()
    for p, s, q, ts, typ, i, it in _decoded(odd, "ticks", False, True):
        bq = it["bid_qty"] if "bid_qty" in it else it["bid_qyt"]
        expected[(p, s, q, i, it["symbol"], ts, typ, _ts(it["timestamp"]), float(it["ask"]), float(it["ask_qty"]),
                  float(it["bid"]), float(bq), float(it["change"]), float(it["change_pct"]), float(it["high"]),
                  float(it["last"]), float(it["low"]), float(it["volume"]), float(it["vwap"]))] += 1
    got = collections.Counter(tuple(r) for r in capture.ticker_normalized_capture(spark, odd).collect())
    assert got == expected and expected


def test_orders_capture_values(spark, odd):
    expected = collections.Counter()
    for p, s, q, ts, typ, i, it in _decoded(odd, "orders", False, True):
        for side, key in (("bid", "bids"), ("ask", "asks")):
            for pos, e in enumerate(it[key]):
                expected[(p, s, q, i, side, pos, it["symbol"], ts, typ, _ts(it["timestamp"]), it["checksum"],
                          e["order_id"], _ts(e["timestamp"]), float(e["limit_price"]), float(e["order_qty"]))] += 1
    got = collections.Counter(tuple(r) for r in capture.orders_normalized_capture(spark, odd).collect())
    assert got == expected and expected


def test_latency_stats_and_late_items(spark, odd):
    lags = collections.defaultdict(list)
    late = set()
    for feed_type in ("ticks", "book", "orders"):
        for p, s, q, ts, typ, i, it in _decoded(odd, feed_type, True, False):
            lag = (ts - _ts(it["timestamp"])) / dt.timedelta(milliseconds=1)
            lags[(p, s, feed_type)].append(lag)
            if lag > 60000:
                late.add((p, s, feed_type, q, i))
    got = {(r.provider, r.symbol, r.feed_type): r for r in latency.feed_latency_stats(spark, odd).collect()}
    assert got.keys() == lags.keys()
    for k, v in lags.items():
        r = got[k]
        assert (r.items, r.late) == (len(v), sum(x > 60000 for x in v))
        assert (r.min_ms, r.max_ms) == pytest.approx((min(v), max(v))) and r.avg_ms == pytest.approx(sum(v) / len(v))
    assert {(r.provider, r.symbol, r.feed_type, r.seq, r.item) for r in latency.late_items(spark, odd).collect()} == late
    med = {(r.provider, r.symbol, r.feed_type, r.day): r for r in latency.symbol_day_latency_outliers(spark, odd).collect()}
    for r in med.values():
        v = sorted(lags[(r.provider, r.symbol, r.feed_type)])
        assert r.median_ms == pytest.approx(v[(len(v) + 1) // 2 - 1])


def test_quantile_jobs_are_exact_for_small_groups(spark, odd, sf001):
    import math
    from feedlake.plans import trades
    for folder in (odd, sf001):
        lags = collections.defaultdict(list)
        for feed_type in ("ticks", "book", "orders"):
            for p, s, q, ts, typ, i, it in _decoded(folder, feed_type, True, False):
                lags[(p, s, feed_type)].append((ts - _ts(it["timestamp"])) / dt.timedelta(milliseconds=1))
        got = {(r.provider, r.symbol, r.feed_type): r for r in latency.feed_latency_quantiles(spark, folder).collect()}
        assert got.keys() == lags.keys()
        for k, v in lags.items():
            r, s = got[k], sorted(v)
            pick = [s[max(1, math.ceil(q * len(s))) - 1] for q in (0.5, 0.95, 0.99)]
            if len(s) < 100:
                assert [r.p50_ms, r.p95_ms, r.p99_ms] == pytest.approx(pick)
            else:
                for q, val in zip((0.5, 0.95, 0.99), (r.p50_ms, r.p95_ms, r.p99_ms)):
                    lo, hi = s.index(val) + 1, len(s) - s[::-1].index(val)
                    target = max(1, math.ceil(q * len(s)))
                    slack = max(1, 0.01 * len(s))
                    assert lo - slack <= target <= hi + slack
        sizes = collections.defaultdict(list)
        for r in capture.trade_normalized_capture(spark, folder).collect():
            sizes[(r.provider, r.symbol)].append(float(r.qty))
        got = {(r.provider, r.symbol): r for r in trades.trade_size_quantiles(spark, folder).collect()}
        assert got.keys() == sizes.keys()
        for k, v in sizes.items():
            s = sorted(v)
            if len(s) < 100:
                assert [got[k].q50, got[k].q90, got[k].q99] == [s[max(1, math.ceil(q * len(s))) - 1]
                                                               for q in (0.5, 0.9, 0.99)]
