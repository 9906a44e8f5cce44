import collections
import datetime as dt
import os
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import sequence
from feedlake.operators.archive import ordinal_by
from feedlake.operators.frames import distinct_text_frames
from feedlake.operators.quantiles import exact_quantile
from feedlake.plans import archive, orders
from tests import brute


def test_bucketed_count_batches_equal_one_bucket(spark, sf001):
    text = distinct_text_frames(spark.read.parquet(os.path.join(sf001, "feed_frames.parquet")))
    whole = {tuple(r) for r in sequence.count_batches(text, 100, 0.29).collect()}
    split = {tuple(r) for r in sequence.count_batches(text, 100, 0.29, target_rows=7).collect()}
    assert whole == split and len(whole) > 0


def test_raw_book_frames_are_numbered_alike_in_small_buckets(spark, odd):
    # A task holds the payloads of a bucket.
    usual, small, whole = ({tuple(r) for r in archive.book_raw_capture(spark, odd, **rows).collect()} for rows in ({}, {"bucket_rows": 7}, {"bucket_rows": 10 ** 6}))
    assert usual == small == whole and len(usual) > 0


def test_bucketed_silence_gaps_equal_one_bucket(spark, sf001):
    text = distinct_text_frames(spark.read.parquet(os.path.join(sf001, "feed_frames.parquet")))
    whole = {tuple(r) for r in sequence.silence_gaps(text, 300).collect()}
    split = {tuple(r) for r in sequence.silence_gaps(text, 300, target_rows=5).collect()}
    assert whole == split and len(whole) > 0


def test_count_batches_small_case(spark):
    t0 = dt.datetime(2025, 3, 1)
    rows = [("kraken", "A/B", "book", s, t0, "text", "x") for s in (5, 1, 9, 3, 7, 3)]
    rows += [("kraken", "C/D", "book", 2, t0, "text", "y")]
    df = spark.createDataFrame(rows, schemas.FRAMES)
    got = sorted(tuple(r) for r in sequence.count_batches(df, 3, 0.67, target_rows=2).collect())
    # T = trunc(3 * 0.67) = 2 with 32-bit floats.
    assert got == [("kraken", "A/B", "book", 1, 0, 0, True), ("kraken", "A/B", "book", 3, 0, 1, True),
                   ("kraken", "A/B", "book", 5, 1, 0, True), ("kraken", "A/B", "book", 7, 1, 1, True),
                   ("kraken", "A/B", "book", 9, 2, 0, False), ("kraken", "C/D", "book", 2, 0, 0, False)]


def test_exact_quantile_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(5000)]
    rows += [("cold", rnd.random()) for _ in range(37)] + [("one", 3.0), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.quantile) for r in exact_quantile(df, ["k"], "v", 0.5, accuracy=50).collect()}
    for key in ("hot", "cold", "one"):
        vals = sorted(v for k, v in rows if k == key)
        rank = int(np.ceil(0.5 * len(vals)))
        assert got[key] == (len(vals), vals[rank - 1])
    assert "nul" not in got


def test_ordinal_by_numbers_rows_in_order(spark):
    rnd = random.Random(3)
    rows = [(dt.datetime(2025, 3, 1) + dt.timedelta(seconds=rnd.randint(0, 7200)), rnd.randint(0, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "ts timestamp, s int")
    got = sorted((r.ordinal, r.ts, r.s) for r in ordinal_by(df, ["ts", "s"], F.date_trunc("minute", "ts")).collect())
    assert [o for o, _, _ in got] == list(range(300))
    assert [(t, s) for _, t, s in got] == sorted(rows)


def _replay_book(path):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT provider, symbol, seq, recv_ts, raw FROM '{path}' WHERE frame_kind='text' AND feed_type='book'"
    ).fetchall()
    items = []
    for p, s, q, ts, raw in rows:
        status, m = brute.classify(raw, *brute.RULES["book"], snapshot=True)
        if status == "ok":
            items += [((ts, s, q, i), p, it, m.get("type"), q) for i, it in enumerate(m["data"])]
    books = collections.defaultdict(dict)
    for _, p, it, typ, q in sorted(items, key=lambda x: x[0]):
        book = books[(p, it["symbol"])]
        if typ == "snapshot":
            book.clear()
        for side, key in (("bid", "bids"), ("ask", "asks")):
            for lv in it[key]:
                if lv["qty"] == 0:
                    book.pop((side, float(lv["price"])), None)
                else:
                    book[(side, float(lv["price"]))] = (float(lv["qty"]), q)
    return collections.Counter((p, s, side, price, qty, q) for (p, s), b in books.items()
                               for (side, price), (qty, q) in b.items())


def _replay_l3(path):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT provider, symbol, seq, recv_ts, raw FROM '{path}' WHERE frame_kind='text' AND feed_type='orders'"
    ).fetchall()
    items = []
    for p, s, q, ts, raw in rows:
        status, m = brute.classify(raw, *brute.RULES["orders"], snapshot=True)
        if status == "ok":
            items += [((ts, s, q, i), p, it, m.get("type"), q) for i, it in enumerate(m["data"])]
    books = collections.defaultdict(dict)
    for _, p, it, typ, q in sorted(items, key=lambda x: x[0]):
        book = books[(p, it["symbol"])]
        if typ == "snapshot":
            book.clear()
        for side, key in (("ask", "asks"), ("bid", "bids")):
            for e in it[key]:
                if e.get("event") == "delete" or e["order_qty"] == 0:
                    book.pop(e["order_id"], None)
                else:
                    book[e["order_id"]] = (side, float(e["limit_price"]), float(e["order_qty"]), q)
    return collections.Counter((p, s, oid) + v for (p, s), b in books.items() for oid, v in b.items())


def test_book_state_matches_replay(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        got = collections.Counter((r.provider, r.symbol, r.side, r.price, r.qty, r.last_seq)
                                  for r in orders.book_state_rebuild(spark, path).collect())
        assert got == _replay_book(os.path.join(path, "feed_frames.parquet"))


def test_l3_book_matches_replay(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        got = collections.Counter((r.provider, r.symbol, r.order_id, r.side, r.price, r.qty, r.last_seq)
                                  for r in orders.l3_book_rebuild(spark, path).collect())
        assert got == _replay_l3(os.path.join(path, "feed_frames.parquet"))


def test_distinct_orders_approx_within_bounds(spark, sf001):
    exact = {(r.provider, r.symbol, r.day): (r.orders, r.entries) for r in orders.distinct_orders_daily(spark, sf001).collect()}
    approx = {(r.provider, r.symbol, r.day): (r.orders_est, r.entries) for r in orders.distinct_orders_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (n, entries) in exact.items():
        est, e2 = approx[k]
        assert e2 == entries
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def _replay_hourly(path):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT provider, symbol, seq, recv_ts, raw FROM '{path}' WHERE frame_kind='text' AND feed_type='book'"
    ).fetchall()
    items = []
    for p, s, q, ts, raw in rows:
        status, m = brute.classify(raw, *brute.RULES["book"], snapshot=True)
        if status == "ok":
            items += [((ts, s, q, i), p, it, m.get("type")) for i, it in enumerate(m["data"])]
    books = collections.defaultdict(dict)
    tops = {}
    for (ts, _, _, _), p, it, typ in sorted(items, key=lambda x: x[0]):
        key = (p, it["symbol"])
        book = books[key]
        if typ == "snapshot":
            book.clear()
        for side, name in (("bid", "bids"), ("ask", "asks")):
            for lv in it[name]:
                if lv["qty"] == 0:
                    book.pop((side, float(lv["price"])), None)
                else:
                    book[(side, float(lv["price"]))] = lv["qty"]
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        bids = [pr for (sd, pr) in book if sd == "bid"]
        asks = [pr for (sd, pr) in book if sd == "ask"]
        tops[key + (hour,)] = (max(bids) if bids else None, min(asks) if asks else None, len(bids), len(asks))
    return {k: v for k, v in tops.items()}


def test_book_state_hourly_matches_replay(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        got = {(r.provider, r.symbol, r.hour): (r.best_bid, r.best_ask, r.bid_levels, r.ask_levels)
               for r in orders.book_state_hourly(spark, path).collect()}
        assert got == _replay_hourly(os.path.join(path, "feed_frames.parquet"))
