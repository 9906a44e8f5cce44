import datetime as dt
import json
import math
import zlib
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from feedlake.operators.depth_series import depth_series
from feedlake.plans.inputs import Capture
from tests import brute


def plain_series(frames, instruments):
    """Replays each book message by message, and asks for its best levels at every second."""
    scales = {(i.provider, i.symbol): (i.price_decimals, i.qty_decimals) for i in instruments}
    books = defaultdict(list)
    for f in {(f.conn_id, f.seq): f for f in frames}.values():
        status, message = brute.classify(f.raw, *brute.RULES["book"], snapshot=True)
        for n, item in enumerate(message["data"] if status == "ok" else []):
            books[f.conn_id, item["symbol"]].append((f.recv_ts, f.seq, n, f, message["type"], item))
    found = {}
    for (conn, symbol), items in books.items():
        items.sort(key=lambda x: x[:3])
        sides, states = {"ask": {}, "bid": {}}, []
        for recv, _, _, frame, kind, item in items:
            for side, field in (("bid", "bids"), ("ask", "asks")):
                if kind == "snapshot":
                    sides[side] = {}
                for level in item[field]:
                    sides[side].pop(level["price"], None)
                    if level["qty"]:
                        sides[side][level["price"]] = level["qty"]
                sides[side] = dict(sorted(sides[side].items(), reverse=side == "bid")[:frame.depth])
            states.append((recv.timestamp(), {s: list(levels.items())[:10] for s, levels in sides.items()}, item["checksum"], frame.provider))
        for second in range(math.ceil(states[0][0]), math.floor(states[-1][0]) + 1):
            _, best, checksum, provider = [s for s in states if s[0] <= second][-1]
            scale = scales.get((provider, symbol))
            text = "".join(str(int(Decimal(repr(float(v))) * 10 ** d)) for side in ("ask", "bid") for level in best[side] for v, d in zip(level, scale or (0, 0)))
            for side, levels in best.items():
                for n, (price, qty) in enumerate(levels, 1):
                    found[conn, symbol, second, side, n] = (price, qty, zlib.crc32(text.encode()) == checksum if scale else None)
    return found


def series(df):
    return {(r.conn_id, r.symbol, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp()), r.side, r.level): (r.price, r.qty, r.verified) for r in df.collect()}


def test_series_equals_a_plain_replay(spark, odd):
    cap = Capture(spark, odd)
    found = series(depth_series(cap.book_sessions, cap.instruments))
    assert found == plain_series(cap.book_sessions.collect(), cap.instruments.collect())
    assert sum(verified is True for _, _, verified in found.values()) > 0.5 * len(found) > 0


def test_messages_of_one_second_count_together(spark):
    # Messages made up for the test; the second symbol is no instrument.
    def frame(conn, seq, ms, kind, bids, asks, symbol="A/B"):
        item = {"symbol": symbol, "timestamp": "2025-03-01T00:00:00Z", "checksum": zlib.crc32(b"10151005"),
                "bids": [dict(zip(("price", "qty"), b)) for b in bids], "asks": [dict(zip(("price", "qty"), a)) for a in asks]}
        return conn, seq, "kraken", symbol, 2, dt.datetime(2025, 3, 1) + dt.timedelta(milliseconds=ms), json.dumps({"channel": "book", "type": kind, "data": [item]})
    frames = [frame(1, 1, 0, "update", [], [(10.1, 5)]), frame(1, 2, 900, "update", [(10.0, 7)], []), frame(1, 2, 900, "update", [(10.0, 7)], []),
              frame(1, 3, 1000, "update", [(10.0, 5), (9.0, 1), (8.0, 1)], []), frame(1, 4, 1500, "update", [(10.0, 0)], []),
              frame(1, 5, 3999, "snapshot", [(7.0, 1)], []), frame(1, 6, 4000, "update", [], [(8.0, 1)]), frame(2, 1, 0, "update", [], [(1.0, 1)], "C/D")]
    frames = spark.createDataFrame(frames, "conn_id bigint, seq bigint, provider string, symbol string, depth bigint, recv_ts timestamp, raw string")
    instruments = spark.createDataFrame([("A/B", "kraken", 1, 0)], "symbol string, provider string, price_decimals bigint, qty_decimals bigint")
    found = plain_series(frames.collect(), instruments.collect())
    assert series(depth_series(frames, instruments)) == found
    start = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    prices = lambda second, side: [found[key][0] for key in sorted(found) if key[0] == 1 and key[2:4] == (start + second, side)]
    # A level that fell out of the depth does not come back when a better one goes.
    assert [prices(s, "bid") for s in range(5)] == [[], [10.0, 9.0], [9.0], [9.0], [7.0]] and prices(4, "ask") == [8.0]
    assert {v[2] for k, v in found.items() if k[0] == 2} == {None} and depth_series(frames.where(F.lit(False)), instruments).count() == 0
