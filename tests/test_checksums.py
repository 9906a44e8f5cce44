import zlib
from collections import defaultdict
from decimal import Decimal

from feedlake.operators.checksums import verify_checksums
from feedlake.plans.inputs import Capture
from tests import brute


def plain_checksums(frames, instruments):
    """Replays each connection's books message by message."""
    scales = {(i.provider, i.symbol): (i.price_decimals, i.qty_decimals) for i in instruments}
    books, found = defaultdict(dict), {}
    for f in sorted({(f.conn_id, f.seq): f for f in frames}.values(), key=lambda f: f.seq):
        status, message = brute.classify(f.raw, *brute.RULES["book"], snapshot=True)
        for n, item in enumerate(message["data"] if status == "ok" else []):
            book, scale = (f.conn_id, f.provider, item["symbol"]), scales.get((f.provider, item["symbol"]))
            if message["type"] == "snapshot":
                books[book] = {"asks": {}, "bids": {}}
            text = ""
            for side, levels in books[book].items():
                for level in item[side]:
                    levels.pop(level["price"], None)
                    if level["qty"]:
                        levels[level["price"]] = level["qty"]
                books[book][side] = dict(sorted(levels.items(), reverse=side == "bids")[:f.depth])
                if scale:
                    text += "".join(str(int(Decimal(repr(float(v))) * 10 ** d)) for level in list(books[book][side].items())[:10] for v, d in zip(level, scale))
            found[f.conn_id, item["symbol"], f.seq, n] = (item["checksum"], zlib.crc32(text.encode()) if scale and books[book] else None)
    return found


def test_checksums_equal_a_plain_replay(spark, odd, sf001):
    for folder in (odd, sf001):
        cap = Capture(spark, folder)
        rows = verify_checksums(cap.book_sessions, cap.instruments).collect()
        found = {(r.conn_id, r.symbol, r.seq, r.item): (r.checksum, r.computed) for r in rows}
        assert found == plain_checksums(cap.book_sessions.collect(), cap.instruments.collect()) and len(found) == len(rows)
        assert all(r.match == (r.checksum == r.computed) if r.computed is not None else r.match is None for r in rows)
    # The larger table has lost few frames.
    assert sum(bool(r.match) for r in rows) > 0.9 * len(rows) > 0
