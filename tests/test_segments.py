import datetime as dt
import os
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.operators.segments import _split_files, segment_folder_messages, segment_import, segment_integrity, segment_messages, split_segment
from feedlake.plans.inputs import Capture

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def body(messages, count=None):
    parts = [struct.pack("<Q", len(messages) if count is None else count)]
    for m in messages:
        b = m if isinstance(m, bytes) else m.encode("utf-8")
        parts += [struct.pack("<Q", len(b)), b]
    return b"".join(parts)


def test_each_file_is_passed_on_before_the_next_is_split():
    # Three files made up for the test come in one batch.
    bodies = [body([f"{i}", "x"]) for i in range(3)]
    split = _split_files(iter([pa.RecordBatch.from_pydict({"path": ["a", "b", "c"], "length": [len(b) for b in bodies], "content": bodies})]))
    assert [[(r["path"], r["_split"]["messages"]) for r in batch.to_pylist()] for batch in split] == [[("a", ["0", "x"])], [("b", ["1", "x"])], [("c", ["2", "x"])]]


def test_segment_layout_bytes():
    expected = bytes.fromhex("0200000000000000" "0100000000000000" "61" "0300000000000000" "c3a921")
    assert body(["a", "é!"]) == expected and len(expected) == 28
    assert split_segment(expected)["messages"] == ["a", "é!"]


def test_split_statuses():
    good = body(["{}", "x"])
    assert split_segment(good)["status"] == "ok"
    assert split_segment(b"")["status"] == "truncated" and split_segment(b"")["declared"] is None
    assert split_segment(good[:-1]) == {"declared": 2, "decoded": 1, "status": "truncated", "bad_utf8": False,
                                        "messages": ["{}"]}
    assert split_segment(good + b"\x00")["status"] == "trailing_bytes"
    bad = split_segment(body([b"\xff\xfe"]))
    assert bad["bad_utf8"] and bad["messages"] == [None] and bad["status"] == "ok"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=12))
def test_split_round_trip(messages):
    out = split_segment(body(messages))
    assert out["messages"] == messages and out["status"] == "ok" and out["decoded"] == len(messages)


def test_import_and_integrity(spark):
    t = dt.datetime(2025, 3, 1)
    # Segment bodies below are made up for the test; the second file is deliberately cut short.
    files = [
        ("cap/a/book_BTCUSD_1740787200000.bin", t, 0, body(['{"channel":"book"}', "{bad"])),
        ("cap/a/book_BTCUSD_1740787200500.bin", t, 0, body(["m3"])),
        ("cap/a/book_XBTUSD_1740787200250.bin", t, 0, body(["m2"])),
        ("cap/a/orders_NEWUSD_1740787200000.bin", t, 0, body(["o1"])[:-1]),
        ("cap/a/ticks_ABC_1740787200000.bin", t, 0, body(["t1"]) + b"zz"),
        ("cap/a/collector.pid", t, 0, b"123\n"),
    ]
    df = spark.createDataFrame([(p, m, len(c), c) for p, m, _, c in files], FILE_SCHEMA)
    aliases = spark.createDataFrame([("BTCUSD", "BTC/USD"), ("XBTUSD", "BTC/USD")], "file_symbol string, symbol string")
    frames, rejects = segment_import(df, aliases)
    got = sorted((r.symbol, r.feed_type, r.seq, r.pos, r.raw, r.source_path) for r in frames.collect())
    assert got == [
        ("BTC/USD", "book", 0, 0, '{"channel":"book"}', "cap/a/book_BTCUSD_1740787200000.bin"),
        ("BTC/USD", "book", 1, 1, "{bad", "cap/a/book_BTCUSD_1740787200000.bin"),
        ("BTC/USD", "book", 2, 0, "m2", "cap/a/book_XBTUSD_1740787200250.bin"),
        ("BTC/USD", "book", 3, 0, "m3", "cap/a/book_BTCUSD_1740787200500.bin"),
    ]
    assert frames.first().recv_ts == dt.datetime(2025, 3, 1, 0, 0, 0)
    assert sorted((r.path.split("/")[-1], r.reason) for r in rejects.collect()) == [
        ("collector.pid", "not_segment"), ("orders_NEWUSD_1740787200000.bin", "truncated"),
        ("ticks_ABC_1740787200000.bin", "trailing_bytes")]
    report = {r.path.split("/")[-1]: (r.declared, r.decoded, r.invalid_json, r.status)
              for r in segment_integrity(df).collect()}
    assert report["book_BTCUSD_1740787200000.bin"] == (2, 2, 1, "ok")
    assert report["orders_NEWUSD_1740787200000.bin"] == (1, 0, 0, "truncated")
    assert report["ticks_ABC_1740787200000.bin"] == (1, 1, 1, "trailing_bytes")
    assert report["collector.pid"][3] == "not_segment"


def test_flush_times_beyond_the_calendar_are_no_segments(spark):
    # File names made up for the test.
    names = [f"cap/book_BTCUSD_{digits}.bin" for digits in ("1740787200000123456", "9" * 40, "253402300800000", "253402300799999")]
    files = spark.createDataFrame([(name, None, 8, body([])) for name in names], FILE_SCHEMA)
    found = {r.path: (r.status, r.stream_type, r.flush_ts is None) for r in segment_integrity(files).collect()}
    assert [found[name] for name in names] == [("not_segment", None, True)] * 3 + [("ok", "book", False)]
    aliases = spark.createDataFrame([], "file_symbol string, symbol string")
    assert {r.path: r.reason for r in segment_import(files, aliases)[1].collect()} == {name: "not_segment" for name in names[:3]}


def test_large_files_are_read_in_stretches(spark, odd, scratch_dir):
    # Besides the capture's files there are some made up for the test: damaged ones, and one without messages.
    files = {r.path: bytes(r.content) for r in Capture(spark, odd).segments.collect()}
    files |= {f"cap ture/{name}": data for name, data in {
        "book_BTCUSD_1740787200000.bin": body(["é", "", "x" * 5000, "y"]), "book_BTCUSD_1740787200001.bin": body(["a", b"\xff", "b"]),
        "book_BTCUSD_1740787200002.bin": body([]), "book_BTCUSD_1740787200003.bin": body(["a"]) + b"z", "orders_A_1740787200004.bin": body(["a", "b"], 3),
        "ticks_A_1740787200006.bin": body(["a"])[:12], "ticks_A_x.bin": body(["a"])}.items()}
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/{path}", "wb") as file:
            file.write(data)
    aliases = Capture(spark, odd).aliases
    table = spark.createDataFrame([(f"file:{scratch_dir}/{path}", None, len(data), bytearray(data)) for path, data in files.items()], FILE_SCHEMA)
    wanted, found = segment_messages(table, aliases), segment_folder_messages(spark, scratch_dir, aliases, stretch_bytes=3000)
    for a, b in zip(wanted, found):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())) != []
