import json

import duckdb

from feedlake.operators.payloads import fields_of
from feedlake.plans import capture


def test_fields_of_odd_payloads():
    # Payloads are made up for the test.
    payload = r' {"a": [{"b": 1, "b": "x"}, [null, 2.5]], "c.d": {}, "e": true} '
    assert set(fields_of(payload)) == {
        ("a", "array"), ("a[]", "object"), ("a[]", "array"), ("a[].b", "number"), ("a[].b", "string"),
        ("a[][]", "null"), ("a[][]", "number"), ("c.d", "object"), ("e", "boolean")}
    for text in (None, "", "[1]", "3", "{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1} x', '{"a": '):
        assert fields_of(text) == []
    assert fields_of(r'{"\ud800": 1}') == [("?", "number")]


def test_every_top_level_field_is_listed(spark, odd):
    rows = duckdb.sql(f"SELECT DISTINCT provider, symbol, feed_type, seq, raw FROM '{odd}/feed_frames.parquet' WHERE frame_kind = 'text'").fetchall()
    wanted = {}
    for provider, _, feed, _, raw in rows:
        try:
            message = json.loads(raw)
        except (TypeError, ValueError):
            continue
        for key in message if isinstance(message, dict) else ():
            wanted[provider, feed, key] = wanted.get((provider, feed, key), 0) + 1
    got = {}
    for r in capture.payload_schema_drift(spark, odd).collect():
        if "." not in r.path and "[" not in r.path:
            got[r.provider, r.feed_type, r.path] = got.get((r.provider, r.feed_type, r.path), 0) + r.frames
    assert got == wanted and got
