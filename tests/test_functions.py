import math

import pytest
from pyspark.sql import functions as F

from feedlake.functions import extract_price, extract_quantity, is_decimal_numeral, iso_utc_timestamp
from feedlake.operators.metrics import batch_threshold

EXTRACTION_CASES = [
    ('{"p":"1.50","q":"2"}', "1.50"),
    ('{"p":""}', ""),
    ('{"p":"abc"}', "abc"),
    ('{"p":"1.5', None),
    ('{"p": "1"}', None),
    ('{"p":1.5}', None),
    ('{"a":{"p":"7"},"p":"8"}', "7"),
    ('{"p":"a\\"b"}', "a\\"),
    ('x "p":"9" y', "9"),
    (None, None),
    ('{"P":"1"}', None),
]


def test_extract_price_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(EXTRACTION_CASES)], "i int, raw string")
    got = {r.i: r.v for r in df.select("i", extract_price(F.col("raw")).alias("v")).collect()}
    assert [got[i] for i in range(len(EXTRACTION_CASES))] == [e for _, e in EXTRACTION_CASES]


def test_extract_quantity_uses_q_marker(spark):
    df = spark.createDataFrame([('{"p":"1","q":"0.25"}',), ('{"q":"x',), ('{"q":""}',)], "raw string")
    assert [r.v for r in df.select(extract_quantity(F.col("raw")).alias("v")).collect()] == ["0.25", None, ""]


@pytest.mark.parametrize("text,ok", [("1", True), ("-12.50", True), ("0.0001", True), ("1.", False), (".5", False),
                                     ("1e3", False), ("", False), ("n/a", False), (" 1", False), ("+1", False)])
def test_decimal_numeral(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_decimal_numeral(F.col("t")).alias("v")).first().v is ok


def test_iso_utc_timestamp(spark):
    rows = [("2025-03-01T12:00:00.123456Z",), ("2025-03-01T12:00:00Z",), ("2025-03-01 12:00:00Z",),
            ("2025-03-01T12:00:00.123456",), ("2025-02-30T00:00:00Z",), ("2025-03-01T12:00:00+00:00",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.v for r in df.select(iso_utc_timestamp(F.col("t")).alias("v")).collect()]
    assert got[0] is not None and got[0].microsecond == 123456
    assert got[1] is not None
    assert got[2:] == [None] * 5


@pytest.mark.parametrize("capacity,trigger,t", [(1000, 0.8, 800), (100, 0.29, 29), (100, 0.53, 52), (3, 0.2, 1),
                                                (1000, 1.0, 1000), (5, 0.0, 1)])
def test_batch_threshold_uses_32_bit_floats(capacity, trigger, t):
    assert batch_threshold(capacity, trigger) == t


@pytest.mark.parametrize("capacity,trigger", [(0, 0.8), (-1, 0.5), (10, 2.0), (10, -1.0), (10, math.nan), (1.5, 0.5)])
def test_batch_threshold_rejects_bad_arguments(capacity, trigger):
    with pytest.raises(ValueError):
        batch_threshold(capacity, trigger)
