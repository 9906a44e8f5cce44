"""Spark schemas of the feed payloads and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_KEY = ["provider", "symbol", "feed_type"]
FRAME_ID = FEED_KEY + ["seq"]

FRAME_COLUMNS = ["provider", "symbol", "feed_type", "seq", "recv_ts", "frame_kind", "raw"]

FRAMES = T.StructType([
    T.StructField("provider", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("feed_type", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("recv_ts", T.TimestampType(), False),
    T.StructField("frame_kind", T.StringType(), False),
    T.StructField("raw", T.StringType(), True),
])

LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Strict JSON: no single quotes, no NaN or Infinity literals.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()


def _fields(*pairs):
    return [T.StructField(name, kind, True) for name, kind in pairs]


# Ticker (L1) item.  ``bid_qyt`` is the older spelling of ``bid_qty``.
TICKER_ITEM = T.StructType(_fields(
    ("symbol", _S), ("timestamp", _S),
    ("ask", _D), ("ask_qty", _D), ("bid", _D), ("bid_qty", _D), ("bid_qyt", _D),
    ("change", _D), ("change_pct", _D), ("high", _D), ("last", _D), ("low", _D),
    ("volume", _D), ("vwap", _D),
))
TICKER_NUMBERS = ["ask", "ask_qty", "bid", "bid_qty", "change", "change_pct",
                  "high", "last", "low", "volume", "vwap"]

BOOK_LEVEL = T.StructType(_fields(("price", _D), ("qty", _D)))
BOOK_ITEM = T.StructType(_fields(
    ("symbol", _S), ("timestamp", _S), ("checksum", _L),
    ("bids", T.ArrayType(BOOK_LEVEL)), ("asks", T.ArrayType(BOOK_LEVEL)),
))

ORDER_ENTRY = T.StructType(_fields(
    ("event", _S), ("order_id", _S), ("limit_price", _D), ("order_qty", _D), ("timestamp", _S),
))
ORDER_ITEM = T.StructType(_fields(
    ("symbol", _S), ("timestamp", _S), ("checksum", _L),
    ("bids", T.ArrayType(ORDER_ENTRY)), ("asks", T.ArrayType(ORDER_ENTRY)),
))


def envelope(item: T.StructType) -> T.StructType:
    """``{channel, type, data: [item]}`` as the framed value ``v``, plus the corrupt-record column."""
    message = T.StructType(_fields(("channel", _S), ("type", _S), ("data", T.ArrayType(item))))
    return T.StructType(_fields(("v", message), ("_corrupt", _S)))


PRICE = T.DecimalType(28, 10)
VOLUME = T.DecimalType(38, 10)
