"""Decoders that take a number the same with or without quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import is_decimal_numeral, is_strict_json
from feedlake.operators import decode

NUMBERS = {
    "ticks": [*schemas.TICKER_NUMBERS, "bid_qyt"],
    "book": ["price", "qty"],
    "orders": ["limit_price", "order_qty"],
}


def unquoted(raw: Column, names: list[str]) -> Column:
    """``raw`` with plain decimal numerals in fields of these names, and whole numbers in ``checksum``, freed of their quotes.

    JSON allows no leading zeros, so these go too.  Inside of text a quote
    has a backslash before it and never matches.
    """
    field = "|".join(names)
    plain = F.regexp_replace(raw, rf'"({field})"(\s*:\s*)"(-?)0*([0-9]+(?:\.[0-9]+)?)"', r'"$1"$2$3$4')
    return F.regexp_replace(plain, r'"checksum"(\s*:\s*)"(-?)0*([0-9]+)"', r'"checksum"$1$2$3')


def classify_requoted(frames: DataFrame, feed_type: str) -> DataFrame:
    """Frames of one feed classified as by its capture, but for the quotes of numbers.

    A trade needs a strict JSON object whose own ``p`` and ``q`` are plain decimal numerals.
    """
    if feed_type != "trades":
        kept = F.col("raw").alias("_raw")
        rewritten = frames.select(*frames.columns, kept).withColumn("raw", unquoted(F.col("raw"), NUMBERS[feed_type]))
        return decode.CLASSIFIERS[feed_type](rewritten).withColumn("raw", F.col("_raw")).drop("_raw")
    # Quoted, a number keeps its own spelling.
    quoted = F.regexp_replace("raw", r'"([pq])"(\s*:\s*)(-?[0-9][^\s,}]*)', r'"$1"$2"$3"')
    fields = F.from_json(quoted, "p string, q string", schemas.STRICT_JSON)
    texts = frames.withColumn("_fields", fields).withColumns({"_price_text": F.col("_fields.p"), "_qty_text": F.col("_fields.q")}).drop("_fields")
    good = is_strict_json(F.col("raw")) & F.ltrim("raw").startswith("{")
    for name in ("_price_text", "_qty_text"):
        good = good & is_decimal_numeral(F.col(name)) & F.col(name).try_cast(schemas.PRICE).isNotNull()
    return texts.withColumn("_status", F.when(F.coalesce(good, F.lit(False)), "ok").otherwise("bad_trade"))
