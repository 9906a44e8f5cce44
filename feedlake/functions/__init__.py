"""Column-level functions: substring extraction, strict JSON checks, time parsing."""

from feedlake.functions.text import extract_marked, extract_price, extract_quantity, is_decimal_numeral
from feedlake.functions.json import closes_twice, framed_object, is_strict_json, json_object_has_key
from feedlake.functions.timeparse import iso_utc_timestamp, is_iso_utc

__all__ = [
    "extract_marked", "extract_price", "extract_quantity", "is_decimal_numeral",
    "closes_twice", "framed_object", "is_strict_json", "json_object_has_key", "iso_utc_timestamp", "is_iso_utc",
]
