"""Strict JSON validity checks built on Spark's own JSON readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_strict_json(raw: Column) -> Column:
    """True when ``raw`` parses as one strict JSON value (white space around it allowed).

    ``try_parse_json`` rejects single quotes, NaN literals, leading zeros and
    cut-off text, and returns null for them; an empty string is not JSON, nor
    is a value with more text after it.
    """
    # The parser stops after the first value.  Text behind it breaks at least one of these frames.
    framed = [F.concat(F.lit("["), raw, F.lit("]")), F.concat(F.lit('{"v":'), raw, F.lit("}"))]
    first, second = (F.call_function("try_parse_json", text).isNotNull() for text in framed)
    return F.coalesce(first & second, F.lit(False))


def framed_object(raw: Column) -> Column:
    """``raw`` as the only field ``v`` of an object, so that a typed parse also reads what follows it."""
    return F.concat(F.lit('{"v":'), raw, F.lit("}"))


def closes_twice(raw: Column) -> Column:
    """Whether ``raw`` may close more objects than it opens, which ``framed_object`` would hide."""
    return raw.rlike(r"\}\s*\}")


def json_object_has_key(raw: Column, *keys: str) -> Column:
    """True when ``raw`` is a strict JSON object with any of ``keys`` at its top level."""
    top = F.call_function("json_object_keys", raw)
    wanted = F.array(*[F.lit(k) for k in keys])
    return is_strict_json(raw) & F.coalesce(F.arrays_overlap(top, wanted), F.lit(False))
