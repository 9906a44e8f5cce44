"""The fields that payloads really carry."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", tuple: "object"}


def _not_json(text: str):
    raise ValueError(text)


def fields_of(raw: str | None) -> list[tuple[str, str]]:
    """Distinct ``(path, json_type)`` of all values inside a strict JSON object; none for any other text.

    ``a[].b`` is the field ``b`` of the objects in the array ``a``.
    """
    try:
        # Objects become tuples of pairs, so a repeated key keeps all of its values.
        top = json.loads(raw or "", object_pairs_hook=tuple, parse_int=float, parse_constant=_not_json)
    except ValueError:
        return []
    found, open_values = set(), [("", top)] if isinstance(top, tuple) else []
    while open_values:
        path, value = open_values.pop()
        inner = ([(f"{path}.{key}" if path else key, v) for key, v in value] if isinstance(value, tuple)
                 else [(f"{path}[]", v) for v in value])
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (tuple, list))]
    # Half of a surrogate pair is no text; it is read as a question mark.
    return [(path.encode("utf-8", "replace").decode(), kind) for path, kind in found]


@F.pandas_udf(T.ArrayType(T.StructType().add("path", "string").add("json_type", "string")))
def payload_fields(raw: pd.Series) -> pd.Series:
    return raw.map(lambda text: [{"path": path, "json_type": kind} for path, kind in fields_of(text)])


def schema_drift(text: DataFrame) -> DataFrame:
    """Each field and type in the payloads of a provider's feed, with its number of frames and their time range."""
    return (text.select("provider", "feed_type", "recv_ts", F.explode(payload_fields("raw")).alias("field"))
            .groupBy("provider", "feed_type", "field.path", "field.json_type")
            .agg(F.count(F.lit(1)).alias("frames"), F.min("recv_ts").alias("first_recv_ts"), F.max("recv_ts").alias("last_recv_ts")))
