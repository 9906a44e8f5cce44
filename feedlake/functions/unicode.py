"""Text normalisation that Spark SQL has no built-in for."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's UDF code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@pandas_udf(StringType())
def _reason_key(text: pd.Series) -> pd.Series:
    return text.str.strip().str.normalize("NFC").str.lower()


def reason_key(text: Column) -> Column:
    """Edge white space removed, Unicode NFC, lower-cased: the grouping key of an error reason.

    Arrow-batched; callers aggregate first so it runs once per distinct
    reason and group, not once per log line.
    """
    return _reason_key(text)
