"""Exact order statistics per group without gathering a group in one task.

An approximate quantile summary (bounded memory per group) brackets the
wanted rank between two values ``lo`` and ``hi``.  Values below ``lo`` are
only counted; the distinct values inside ``[lo, hi]`` are counted each and
their counts summed up by a window, so a value that fills half a group is one
row there.  The result is the exact element at rank ``ceil(q * n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ACCURACY = 100_000


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                   out: str = "quantile", accuracy: int = ACCURACY) -> DataFrame:
    """One row per group: ``n`` and ``out`` = the value at rank ``ceil(q * n)`` (1-based) in ascending order.

    Null values are ignored.
    """
    keys = list(keys)
    eps = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    bounds = (vals.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"))
              .select(*keys, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                      F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(q))).cast("bigint").alias("_k")))
    placed = vals.join(bounds, keys, "inner")
    # All values below the bracket share one row, which sorts first.
    counted = (placed.where(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, "n", "_k", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_same")))
    up_to = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counted.withColumn("_r", F.sum("_same").over(up_to)).where("_r >= _k and _r - _same < _k")
    return reached.select(*keys, "n", F.col("_v").alias(out))
