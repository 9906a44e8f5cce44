"""Exchange-to-collector delay of decoded data items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.quantiles import exact_quantile

KEY = ["provider", "symbol", "feed_type"]


def lag_ms():
    return (F.unix_micros("recv_ts") - F.unix_micros("event_ts")) / 1000.0


def latency_stats(items: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    return (items.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("items"), F.min("lag_ms").alias("min_ms"), F.avg("lag_ms").alias("avg_ms"),
                 F.max("lag_ms").alias("max_ms"), F.count_if(F.col("lag_ms") > late_ms).alias("late")))


def latency_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (items.groupBy(*KEY).agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select(*KEY, "items", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def late_items(items: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    return (items.where(F.col("lag_ms") > late_ms)
            .select(*KEY, "seq", "item", "recv_ts", "event_ts", "lag_ms"))


def latency_outliers(items: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per key and UTC day, items delayed more than ``factor`` times the key's lower median delay."""
    med = exact_quantile(items, KEY, "lag_ms", 0.5, "median_ms").drop("n")
    flagged = (items.join(med, KEY, "inner")
               .where(F.col("lag_ms") > F.lit(factor) * F.greatest(F.col("median_ms"), F.lit(1.0))))
    return (flagged.groupBy(*KEY, F.to_date("recv_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("outliers"), F.max("lag_ms").alias("max_ms"),
                 F.max("median_ms").alias("median_ms")))
