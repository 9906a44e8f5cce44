"""Helpers shared by the corpus operators: scratch tables, gapless ranks and Arrow conversions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.session import work_dir

#: A side of a join is broadcast only when it is known to hold at most this many narrow rows.
BROADCAST_ROWS = 100_000
#: Rows that one window partition ranks at most, on average.
RANK_ROWS = 1_000_000


class Scratch:
    """Intermediate tables of one run, below the checkpoint folder that the cluster shares.

    A saved table is computed once and survives lost executors.  ``drop``
    deletes a table that this run saved and no longer reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.names = spark, work_dir(spark, job), set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        if name in self.names:
            self.names.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def rank_buckets(rows: int, least: int = 32) -> int:
    """Buckets over which ``gapless_rank`` should spread a table of ``rows`` rows."""
    return max(least, -(-rows // RANK_ROWS))


def gapless_rank(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in the order of ``bucket`` and then of ``order``.

    One window over a whole group would put a hot group into one task.  Here
    the window covers a bucket of a group, and a small table of bucket sizes
    gives the rank at which each bucket starts.  Group columns hold no nulls.
    """
    keys = [*group, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_in", F.row_number().over(within) - 1).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_in")).drop("_bucket", "_in", "_start"))


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` allow it; otherwise Spark picks the join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A list column without nulls whose lists are equally long, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def finite_vector(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def spanning_edges(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` edges that connect the same nodes ``0..n-1`` as the given edges do.

    Every node takes the smallest label among its neighbours until nothing
    changes; the result links each node with its label.
    """
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    nodes = np.flatnonzero(label != np.arange(n))
    return nodes, label[nodes]
