"""Writers that keep reruns and restarts from adding rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new(df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ("day",),
               max_rows: int = 1_000_000, same_day: bool = False,
               days: Sequence | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the table does not hold yet.

    A rerun adds nothing, and rows that turn up late for a written day join
    those already there.  All rows of one key come in one write.  The shuffle
    by partition is a hint, so adaptive execution splits a large day.

    With ``same_day``, copies of a key always share their ``day``, so only
    the table's days that ``df`` touches are searched.  Name them in ``days``
    where finding them in ``df`` would take long.
    """
    if _exists(df.sparkSession, path):
        held = df.sparkSession.read.schema(df.schema).parquet(path)
        if same_day and days is None:
            # One value per calendar day, however many rows there are.
            days = [r.day for r in df.select("day").distinct().collect()]
        if days is not None:
            held = held.where(F.col("day").isin(days) | F.col("day").isNull())
        df = df.join(held.select(*key).distinct(), list(key), "left_anti").select(df.columns)
    (df.hint("rebalance", *partition_by).write.mode("append").option("maxRecordsPerFile", max_rows)
     .partitionBy(*partition_by).parquet(path))


def frame_days(frames: DataFrame) -> list:
    """The days of ``frames``, one value per calendar day however many rows there are.  Only ``recv_ts`` is read."""
    return [r.day for r in frames.select(F.to_date("recv_ts").alias("day")).distinct().collect()]


def merge_frames(spark: SparkSession, frames: DataFrame, path: str) -> None:
    """Upsert frames into the master table at ``path`` on ``(provider, symbol, feed_type, seq)``.

    Rows with one key are copies, so an upsert is an insert of the keys not
    yet present, and only the days in ``frames`` are searched for them.  The
    master is partitioned by ``feed_type`` and ``day``.  Merging the same
    input again adds nothing.
    """
    new = (frames.select(*schemas.FRAME_COLUMNS).dropDuplicates(schemas.FRAME_ID)
           .withColumn("day", F.to_date("recv_ts")))
    append_new(new, path, schemas.FRAME_ID, ("feed_type", "day"), days=frame_days(frames))


def read_master_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.FRAME_COLUMNS)


def replace_days(df: DataFrame, path: str, day_column: str = "day", max_rows: int = 1_000_000) -> None:
    """Write ``df`` partitioned by ``day_column``, replacing exactly the days it holds.

    Dynamic partition overwrite makes a rerun over a day replace that day's
    rows instead of adding to them, and leaves every other day untouched.
    """
    (df.hint("rebalance", day_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows).partitionBy(day_column).parquet(path))


def register_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> DataFrame:
    """Expose a written table to SQL under ``name`` for this session and return it.  A table that may be empty needs its ``schema``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    df.createOrReplaceTempView(name)
    return df
