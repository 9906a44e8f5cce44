"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC; hour and day buckets must not move with the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Used before broadcasting a side of a join: a configuration table stays a
    few hundred rows, but the check keeps a grown table from being shipped to
    every executor.  Only ``max_rows + 1`` rows are ever counted.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared checkpoint folder.

    Streaming checkpoints and materialised tables go here, never to a
    machine-local folder.  Only a local session without a configured
    checkpoint folder gets a temporary one.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="feedlake-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/feedlake/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    For intermediates that a job reads several times (decoded items feeding
    a quantile bracket, counts and candidates).  A written table is computed
    once, survives executor loss and cuts the lineage; ``checkpoint()`` on a
    DataFrame would compute its input twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
