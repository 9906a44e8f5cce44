"""Batch and streaming readers.

Tables are stored as Parquet, one folder (or file) per table under a data
folder given by the caller.  Streams read the same layout with an explicit
schema, so no inference pass runs over the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake import schemas


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` if it exists, else ``<folder>/<name>``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in folder:
        return candidate
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream(spark: SparkSession, path: str, schema: StructType, fmt: str,
            max_files_per_trigger: int | None, max_bytes_per_trigger: int | None) -> DataFrame:
    """A file stream over ``path``; a single file is streamed as its folder filtered to that name.

    A micro-batch takes at least one file, and more up to the limit given, in files or in bytes.
    """
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def frame_scan(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Captured frames as a table or a stream.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines with the frame columns).
    Streams need the fixed frame schema; batch Parquet keeps the file's own.
    """
    if streaming:
        return _stream(spark, path, schemas.FRAMES, fmt, max_files_per_trigger, max_bytes_per_trigger)
    if fmt == "json":
        return spark.read.schema(schemas.FRAMES).json(path)
    return spark.read.format(fmt).load(path)


def log_scan(spark: SparkSession, path: str, streaming: bool = False,
             max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Collector log lines (``log_file, line_no, line``) as a table or a stream."""
    if streaming:
        return _stream(spark, path, schemas.LOG_LINES, "parquet", max_files_per_trigger, max_bytes_per_trigger)
    return spark.read.parquet(path)
