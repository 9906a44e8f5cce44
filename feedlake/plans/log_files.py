"""Loading a folder of growing log files into numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.session import materialize
from feedlake.sinks.ledger import Ledger

LOADED = T.StructType([*schemas.LOG_LINES.fields, T.StructField("load", T.IntegerType())])
#: How far each file is loaded: its whole lines, and its size when it was read.
PROGRESS = "log_file string, lines bigint, bytes bigint"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """``log_file`` (the path below ``path``), ``uri``, ``path`` and ``bytes`` of each file.  No content is read."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.substring("path", F.lit(len(root.rstrip("/")) + 2), F.length("path")).alias("log_file"),
                        F.col("_metadata.file_path").alias("uri"), "path", F.col("_metadata.file_size").alias("bytes"))


def _numbered(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines of ``files`` with their numbers, and each file's progress.

    Spark reads a large file in several tasks.  Each counts the lines of its
    stretch; running totals over these counts give the number at which a
    stretch starts.
    """
    # A name may hold signs that Spark would read as a pattern.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path) for r in files.select("path").collect()]
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = materialize(text.select("value", F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("at"),
                                    F.monotonically_increasing_id().alias("id")), "log_lines")
    before = Window.partitionBy("uri").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (lines.groupBy("uri", "at").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + 1).alias("read"))
                 .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))))
    # Each line feed counts.  Where one is missing, or the file grew meanwhile, the last line may go on.
    # A byte-order mark of three bytes is not part of the text.
    ended = (F.sum("read") == F.first("bytes")) | (F.sum("read") == F.first("bytes") - 3)
    progress = (stretches.join(files.select("uri", "log_file", "bytes"), "uri").groupBy("uri", "log_file")
                .agg((F.sum("n") - F.when(ended, 0).otherwise(1)).alias("lines"), F.first("bytes").alias("bytes")))
    numbered = (lines.join(stretches.select("uri", "at", "first", "start"), ["uri", "at"])
                .withColumn("line_no", F.col("start") + F.col("id") - F.col("first") + 1)
                .join(progress.select("uri", "log_file", "lines"), "uri").where(F.col("line_no") <= F.col("lines")))
    return numbered.select("log_file", "line_no", F.col("value").alias("line")), progress.select("log_file", "lines", "bytes")


def load_log_folder(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Add the new lines of all files below ``path`` to the table in ``dest`` and return it: ``log_file, line_no, line, load``.

    A line ends at a line feed and nowhere else; what follows the last one
    waits for a later load.  Files only ever grow.  Those that haven't since
    the last load are not opened; of the others only the lines behind the
    last loaded one are added.  Lines and progress are stored in one step,
    so a load that was broken off can be run again.
    """
    store = Ledger(spark, f"{dest}/table")
    held = store.parts()
    old = [part for part, facts in held.items() if facts["kind"] == "progress"]
    progress = store.read_parts(PROGRESS, old)
    known = progress.select("log_file", F.col("lines").alias("known"), F.col("bytes").alias("known_bytes"))
    grown = (_files(spark, path).join(known, "log_file", "left").where(F.col("bytes") > F.coalesce("known_bytes", F.lit(0))))
    grown = materialize(grown, "grown_log_files")
    if not grown.isEmpty():
        load = 1 + max((facts["load"] for facts in held.values()), default=0)
        lines, reached = _numbered(spark, grown)
        new = (lines.join(grown.select("log_file", "known"), "log_file").where(F.col("line_no") > F.coalesce("known", F.lit(0)))
               .select("log_file", "line_no", "line", F.lit(load).alias("load")))
        now = progress.join(reached, "log_file", "left_anti").unionByName(reached)
        store.commit({store.write(new, f"{dest}/lines"): {"kind": "lines", "load": load},
                      store.write(now.coalesce(1), f"{dest}/progress"): {"kind": "progress", "load": load}}, old)
    return store.read(LOADED, lambda facts: facts["kind"] == "lines")
