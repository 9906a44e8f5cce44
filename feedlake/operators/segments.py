"""Binary capture segments: integrity checks and import into frame rows.

A segment file is named ``<stream_type>_<SYMBOL>_<epoch_ms>.bin`` and holds
a little-endian u64 message count, then for each message a u64 byte length
and that many UTF-8 bytes.  Each file is one row of a ``binaryFile`` read;
its bytes are split in Python (the only step Spark SQL cannot express), which
passes each file on before it splits the next, and everything after that is
Spark expressions: the exploded messages, alias lookup, seq numbering and JSON checks.

Files of any size are read in place instead: one pass finds where every so
many bytes a message starts, and the stretches between are read in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import is_strict_json
from feedlake.operators.routing import maybe_broadcast
from feedlake.session import materialize

# Ship this module's UDF code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME_PATTERN = r"^(trades|book|orders|ticks)_(.+)_([0-9]+)\.bin$"
U64_MAX_BIGINT = 2**63 - 1
#: The last millisecond of the year 9999, the latest time that Spark can write.
LAST_MILLIS = 253_402_300_799_999

#: Bytes that a task reads, or passes on, at once.
READ_BYTES = 4 * 2 ** 20
INDEX = pa.schema([("path", pa.string()), ("uri", pa.string()), ("length", pa.int64()), ("status", pa.string()),
                   ("stretches", pa.list_(pa.struct([("first", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])))])
MESSAGES = pa.schema([("path", pa.string()), ("pos", pa.int32()), ("raw", pa.string())])

SPLIT = pa.schema([("path", pa.string()), ("length", pa.int64()),
                   ("_split", pa.struct([("declared", pa.int64()), ("decoded", pa.int64()), ("status", pa.string()),
                                         ("bad_utf8", pa.bool_()), ("messages", pa.list_(pa.string()))]))])


def split_segment(content: bytes | None) -> dict:
    """Messages of one segment body, how many were declared and decoded, and why it stops early."""
    data = bytes(content or b"")
    size = len(data)
    if size < 8:
        return {"declared": None, "decoded": 0, "status": "truncated", "bad_utf8": False, "messages": []}
    declared = int.from_bytes(data[:8], "little")
    offset, messages, bad_utf8, status = 8, [], False, None
    while len(messages) < declared:
        if offset + 8 > size:
            status = "truncated"
            break
        length = int.from_bytes(data[offset:offset + 8], "little")
        offset += 8
        if offset + length > size:
            status = "truncated"
            break
        try:
            messages.append(data[offset:offset + length].decode("utf-8"))
        except UnicodeDecodeError:
            messages.append(None)
            bad_utf8 = True
        offset += length
    if status is None:
        status = "ok" if offset == size else "trailing_bytes"
    return {"declared": declared if declared <= U64_MAX_BIGINT else None, "decoded": len(messages),
            "status": status, "bad_utf8": bad_utf8, "messages": messages}


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            path, length, content = (column[i].as_py() for column in batch.columns)
            yield pa.RecordBatch.from_pylist([{"path": path, "length": length, "_split": split_segment(content)}], SPLIT)


def _named(files: DataFrame) -> DataFrame:
    """Add what a file's name says: ``stream_type``, ``file_symbol`` and ``flush_ts``, all null for other files."""
    base = F.regexp_extract("path", r"([^/]*)$", 1)
    millis = F.regexp_extract(base, NAME_PATTERN, 3).try_cast("bigint")
    millis = F.when(millis <= LAST_MILLIS, millis)
    is_segment = base.rlike(NAME_PATTERN) & millis.isNotNull()
    return files.withColumns({"stream_type": F.when(is_segment, F.regexp_extract(base, NAME_PATTERN, 1)),
                              "file_symbol": F.when(is_segment, F.regexp_extract(base, NAME_PATTERN, 2)),
                              "flush_ts": F.when(is_segment, F.timestamp_millis(millis))})


def inspect_segments(files: DataFrame) -> DataFrame:
    """Name fields and split results per file (``path, length, content`` as from ``binaryFile``)."""
    # Files come in batches of bounded size, and the messages of one file at a time are in memory.
    split = files.select("path", "length", "content").mapInArrow(
        _split_files, "path string, length bigint, _split struct<declared:bigint,decoded:bigint,status:string,bad_utf8:boolean,messages:array<string>>")
    return _named(split)


def segment_integrity(files: DataFrame) -> DataFrame:
    """One row per file: declared and decodable message counts, non-JSON messages, and a status."""
    s = inspect_segments(files)
    invalid = F.size(F.filter("_split.messages", lambda m: ~is_strict_json(m))).cast("bigint")
    status = F.when(F.col("stream_type").isNull(), F.lit("not_segment")).otherwise(F.col("_split.status"))
    return s.select("path", "stream_type", "file_symbol", "flush_ts", "length",
                    F.col("_split.declared").alias("declared"), F.col("_split.decoded").alias("decoded"),
                    invalid.alias("invalid_json"), status.alias("status"))


def _reason(bad_utf8: Column, status: Column) -> Column:
    return (F.when(F.col("stream_type").isNull(), F.lit("not_segment")).when(status != "ok", status).when(bad_utf8, F.lit("invalid_utf8")))


def _message_rows(messages: DataFrame, aliases: DataFrame, provider: str) -> DataFrame:
    alias = maybe_broadcast(aliases.select(F.col("file_symbol"), F.col("symbol").alias("_alias")))
    return (messages.join(alias, "file_symbol", "left")
            .select(F.lit(provider).alias("provider"), F.coalesce("_alias", "file_symbol").alias("symbol"),
                    F.col("stream_type").alias("feed_type"), F.col("flush_ts").alias("recv_ts"),
                    F.lit("text").alias("frame_kind"), F.col("path").alias("source_path"), "pos", "raw"))


def segment_messages(files: DataFrame, aliases: DataFrame, provider: str = "kraken") -> tuple[DataFrame, DataFrame]:
    """Messages of good segments, and rejected files with a reason.

    A message is known by its file and its place there (``source_path``,
    ``pos``), which stay the same whatever other files are imported.
    """
    s = inspect_segments(files).withColumn("_reason", _reason(F.col("_split.bad_utf8"), F.col("_split.status")))
    rejects = s.where(F.col("_reason").isNotNull()).select("path", F.col("_reason").alias("reason"))
    messages = s.where(F.col("_reason").isNull()).select("*", F.posexplode("_split.messages").alias("pos", "raw"))
    return _message_rows(messages, aliases, provider), rejects


def _open(uri: str) -> pa.NativeFile:
    """A file of any storage that Arrow knows; ``s3a`` is its ``s3``."""
    system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return system.open_input_file(path)


def _walk(uri: str, size: int, stretch_bytes: int) -> tuple[str, list[dict]]:
    """A file's status, and the stretches of whole messages that it consists of.  Only one block is in memory."""
    if size < 8:
        return "truncated", []
    with _open(uri) as file:
        block, at = b"", 0

        def number(offset: int) -> int:
            nonlocal block, at
            if not at <= offset <= at + len(block) - 8:
                block, at = file.read_at(READ_BYTES, offset), offset
            return int.from_bytes(block[offset - at:offset - at + 8], "little")

        declared, offset, stretches = number(0), 8, []
        start, first, pos = 8, 0, 0
        while pos < declared:
            end = offset + 8 + number(offset) if offset + 8 <= size else size + 1
            if end > size:
                return "truncated", []
            offset, pos = end, pos + 1
            if offset - start >= stretch_bytes or pos == declared:
                stretches.append({"first": first, "start": start, "count": pos - first})
                start, first = offset, pos
        return "ok" if offset == size else "trailing_bytes", stretches


def _indexer(stretch_bytes: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                status, stretches = _walk(row["uri"], row["length"], stretch_bytes)
                yield pa.RecordBatch.from_pylist([row | {"status": status, "stretches": stretches}], INDEX)
    return index


def _read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["uri"]) as file:
                file.seek(row["start"])
                rows, held = [], 0
                for pos in range(row["first"], row["first"] + row["count"]):
                    data = file.read(int.from_bytes(file.read(8), "little"))
                    try:
                        rows.append((row["path"], pos, data.decode("utf-8")))
                    except UnicodeDecodeError:
                        rows.append((row["path"], pos, None))
                    held += len(data)
                    if held >= READ_BYTES or pos == row["first"] + row["count"] - 1:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), MESSAGES)], schema=MESSAGES)
                        rows, held = [], 0


def segment_folder_messages(spark: SparkSession, path: str, aliases: DataFrame, provider: str = "kraken",
                            stretch_bytes: int = 64 * 2 ** 20) -> tuple[DataFrame, DataFrame]:
    """What :func:`segment_messages` gives, for a folder with files of any size.

    A task walks through a file from length to length and notes where a
    message starts every ``stretch_bytes``.  Tasks then read these stretches
    apart, so a large file is spread over them and none holds it whole.
    Files are opened by Arrow, on local disks, HDFS, S3 and others.  Spark
    lists no file of zero bytes, so these are not among the rejected ones.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    listed = _named(files.select("path", "length", F.col("_metadata.file_path").alias("uri")))
    walked = listed.where(F.col("stream_type").isNotNull()).select("path", "uri", "length").repartition("path").mapInArrow(
        _indexer(stretch_bytes), "path string, uri string, length bigint, status string, stretches array<struct<first:bigint,start:bigint,count:bigint>>")
    index = materialize(walked, "segment_index")
    stretches = index.where(F.col("status") == "ok").select("path", "uri", F.inline("stretches")).repartition("path", "start")
    messages = materialize(stretches.mapInArrow(_read_stretches, "path string, pos int, raw string"), "segment_messages")
    bad = messages.where(F.col("raw").isNull()).select("path").distinct().withColumn("_bad", F.lit(True))
    judged = (listed.join(index.select("path", "status"), "path", "left").join(bad, "path", "left")
              .withColumn("reason", _reason(F.coalesce("_bad", F.lit(False)), F.col("status"))))
    good = judged.where(F.col("reason").isNull()).select("path", "stream_type", "file_symbol", "flush_ts")
    return _message_rows(messages.join(good, "path"), aliases, provider), judged.where(F.col("reason").isNotNull()).select("path", "reason")


def number_messages(messages: DataFrame) -> DataFrame:
    """Add ``seq``: a key's messages counted from 0 by ``(recv_ts, source_path, pos)``.

    Each file's first seq is a running total over a one-row-per-file table,
    so messages are never ranked by a window over a whole key.  An older
    file that joins later moves the numbers of those after it, so stored
    messages are numbered when they are read.
    """
    file = [*schemas.FEED_KEY, "recv_ts", "source_path"]
    before = (Window.partitionBy(*schemas.FEED_KEY).orderBy("recv_ts", "source_path")
              .rowsBetween(Window.unboundedPreceding, -1))
    firsts = (messages.groupBy(*file).agg(F.count(F.lit(1)).alias("_n"))
              .select(*file, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    return (messages.join(firsts, file, "inner")
            .select(*schemas.FEED_KEY, (F.col("_first") + F.col("pos")).cast("bigint").alias("seq"), "recv_ts",
                    "frame_kind", "raw", "source_path", F.col("pos").cast("int").alias("pos")))


def segment_import(files: DataFrame, aliases: DataFrame, provider: str = "kraken") -> tuple[DataFrame, DataFrame]:
    """Good segments as numbered frame rows, and rejected files with a reason."""
    messages, rejects = segment_messages(files, aliases, provider)
    return number_messages(messages), rejects
