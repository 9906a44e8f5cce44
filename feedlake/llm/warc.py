"""WARC archives of web pages, and capture histories merged from their sorted runs."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, small_side
from feedlake.llm.runs import runs

FILE_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages without a capture time follow each other by the second from here (2025-01-01), in the order of their ids.
FIRST_CAPTURE = 1_735_689_600


class LoserTree:
    """Merges sorted iterators: each step replays one path of matches from a leaf to the root."""

    def __init__(self, sources: Iterable[Iterable], key: Callable):
        self.sources = [iter(s) for s in sources]
        self.key = key
        self.heads = [self._next(i) for i in range(len(self.sources))]
        self.losers = [-1] * len(self.sources)
        for source in range(len(self.sources)):
            self._replay(source)

    def _next(self, source: int):
        item = next(self.sources[source], None)
        # Exhausted sources lose every match; the source number settles ties.
        return (item is None, None if item is None else self.key(item), source, item)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.sources)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = winner
                return
            if self.heads[other][:3] < self.heads[winner][:3]:
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.sources and not self.heads[self.losers[0]][0]:
            winner = self.losers[0]
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            self._replay(winner)


def url_key(url: str | None) -> str:
    """A URL in sortable form: host parts from the top-level domain down, then path and query in lower case."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").strip().lower()
    host = re.sub(r"^www\d*\.", "", host)
    port_text = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port_text}){parts.path or '/'}{query}".lower()


def record(page_id: int, url: str | None, seconds: int, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote((url or "").strip(), safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse(data: bytes) -> dict:
    """The capture that a compressed record describes; a damaged payload raises ``ValueError``."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    number = lambda urn: int(urn[len("<urn:page:"):-1])
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(refers_to) if refers_to else None, "url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"]}


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a larger id has too."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    named = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least_bytes)
    repeated = named.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(repeated, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: Column | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) below ``path``; return ``file, offset, length`` of each.

    Every file is a capture run: its records are sorted by URL key and time.  A retried
    task writes new files, so read the archives by the returned table once
    it is saved; files of lost tasks aren't in it.
    """
    scratch = Scratch(pages.sparkSession, "warc-revisits")
    revisits = scratch.save(_revisits(pages, least_bytes), "revisits")
    seconds = (F.lit(FIRST_CAPTURE) + F.col("page_id")) if captured is None else F.unix_seconds(captured)
    rows = pages.select("page_id", "url", "html", seconds.cast("bigint").alias("seconds")).join(small_side(revisits, revisits.count()), "page_id", "left")
    host = F.regexp_extract(F.lower("url"), r"^[a-z]+://(?:www\d*\.)?([^/:?#]*)(.*)$", 1)
    sort = [F.array_join(F.reverse(F.split(host, r"\.")), ","), F.col("url"), F.col("seconds")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pa.fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "seconds", "html", "refers_to"))):
                page_id, url, at, html, refers_to = (v.as_py() for v in row)
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"capture-{part:05d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                data = record(page_id, url, at, (html or "").encode("utf-8"), refers_to)
                out.write(data)
                found.append((name, offset, len(data)))
                offset += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["file", "offset", "length"])
        if out:
            out.close()

    return rows.sortWithinPartitions(*sort).mapInArrow(write, "file string, offset bigint, length bigint")


CAPTURE = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url_key string, captured_at string"


def read_archives(records: DataFrame, path: str) -> DataFrame:
    """The captures of the given records (``file, offset, length``), each file read once from start to end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pa.fs.FileSystem.from_uri(path)
        source, name = None, None
        for batch in batches:
            found = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    source, name = store.open_input_file(f"{folder}/{file}"), file
                source.seek(offset)
                found.append(parse(source.read(length)) | {"run": file})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=RUN_SCHEMA)

    # One task per archive: the rows are few bytes, but each stands for a whole record.
    files = records.select("file").distinct().count()
    return records.repartition(max(1, files), "file").sortWithinPartitions("file", "offset").mapInArrow(read, f"{CAPTURE}, run string")


RUN_SCHEMA = pa.schema([(n, pa.int64() if t == "bigint" else pa.string()) for n, t in (c.split() for c in f"{CAPTURE}, run string".split(", "))])
"""The columns of ``read_archives`` in Arrow types."""


def merge_histories(captures: DataFrame) -> DataFrame:
    """Captures in one global order by URL key, time and page, merged from the sorted runs of the archives.

    Each task gets one range of that order, with the part of every run that
    lies in it, and merges these with a loser tree.  A URL with very many
    captures is split by time.  ``part`` and ``place`` number the rows in order.
    """
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        own = [t.drop_columns(["name"]).sort_by([(c, "ascending") for c in order]) for t in runs(batches, ["name"])]
        merged = enumerate(LoserTree((t.to_pylist() for t in own), lambda row: tuple(row[c] for c in order)))
        while rows := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pylist([row | {"part": part, "place": place} for place, row in rows], schema=schema)

    schema = RUN_SCHEMA.append(pa.field("part", pa.int32())).append(pa.field("place", pa.int64()))
    return (captures.repartitionByRange(*order).withColumn("name", F.xxhash64("run")).sortWithinPartitions("name", *order)
            .mapInArrow(merge, f"{CAPTURE}, run string, part int, place bigint"))


def archive_pages(pages: DataFrame, path: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` as WARC files, read them back and return their capture histories.

    Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to, url_key, captured_at, run, part, place``.  Of records with
    equal payloads of at least ``least_bytes`` bytes the one with the largest
    ``page_id`` is the response; the others revisit it.  Files go below
    ``path``, or below the run's own folder in the shared checkpoint folder.

    Null html is an empty payload, a null URL an empty one.  Rows without
    ``page_id`` have no record.  Repeated rows get a record each.  No rows
    give no rows.  Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    path = path or f"{scratch.root}/archives"
    path = path if "://" in path else path.replace("file:", "", 1)
    known = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").where("page_id is not null")
    records = scratch.save(write_archives(known, path, least_bytes), "records")
    return merge_histories(scratch.save(read_archives(records, path), "captures"))
