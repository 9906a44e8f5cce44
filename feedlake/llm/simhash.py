"""Near-duplicate documents by SimHash fingerprints and a tiled exact comparison."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, spanning_edges
from feedlake.llm.components import connected_components
from feedlake.llm.runs import slices

SHINGLE_WORDS = 3
RADIUS = 3
#: Population counts are taken for this many equal parts of the 64 bits.
PARTS = 4
#: Fingerprint pairs compared at once, so that a comparison stays in the processor's cache.
CELL_PAIRS = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, each hashed with XXH64 (seed 42).

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e - 1], 42) for s, e in zip(starts, ends[width - 1:])], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a bigint) for every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def _part_counts(value: Column) -> list[Column]:
    width = 64 // PARTS
    mask = (1 << width) - 1
    return [F.bit_count(F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit(mask))) for i in range(PARTS)]


def near_offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences between the part counts of two fingerprints within ``radius`` bits, one of each pair of opposites."""
    spans = itertools.product(range(-radius, radius + 1), repeat=PARTS)
    return [o for o in spans if sum(map(abs, o)) <= radius and o > (0,) * PARTS]


def _matches(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    found = [(np.empty(0, np.int64),) * 2]
    step = max(1, CELL_PAIRS // max(1, len(right)))
    for start in range(0, len(left), step):
        rows, columns = np.nonzero(np.bitwise_count(left[start:start + step, None] ^ right) <= radius)
        found.append((rows + start, columns))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``left, right`` between nodes whose fingerprints differ in at most ``radius`` bits.

    ``prints`` holds distinct ``fingerprint`` values and their ``node``.
    A tile holds the fingerprints with the same population counts in each
    part.  Two fingerprints differ in at least as many bits as their counts
    do, so a tile meets only the tiles whose counts lie within the radius.
    Of all links found between two tiles, as many are returned as connect
    the same nodes: a group of thousands of near copies stays small.
    """
    tile = [f"c{i}" for i in range(PARTS)]
    counted = prints.select("node", "fingerprint", *[c.alias(t) for c, t in zip(_part_counts(F.col("fingerprint")), tile)])
    offsets = F.array(*[F.array(*map(F.lit, o)) for o in near_offsets(radius)])
    visits = counted.withColumn("o", F.explode(offsets)).select(
        "node", "fingerprint", *[(F.col(t) + F.col("o")[i]).alias(t) for i, t in enumerate(tile)], F.lit(1).alias("visitor"))
    inside = " and ".join(f"{t} between 0 and {64 // PARTS}" for t in tile)
    code = sum((F.col(t) * (64 // PARTS + 1) ** i for i, t in enumerate(tile)), F.lit(0)).cast("bigint")
    tiles = (counted.withColumn("visitor", F.lit(0)).unionByName(visits.where(inside))
             .select(code.alias("tile"), "visitor", "node", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, nodes = np.empty(0, np.uint64), np.empty(0, np.int64)
        for new, part in slices(batches, ["tile"]):
            if new:
                home, nodes = home[:0], nodes[:0]
            visitor = part.column("visitor").to_numpy()
            value = part.column("fingerprint").to_numpy().view(np.uint64)
            node = part.column("node").to_numpy()
            own = int(np.searchsorted(visitor, 1))
            home, nodes = np.concatenate([home, value[:own]]), np.concatenate([nodes, node[:own]])
            if not len(home):
                continue
            # The slice meets all of the tile that has been read; its own part is the end of that.
            left, right = _matches(value, home, radius)
            both = np.concatenate([node, nodes])
            a, b = left, right + len(node)
            if len(a) > len(both):
                a, b = spanning_edges(len(both), a, b)
            differ = both[a] != both[b]
            yield pa.RecordBatch.from_arrays([pa.array(both[a][differ]), pa.array(both[b][differ])], ["left", "right"])

    return (tiles.repartition("tile").sortWithinPartitions("tile", "visitor")
            .mapInArrow(compare, "left bigint, right bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach,
    the document's own included.  Texts that are null, empty or blank share
    fingerprint 0 and link like any other.  Repeated rows each get a row; a
    null ``doc_id`` follows the group of its fingerprint.  No rows give no
    rows.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    found = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    prints = scratch.save(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    groups = connected_components(fingerprint_links(prints.where("node is not null"), radius), scratch)
    named = (prints.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
