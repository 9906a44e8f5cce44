"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Unit vectors are projected on many random directions.  On each of them only
the sparse ends of the sorted line are used: two vectors collide if both lie
beyond ``tail`` and within ``window`` of each other.  For a pair of known
cosine the chance of a collision does not depend on the data, so the number
of collisions that nearly every pair at the threshold reaches is known
beforehand.  Pairs that reach it are verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, finite_vector, matrix, small_side, spanning_edges
from feedlake.llm.components import connected_components
from feedlake.llm.runs import runs

#: Vectors that one side of a comparison holds at most, on average.
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Projections:
    """How many lines to project on, and which part of them counts."""

    directions: int = 2048
    tail: float = 2.5
    window: float = 1.5
    seed: int = 7

    def matrix(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimensions]).standard_normal((dimensions, self.directions))

    def chance(self, cosine: float) -> float:
        """Probability that two unit vectors with this cosine collide at one end of one line."""
        x = np.linspace(self.tail, self.tail + 6, 1201)
        spread = math.sqrt(1 - cosine ** 2)
        normal = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)))
        low, high = np.maximum(self.tail, x - self.window), x + self.window
        within = normal((high - cosine * x) / spread) - normal((low - cosine * x) / spread)
        return float(np.sum(np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * within) * (x[1] - x[0]))

    def needed(self, cosine: float, recall: float) -> int:
        """The largest number of collisions that pairs at ``cosine`` reach with probability ``recall``."""
        lines, chance = 2 * self.directions, self.chance(cosine)
        below, term, count = 0.0, (1 - chance) ** lines, 0
        while below + term <= 1 - recall:
            below += term
            term *= (lines - count) / (count + 1) * chance / (1 - chance)
            count += 1
        if not count:
            raise ValueError("too few directions for this recall")
        return count


def _tails(batches: Iterator[pa.RecordBatch], plan: Projections) -> Iterator[pa.RecordBatch]:
    """Add to each vector the line ends it lies at (``ends``, ascending) and how far out (``spots``)."""
    known: dict[int, np.ndarray] = {}
    for batch in batches:
        for size in np.unique(batch.column("dimensions").to_numpy()):
            part = batch.filter(pa.compute.equal(batch.column("dimensions"), int(size)))
            for start in range(0, part.num_rows, 1024):
                rows = part.slice(start, 1024)
                vectors = matrix(rows.column("vector"))
                lines = known.setdefault(int(size), plan.matrix(int(size)))
                spots = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ lines
                row, end = np.nonzero(np.concatenate([spots, -spots], axis=1) >= plan.tail)
                far = np.abs(spots[row, end % plan.directions])
                offsets = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(end.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(far.astype(np.float32)))], [*rows.schema.names, "ends", "spots"])


def _compare(table: pa.Table, plan: Projections, cosine: float, needed: int) -> pa.Table | None:
    """Links among the vectors at one line end, for the pairs whose deciding collision is here.

    Each pair collides at several ends; the one at which its count reaches
    ``needed`` verifies it, so no pair is verified or counted twice.
    """
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    here, block = table["end"][0].as_py(), table["block"].to_numpy()
    cross = table["low"][0].as_py() != table["high"][0].as_py()
    lists = table["ends"].combine_chunks()
    row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    end, spot = lists.flatten().to_numpy(), table["spots"].combine_chunks().flatten().to_numpy()
    upto = end <= here
    lines, column = np.unique(end[upto], return_inverse=True)
    spots = np.full((len(ids), len(lines)), np.inf, dtype=np.float32)
    spots[row[upto], column] = spot[upto]
    there = np.isfinite(spots).astype(np.float32)
    left, right = np.nonzero(np.triu(there @ there.T >= needed, 1))
    if cross:
        apart = block[left] != block[right]
        left, right = left[apart], right[apart]
    if not len(left):
        return None
    vectors = matrix(table["vector"])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    kept = []
    for start in range(0, len(left), PAIRS_AT_ONCE):
        a, b = left[start:start + PAIRS_AT_ONCE], right[start:start + PAIRS_AT_ONCE]
        with np.errstate(invalid="ignore"):
            hits = np.abs(spots[a] - spots[b]) <= plan.window
        decided = np.flatnonzero(hits[:, -1] & (hits.sum(axis=1) == needed))
        close = np.einsum("ij,ij->i", vectors[a[decided]], vectors[b[decided]]) >= cosine
        kept.append(start + decided[close])
    chosen = np.concatenate(kept)
    left, right = left[chosen], right[chosen]
    if not len(left):
        return None
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = np.arange(len(ids))
    a, b = spanning_edges(len(ids), left, right)
    root[a] = b
    linked = np.flatnonzero(links)
    return pa.table({"node": ids[linked], "links": links[linked].astype(np.int64), "other": ids[root[linked]]})


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.998, plan: Projections = Projections()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label are linked if their cosine, in double precision,
    is at least ``cosine``.  A pair exactly at the threshold is found with
    probability ``recall``, closer pairs almost surely; none below it is
    linked.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and
    ``kept`` marks the rows with that id.

    A vector or label that is null, a zero vector, and one with null or
    non-finite components link with nothing and are kept.  Vectors link
    only with vectors of their length.  Equal vectors are compared once and
    counted as often as they occur.  No rows give no rows.  Other columns
    are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    needed = plan.needed(cosine, recall)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two hashes name a vector, so that a vector that fills a third of the table is gathered by its name alone.
    name = [F.when(usable, F.xxhash64(F.lit(seed), "label", "vector")).alias(f"name{seed}") for seed in (1, 2)]
    named = rows.select("*", *name)
    distinct = (named.where("name1 is not null").groupBy("name1", "name2")
                .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
                .withColumn("dimensions", F.size("vector")))
    schema = "name1 bigint, name2 bigint, node bigint, copies bigint, label string, vector array<double>, dimensions int"
    tails = scratch.save(distinct.mapInArrow(lambda b: _tails(b, plan), f"{schema}, ends array<int>, spots array<float>"), "tails")

    # A crowded line end is cut into blocks, and each pair of blocks is a comparison of its own.
    line = ["label", "dimensions", "end"]
    at = tails.withColumn("end", F.explode("ends"))
    crowd = scratch.save(at.groupBy(*line).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
                         .withColumn("line", F.xxhash64(*line)), "lines")
    at = at.join(small_side(crowd, crowd.count()), line).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    at = at.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    at = at.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    keys = ["line", "end", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            if table.num_rows > 1 and (found := _compare(table, plan, cosine, needed)):
                yield from found.to_batches()

    found = scratch.save(at.select(*keys, "block", "node", "copies", "vector", "ends", "spots").repartition(*keys)
                         .sortWithinPartitions(*keys).mapInArrow(compare, "node bigint, links bigint, other bigint"), "links")
    groups = connected_components(found, scratch, "node", "other")
    nodes = (tails.select("name1", "name2", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .select("name1", "name2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (named.select("vec_id", "name1", "name2").join(nodes, ["name1", "name2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
