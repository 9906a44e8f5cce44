"""Hard negatives for contrastive training, picked by a secondary sort of pair scores."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, finite_vector, matrix
from feedlake.llm.topk import quantised

#: Numbers in the anchor vectors that are sent to all tasks at once.
BLOCK_NUMBERS = 2 ** 20
#: Pair scores that a task holds at once.
SCORES_HELD = 2 ** 22

PAIRS = "anchor bigint, anchor_id bigint, vec_id bigint, score bigint, positive boolean"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Anchors:
    """One block of anchors: their row numbers, ids, labels and vectors, and later the scores of their positives."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    positives: np.ndarray | None = None


def leading(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each anchor's ``k`` first pairs, by falling score and then by id."""
    order = np.lexsort((ids, -scores, anchor))
    sorted_anchor = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_anchor, sorted_anchor) < k]


def _candidates(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that can be among the ``k`` best of their row; minus infinity marks pairs that don't count."""
    least = np.full(len(scores), -np.inf) if scores.shape[1] <= k else np.partition(scores, -k, axis=1)[:, -k]
    return np.nonzero((scores >= least[:, None]) & (scores > -np.inf))


def _scored(batches: Iterable[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple]:
    """Scores of a few anchors with the rows of a batch: the first anchor's place, ids, scores, who shares a label, who is another row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
        step = max(1, SCORES_HELD // len(ids))
        for start in range(0, len(anchors.row), step):
            part = slice(start, start + step)
            yield start, ids, anchors.vector[part] @ vectors.T, anchors.label[part, None] == labels, anchors.vec_id[part, None] != ids


def _merged(best: dict, key, scores: np.ndarray, wanted: np.ndarray, start: int, ids: np.ndarray, k: int) -> None:
    """Keep under ``key`` the ``k`` best wanted pairs of each anchor, those found before included."""
    row, column = _candidates(np.where(wanted, scores, -np.inf), k)
    new = row + start, ids[column], scores[row, column]
    anchor, found, score = (np.concatenate(parts) for parts in zip(best[key], new)) if key in best else new
    first = leading(anchor, found, score, k)
    best[key] = anchor[first], found[first], score[first]


def _pairs(anchors: Anchors, found: tuple, positive: bool) -> pa.RecordBatch:
    anchor, ids, scores = found
    columns = [anchors.row[anchor], anchors.vec_id[anchor], ids, scores.astype(np.int64), np.full(len(ids), positive)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "anchor_id", "vec_id", "score", "positive"])


def _find_positives(anchors: Anchors, k: int):
    """Each task's ``k`` best rows with an anchor's label."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        for start, ids, scores, same, other in _scored(batches, anchors):
            _merged(best, start, scores, same & other, start, ids, k)
        for found in best.values():
            yield _pairs(anchors, found, True)
    return find


def _find_negatives(anchors: Anchors, k: int, least: int, most: int):
    """Each task's first ``k`` negatives in the window of every positive; no other can be among the first of all."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple] = {}
        for start, ids, scores, same, other in _scored(batches, anchors):
            for place, positive in enumerate(anchors.positives[start:start + len(scores)].T[:, :, None]):
                inside = ~same & other & (100 * scores <= most * positive) & (100 * scores >= least * positive)
                _merged(best, (start, place), scores, inside, start, ids, k)
        for start in {start for start, _ in best}:
            found = np.concatenate([np.stack(best[key]) for key in best if key[0] == start], axis=1)
            anchor, ids, scores = np.unique(found, axis=1)
            yield _pairs(anchors, (anchor.astype(np.int64), ids.astype(np.int64), scores), False)
    return find


def sort_key(anchor: int, score: int, positive: bool, vec_id: int) -> bytes:
    """A key whose byte order is: anchor, falling score, positives before negatives, id."""
    return struct.pack(">QQ?Q", anchor, 2 ** 63 - score, not positive, vec_id + 2 ** 63)


def mined(pairs: Iterable[tuple[bytes, tuple]], k: int, least: int, most: int) -> Iterator[tuple]:
    """Negatives of each positive from pairs in the order of :func:`sort_key`.

    A positive opens a window of scores below its own.  A negative goes to
    every open window that it lies in, and a window closes once it has ``k``
    or the scores have fallen below it.  Only open windows are kept.
    """
    current, windows = None, []
    for key, (anchor_id, vec_id, score, positive) in pairs:
        if key[:8] != current:
            current, windows = key[:8], []
        if positive:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and 100 * score >= least * w[1]]
        for window in windows:
            if 100 * score <= most * window[1]:
                window[2] += 1
                yield anchor_id, window[0], window[2], vec_id, window[1], score


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: float = 256.0) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score a little lower.

    ``rows`` holds ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    ``anchors`` selects the anchors.  Components become ``floor(scale * x)``
    and a score is the inner product of these whole numbers.  The positives
    are the ``positives`` best other rows with the anchor's label.  Each gets
    the ``negatives`` best rows of other labels that score ``least`` to
    ``most`` per cent of it, ranked from 1.  Ties go to the smaller
    ``vec_id``.

    Anchors are broadcast in blocks of bounded size, and every block scores
    all rows.  A task passes on only the pairs that can be among the best.
    These are shuffled by anchor, sorted by falling score, and read as a
    stream.

    Rows without id or label, and vectors that are null or empty or hold null
    or non-finite components, take no part.  Repeated rows count once.  Rows
    that share only their id are different rows, and never a pair; each may be an anchor.
    A shorter vector counts as filled up with zeros.  No rows, or no anchors,
    give no result.  Scores are exact below 2^46.  Other columns are ignored.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "hard-negatives")
    whole = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(F.col("embedding").cast("array<double>")))
             .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                     quantised(F.col("embedding"), scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")))
    whole = whole.groupBy("vec_id", "label", "vector").agg(F.bool_or("asks").alias("asks"))
    whole = scratch.save(whole.withColumn("row", F.monotonically_increasing_id()), "rows")
    count, width = whole.agg(F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    whole = whole.withColumn("vector", filled)
    blocks = -(-count * width // BLOCK_NUMBERS)
    for number in range(blocks):
        block = whole.where(F.col("asks") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == number)).toArrow()
        if not block.num_rows:
            continue
        found = Anchors(*(block[c].to_numpy() for c in ("row", "vec_id", "label")), matrix(block["vector"]))
        near = whole.select("vec_id", "label", "vector").mapInArrow(_find_positives(found, positives), PAIRS)
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id"))
        near = scratch.save(near.withColumn("place", place).where(F.col("place") <= positives), f"pairs/kind=positive/block={number}")
        found.positives = np.full((len(found.row), positives), np.nan)
        known = near.select("anchor", "place", "score").toArrow()
        order = np.argsort(found.row)
        anchor = order[np.searchsorted(found.row, known["anchor"].to_numpy(), sorter=order)]
        found.positives[anchor, known["place"].to_numpy() - 1] = known["score"].to_numpy()
        scratch.save(whole.select("vec_id", "label", "vector").mapInArrow(_find_negatives(found, negatives, least, most), PAIRS),
                     f"pairs/kind=negative/block={number}")
    if not blocks:
        return spark.createDataFrame([], MINED)
    pairs = spark.read.schema(PAIRS).parquet(f"{scratch.root}/pairs")
    keyed = pairs.rdd.map(lambda p: (sort_key(p.anchor, p.score, p.positive, p.vec_id), (p.anchor_id, p.vec_id, p.score, p.positive)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(in_order.mapPartitions(lambda part: mined(part, negatives, least, most)), MINED)
