"""Exact top-k search by inner product over an impact-ordered, score-at-a-time index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, finite_vector
from feedlake.llm.runs import runs

#: Rows of the table, and queries, that meet in one task step.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
#: Share of possible members at which they are scored exactly instead of taking the next segment.
ENOUGH = 0.02


def quantised(vector: Column, scale: float) -> Column:
    """Each component as ``floor(scale * x)``, with x as a double."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("double"))


def _padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _places(rows: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the ``k`` best of any query, for rows in the order of their ids.

    Equal rows score alike and the smaller id wins, so beyond the first
    ``k + 1`` (one may be the query itself) they never get a place.
    """
    names = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel()
    _, group, sizes = np.unique(names, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    place = np.empty(len(rows), dtype=np.int64)
    place[order] = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.flatnonzero(place <= k)


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, row id and score of the ``k`` best rows of each query, without the query's own id.

    A posting says that a row has an impact, ``|value|``, in a dimension.
    Postings form segments by impact, halving from the largest, and all
    scores grow by one segment at a time.  The postings still left change a
    score by at most the product of two norms.  A row whose score plus that
    bound stays under the k-th best score less its bound is out.  Processing
    stops once few rows are possible members; only these are scored exactly.
    """
    order = np.argsort(row_ids, kind="stable")
    order = order[_places(rows[order], k)]
    rows, row_ids = rows[order], row_ids[order]
    small = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2 ** 24
    kind = np.float32 if small else np.float64
    left, wanted = rows.astype(kind), queries.astype(kind)
    weight = np.linalg.norm(queries, axis=1).astype(kind)[:, None]
    own = query_ids[:, None] == row_ids
    scores = np.where(own, -np.inf, 0).astype(kind)
    possible, level = ~own, np.abs(rows).max(initial=0)
    while level > 0 and possible.mean() > ENOUGH:
        level = np.floor(level / 2)
        segment = np.where(np.abs(left) > level, left, 0)
        left -= segment
        scores += wanted @ segment.T
        bound = weight * np.linalg.norm(left, axis=1) * kind(1.0001)
        if len(rows) > k:
            least = np.partition(scores - bound, -k, axis=1)[:, -k, None]
            possible = ~own & (scores + bound >= least)
    query, row = np.nonzero(possible)
    exact = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", queries[query[i:i + 65536]], rows[row[i:i + 65536]])
                                           for i in range(0, len(query), 65536))])
    best = np.lexsort((row_ids[row], -exact, query))
    query, row, exact = query[best], row[best], exact[best]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row_ids[row[first]], exact[first]


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every row of ``vectors`` that ``queries`` selects.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Components become
    ``floor(scale * x)``; the score is the inner product of these whole
    numbers.  Ranks start at 1 and ties go to the smaller ``vec_id``.  A
    query never finds rows with its own id.  Queries and rows meet in
    blocks, each pair of blocks once.

    Repeated rows, equal in ``vec_id`` and components, count once, as queries
    and as matches.  Rows that share only their ``vec_id`` are different
    rows: each can be a match, and each query has its own ranks from 1.

    Vectors that are null or empty or hold null or non-finite components
    take no part.  A shorter vector counts as filled up with zeros.  Fewer
    than ``k`` other rows give as many ranks; no rows give none.  Scores of
    2^53 and more are rounded to doubles.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    whole = (vectors.where(F.col("vec_id").isNotNull() & finite_vector(F.col("embedding").cast("array<double>")))
             .select(F.col("vec_id").cast("bigint").alias("vec_id"), quantised(F.col("embedding"), scale).alias("vector"),
                     F.coalesce(queries, F.lit(False)).alias("asks")))
    whole = whole.groupBy("vec_id", "vector").agg(F.bool_or("asks").alias("asks")).withColumn("row", F.monotonically_increasing_id())
    whole = scratch.save(whole, "vectors")
    count, asked, width = whole.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    row_blocks, query_blocks = -(-count // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    spread = F.xxhash64("vec_id")

    def placed(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = (query_blocks, row_blocks) if asks else (row_blocks, query_blocks)
        names = ("query_block", "row_block") if asks else ("row_block", "query_block")
        return rows.select("row", "vec_id", "vector", F.lit(asks).alias("asks"), F.pmod(spread, F.lit(own)).cast("int").alias(names[0]),
                           F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    keys = ["query_block", "row_block"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            asks = table["asks"].to_numpy()
            values, ids = _padded(table["vector"], width), table["vec_id"].to_numpy()
            if asks.any() and not asks.all():
                query, matches, scores = best_rows(values[asks], ids[asks], values[~asks], ids[~asks], k)
                found = table["row"].to_numpy()[asks][query], ids[asks][query], matches, scores
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "query_id", "vec_id", "score"])

    found = (placed(whole, False).unionByName(placed(whole.where("asks"), True)).repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(search, "query bigint, query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
