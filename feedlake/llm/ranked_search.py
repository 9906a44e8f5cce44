"""Ranked lexical search: summed accumulators of short posting lists meet long lists document by document."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch
from feedlake.llm.words import lower_ascii, split_words, words

#: Distinct query terms that are sent to all tasks at once.
BLOCK_TERMS = 500_000
#: A posting list is short if it holds at most this share of a range of documents.
SHORT = 1 / 32
#: Parts in which the results of one query are ranked before they meet.
RANK_PARTS = 64

INDEX = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "query bigint, doc_id bigint, score bigint"


def _indexer(vocabulary: pa.Array):
    """Each document's length and how often it holds each of the query terms."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = split_words(batch["text"])
            term = pc.index_in(found, vocabulary)
            held = term.is_valid().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(n)), n)[held]
            pairs, counts = np.unique(doc * len(vocabulary) + term.drop_null().to_numpy(), return_counts=True)
            bounds = pa.array(np.searchsorted(pairs // len(vocabulary), np.arange(len(n) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (pairs % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])
    return index


class Postings:
    """Posting lists of one range of documents, with what each posting adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weight: np.ndarray, documents: int, length: int):
        self.ids = batch["doc_id"].to_numpy()
        terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        # Whole numbers of any size: 50 * n * N may pass 64 bits.
        norm = np.array([50 + 50 * n * documents // length for n in batch["n"].to_pylist()], dtype=np.int64)
        doc = np.repeat(np.arange(len(self.ids)), pc.list_value_length(batch["terms"]).to_numpy())
        order = np.argsort(terms, kind="stable")
        self.doc, terms, counts = doc[order], terms[order], counts[order]
        self.gain = weight[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * norm[self.doc]))
        self.starts = np.searchsorted(terms, np.arange(len(weight) + 1))
        self.most = np.zeros(len(weight), dtype=np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.starts[held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.doc[part], self.gain[part]


def _summed(docs: list[np.ndarray], gains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of several lists in ascending order, each once with its summed score."""
    doc, gain = np.concatenate(docs), np.concatenate(gains)
    order = np.argsort(doc, kind="stable")
    doc, gain = doc[order], gain[order]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    return doc[first], np.add.reduceat(gain, first) if len(first) else gain


def matches(postings: Postings, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that score ``least`` or more for a query.

    Short lists are summed term by term.  Their sums then stand as one list,
    with one bound, beside the long lists.  From the lists with the lowest
    bounds, as many are set aside as cannot reach ``least`` together: only a
    document in one of the others can match.  Each such document looks up
    the remaining lists, and is dropped as soon as its score and the bounds
    still left stay below ``least``.
    """
    size = postings.starts[terms + 1] - postings.starts[terms]
    terms, size = terms[size > 0], size[size > 0]
    short = size <= SHORT * len(postings.ids)
    lists = [postings.of(t) for t in terms[~short]]
    bounds = [int(postings.most[t]) for t in terms[~short]]
    if short.any():
        summed = _summed(*zip(*(postings.of(t) for t in terms[short])))
        lists.append(summed)
        bounds.append(int(summed[1].max()))
    if not lists:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(bounds, kind="stable")
    lists, reach = [lists[i] for i in order], np.cumsum(np.array(bounds)[order])
    aside = int(np.searchsorted(reach, least))
    if aside == len(lists):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    doc, score = _summed(*zip(*lists[aside:]))
    for other in range(aside - 1, -1, -1):
        open_ = score + reach[other] >= least
        doc, score = doc[open_], score[open_]
        listed, gain = lists[other]
        place = np.minimum(np.searchsorted(listed, doc), len(listed) - 1)
        score = score + np.where(listed[place] == doc, gain[place], 0)
    good = score >= least
    return doc[good], score[good]


def _searcher(queries: list[np.ndarray], weight: np.ndarray, documents: int, length: int, k: int):
    """The ``k`` best documents of one task for each query; a range of documents must beat those of earlier ranges."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            postings = Postings(batch, weight, documents, length)
            for number, terms in enumerate(queries):
                ids, scores = best[number]
                doc, score = matches(postings, terms, int(scores[-1]) if len(ids) == k else 1)
                if len(doc):
                    ids, scores = np.concatenate([ids, postings.ids[doc]]), np.concatenate([scores, score])
                    first = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[first], scores[first]
        query = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate(c)) for c in zip(*best))], ["query", "doc_id", "score"])
    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query.  A query's rows are ranked in parts first, so no task gets them all."""
    order = [F.desc("score"), "doc_id"]
    parts = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item's text best.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``.  Terms are words of letters, digits and non-ASCII characters;
    only A to Z are put in lower case.  A term counts by its rarity, and by
    how often a document holds it, set against the document's length.  All
    scores are whole numbers; ranks start at 1 and ties go to the smaller
    ``doc_id``.

    Items are broadcast in blocks with a bounded number of terms.  Each block
    takes one pass over the texts for the terms' postings and one over these.

    Null and empty texts have no terms: such items give no rows and such
    documents never match.  Documents without an id count in all statistics
    but are never returned.  Repeated documents are each returned.  Items that
    are equal in id and text count once; those that share only their id are
    searched for apart, each with ranks of its own.  No documents or no items
    give no rows.  Other columns are ignored.
    """
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "ranked-search")
    terms = F.array_distinct(F.transform(words(F.col("text")), lower_ascii))
    asked = items.select("item_id", "text").distinct().select("item_id", terms.alias("terms")).where(F.size("terms") > 0)
    asked = scratch.save(asked.withColumn("query", F.monotonically_increasing_id()), "items")
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = -(-total // BLOCK_TERMS)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    results = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).select("query", "terms").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        flat = block["terms"].combine_chunks().flatten().cast(pa.large_string())
        vocabulary = flat.unique()
        index = scratch.save(texts.mapInArrow(_indexer(vocabulary), INDEX), f"index{number}")
        count, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
        df = np.zeros(len(vocabulary), dtype=np.int64)
        df[held["term"].to_numpy()] = held["df"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
        ids = pc.index_in(flat, vocabulary).to_numpy().astype(np.int64)
        queries = np.split(ids, np.cumsum(pc.list_value_length(block["terms"]).to_numpy())[:-1])
        found = index.where(F.col("doc_id").isNotNull()).mapInArrow(_searcher(queries, weight, count, length, k), FOUND)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(queries)), "name": block["query"]}))
        results.append(scratch.save(_ranked(found, k).join(names, "query").select(F.col("name").alias("query"), "rank", "doc_id", "score"),
                                    f"found/block={number}"))
    if not results:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    found = spark.read.schema(results[0].schema).parquet(f"{scratch.root}/found")
    return found.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
