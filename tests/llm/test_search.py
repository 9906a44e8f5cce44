"""Ranked search, hard negatives and benchmark passages against plain versions, on invented rows with odd ones among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import decontamination, ranked_search
from feedlake.llm.common import Scratch
from feedlake.llm.hard_negatives import mine_hard_negatives

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, term string, row int, n int, score int"
ITEMS = "item_id bigint, text string, window int, place int"


def tokens(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def invented_texts(seed, count, longest):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "to", "É", "é", "x1", "日本"] * 3 + [f"w{i}" for i in range(40)]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(rng.randint(1, longest))) for _ in range(count)]
    return texts + ["", None, " .;\t ", texts[0], texts[0], " " * 1_000_000, "the " * 50_000]


def documents(spark, texts, unnamed=()):
    rows = [(None if i in unnamed else i, text, "clash", 1, 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def items(spark, texts):
    return spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], ITEMS)


def scored(texts, query):
    counts = {i: Counter(tokens(t)) for i, t in enumerate(texts) if tokens(t)}
    held, length = len(counts), sum(c.total() for c in counts.values())
    found = []
    for doc, count in counts.items():
        norm, score = 50 + 50 * count.total() * held // length, 0
        for term in set(tokens(query)) & set(count):
            df = sum(term in c for c in counts.values())
            score += math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1))) * (10 ** 9 * count[term] // (1000 * count[term] + 20 * norm))
        if score > 0:
            found.append((-score, doc))
    return [(doc, -score) for score, doc in sorted(found)]


@pytest.mark.parametrize("block_terms", [500_000, 20])
def test_search_returns_the_best_documents_in_order(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    texts, queries = invented_texts(1, 300, 60), invented_texts(2, 12, 9)[:-2] + ["absent"]
    found = ranked_search.search(documents(spark, texts, unnamed={7}), items(spark, queries), k=10).collect()
    for item, query in enumerate(queries):
        wanted = [pair for pair in scored(texts, query) if pair[0] != 7][:10]
        assert [(r.doc_id, r.score) for r in sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])] == wanted
    assert all(1 <= r["rank"] <= 10 for r in found)


def test_small_ranges_skip_documents_without_losing_one(spark):
    texts = invented_texts(3, 400, 30)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        found = ranked_search.search(documents(spark, texts), items(spark, ["the w1 w2 of", "w3 日本 to the"]), k=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for item, query in enumerate(["the w1 w2 of", "w3 日本 to the"]):
        assert sorted(((r.doc_id, r.score) for r in found if r.item_id == item), key=lambda p: (-p[1], p[0])) == scored(texts, query)[:5]


def test_search_of_nothing(spark):
    none, some = documents(spark, []), documents(spark, ["the cat"])
    assert ranked_search.search(none, items(spark, ["cat"])).count() == 0
    assert ranked_search.search(some, items(spark, [None, ""])).count() == 0
    assert ranked_search.search(some, items(spark, [])).columns == ["item_id", "rank", "doc_id", "score"]


def covered(text, passages, length):
    words, hit, named = tokens(text), set(), set()
    for item, passage in enumerate(passages):
        own = tokens(passage)
        for start in range(max(1, len(own) - length + 1) if own else 0):
            window = own[start:start + length]
            for place in range(len(words) - len(window) + 1):
                if words[place:place + len(window)] == window:
                    hit.update(range(place, place + len(window)))
                    named.add(str(item))
    return len(words), len(hit), sorted(named), bool(hit)


def test_passages_are_found_wherever_they_stand(spark):
    texts, passages = invented_texts(4, 60, 80)[:-1], invented_texts(5, 8, 14)[:-2] + ["w1", "W1, w2!", "w5 w5 w5"]
    texts += [f"w9 {passages[0]} w9", f"{passages[1]}\n{passages[1]} {passages[2]}", "w5 " * 20, passages[3].upper()]
    found = decontamination.find_contamination(documents(spark, texts), items(spark, passages), length=4)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    assert got == {i: covered(text, passages, 4) for i, text in enumerate(texts)}


def test_rows_keep_their_own_result_whatever_their_id(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "x"), (1, "a b c d"), (None, "a b c"), (None, None)], "doc_id bigint, text string")
    passages = spark.createDataFrame([(5, "a b c"), (5, "b c d"), (None, "x")], "item_id bigint, text string")
    found = decontamination.find_contamination(docs, passages, length=3)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == Counter(
        {(1, 4, 4, ("5",)): 2, (1, 1, 1, ()): 1, (None, 3, 3, ("5",)): 1, (None, 0, 0, ()): 1})
    assert decontamination.find_contamination(docs, passages.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_contamination(docs.limit(0), passages).count() == 0


def test_terms_near_their_place_match_by_proximity(spark):
    scratch = Scratch(spark, "proximity")
    index = decontamination.positional_index(documents(spark, ["red w fox w", "fox red", "red w w w fox", "red fox"]).select("doc_id", "text"), scratch)
    marks = {r.row: r.doc_id for r in index.where("term = ''").collect()}
    windows = decontamination.item_windows(items(spark, ["red fox"]), 10, scratch)
    near = {slack: {marks[r.row] for r in decontamination.find_windows(index, windows, Scratch(spark, "proximity"), slack).collect()} for slack in (0, 1, 2)}
    assert near == {0: {3}, 1: {0, 1, 3}, 2: {0, 1, 2, 3}}


def hard_negatives(rows, every, scale=16):
    kept = {(i, label, tuple(math.floor(scale * x) for x in v)) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in kept:
        if anchor[0] % every:
            continue
        score = lambda row: int(np.dot(anchor[2], row[2]))
        others = sorted((r for r in kept if r[0] != anchor[0]), key=lambda r: (-score(r), r[0]))
        for positive in [r for r in others if r[1] == anchor[1]][:3]:
            near = [r for r in others if r[1] != anchor[1] and 50 * score(positive) <= 100 * score(r) <= 95 * score(positive)][:2]
            found += [(anchor[0], positive[0], rank, r[0], score(positive), score(r)) for rank, r in enumerate(near, 1)]
    return Counter(found)


@pytest.mark.parametrize("block_numbers", [2 ** 20, 12])
def test_hard_negatives_lie_in_each_positives_window(spark, monkeypatch, block_numbers):
    monkeypatch.setattr("feedlake.llm.hard_negatives.BLOCK_NUMBERS", block_numbers)
    rng = random.Random(6)
    # Few different values, so that scores tie and some are zero or negative.
    rows = [(i, rng.randint(0, 2), [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(200)]
    rows += [rows[0], rows[0], (None, 1, [1.0] * 4), (500, None, [1.0] * 4), (510, 1, None), (520, 1, []), (530, 1, [1.0, None, 1.0, 1.0]),
             (540, 1, [float("nan")] * 4), (550, 1, [float("inf")] * 4), (-20, 2, [1.0] * 4)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id bigint, label int, embedding array<float>, anchor int")
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=2, scale=16.0)
    assert Counter(map(tuple, found.collect())) == hard_negatives(rows, 20)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0 and mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
