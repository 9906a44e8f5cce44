"""Stages of the corpus pipeline on invented rows with repeated and missing ids."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from feedlake.llm import mixing
from tests.llm.test_operators import documents


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("alpha", "beta", "gamma"))
    rows = [(5, one), (1, one), (1, one), (None, one), (5, two), (9, two), (None, three), (None, three)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(i, t, "en", "a") for i, t in rows]), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (5, two), (None, three)])


def test_rows_are_mixed_whatever_their_id(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2]), "w " * rng.randint(1, 90), "en", rng.choice("aaabc")) for _ in range(300)]
    words = lambda docs: {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    docs = documents(spark, rows)
    targets = {r.source_size: r.target for r in mixing.mix_sources(docs).collect()}
    mixed = words(corpus_pipeline.mix(spark, docs, ""))
    assert all(abs(mixed[source] - targets[size]) <= 90 for source, size in words(docs).items())
