"""Repeated and missing ids, and very long white space, in operators that learn from, pack or repeat documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import mixing, packing
from feedlake.llm.labelled import held_out, training_sample
from tests.llm.test_operators import documents


@pytest.mark.parametrize("space", [" ", "\n", "\t "])
def test_long_white_space_is_packed(spark, space):
    text = f"start{space * 500_000}end"
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{packing.VOCABULARY}.json"))
    ids = exact.encode(text, add_special_tokens=False).ids
    assert np.array_equal(packing.token_ids(text, os.environ["TOKENIZER_DIR"]), [*ids, 0])
    packed = packing.pack_documents(documents(spark, [(1, text, "en", "a"), (1, text, "en", "a"), (None, " ", None, None)]))
    assert packed.agg(F.sum("length")).first()[0] == 2 * (len(ids) + 1) + len(exact.encode(" ").ids) + 1


def test_repairs_of_a_mix_touch_one_row_of_a_repeated_id(spark):
    rows = [(1, "w " * (5 + i % 7), "en", "a" if i % 3 else "b") for i in range(120)] + [(None, "w " * 11, "en", "b")] * 5
    found = mixing.mix_sources(documents(spark, rows)).toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 3).all() and (found.taken == found.copies * found["size"]).all()
    for _, source in found.groupby("target"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 11


def test_repeated_ids_give_one_training_document(spark):
    trained = [r.id for r in spark.range(1000).where(~held_out(F.col("id"))).limit(2).collect()]
    docs = spark.createDataFrame([(trained[0], f"text {i % 9}") for i in range(300)] + [(trained[1], "other")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(trained[0], i % 2) for i in range(300)] + [(trained[1], 1)], "doc_id bigint, label int")
    assert sorted(map(tuple, training_sample(docs, labels, 1000).values)) == [("other", 1), ("text 0", 0)]
