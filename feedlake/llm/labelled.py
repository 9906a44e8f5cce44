"""Bounded training samples and held-out rows of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, small_side


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """``text, label`` of about ``per_label`` documents of each label at most, by a hash of ``doc_id``.

    ``docs`` holds the texts, ``labels`` a ``label`` for some ``doc_id``.
    The bound holds at any table size.  Documents are chosen by their ids
    alone, so that no other text leaves its task.  Of rows that share an id,
    the first label and the first text, as text is ordered, stand for all.
    Held-out rows and null labels never take part.
    """
    rows = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    share = rows.groupBy("label").agg((F.lit(float(per_label)) / F.count(F.lit(1))).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(2.0 ** 53)
    chosen = rows.join(share, "label").where(draw < F.col("share")).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = Scratch(docs.sparkSession, "sample").save(chosen, "ids")
    sample = docs.select("doc_id", "text").join(small_side(chosen, chosen.count()), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text")).toPandas()
    return sample.sort_values(["doc_id", "label"], kind="stable").reset_index(drop=True)[["text", "label"]]
