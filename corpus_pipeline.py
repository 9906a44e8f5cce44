"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and decides what
goes on; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import language, mixing, packing, simhash, toxicity
from feedlake.llm.common import Scratch, small_side
from feedlake.sources.tables import read_table

#: Below this mean confidence no language is accepted.
LEAST_CONFIDENCE = 0.3


def number_rows(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``_row``, saved so that every later read finds the same numbers."""
    return scratch.save(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on ``labels``, does not call toxic."""
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language that the network recognises."""
    found = language.predicted_language(language.train_on(docs), F.col("text"))
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= LEAST_CONFIDENCE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or any if none has an id."""
    scratch = Scratch(spark, "near-duplicates")
    rows = number_rows(scratch, docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    members = scratch.save(groups.join(rows.select("_row", "doc_id"), "_row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = scratch.save(members.select("_row").join(kept, "_row", "left_anti"), "copies")
    return rows.join(small_side(copies, copies.count()), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.  Each row counts by itself, whatever its id."""
    scratch = Scratch(spark, "mix")
    rows = number_rows(scratch, docs)
    mixed = mixing.mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", "text"))
    copies = scratch.save(mixed.select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies")), "copies")
    # Every document has a row here, so the join is a shuffle at any size.
    mixed = rows.join(copies.hint("merge"), "_row")
    return mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
