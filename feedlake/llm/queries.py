"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontamination, language, licenses, mixing, packing, ranked_search, sharding, simhash, topk, toxicity, vector_dedup, warc
from feedlake.sources.tables import read_table

SHARDS = {shard: 1.0 for shard in range(8)}


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards for all documents, and where each would go with a ninth."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS, new_shard=(8, 1.0))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens that hold all documents."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are near each other."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document that bring the sources to their target weights."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Capture histories of all pages, written to WARC archives and read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, by a model trained on the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of how many items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
