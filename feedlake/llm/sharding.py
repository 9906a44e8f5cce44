"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, gapless_rank, rank_buckets


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key``: the one with the smallest ``-ln(u) / weight``.

    ``u`` is a uniform number drawn from the hash of key and shard, so a
    shard wins in proportion to its weight.  A new shard only takes keys
    that it wins itself; all others stay where they are.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need weights above zero")

    def draw(shard: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)

    bids = [F.struct((-F.log(draw(s)) / F.lit(float(w))).alias("bid"), F.lit(s).alias("shard")) for s, w in weights.items()]
    return (F.array_min(F.array(*bids)) if len(bids) > 1 else bids[0])["shard"]


def shard_documents(docs: DataFrame, weights: Mapping[int, float], new_shard: tuple[int, float] | None = None) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``:
    ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts from 0
    without gaps in each shard, ``grown_shard`` is the shard once
    ``new_shard`` (number, weight) joins, or null without one.  Only ``doc_id`` and the shards
    decide the shard, whatever the text.  Null text counts as empty; all
    rows with a null ``doc_id`` share one shard; repeated rows get slots of
    their own; no rows give no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = rendezvous_shard(F.col("doc_id"), {**weights, new_shard[0]: new_shard[1]}) if new_shard else F.lit(None)
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).cast("int").alias("shard"),
        grown.cast("int").alias("grown_shard"))
    placed = Scratch(docs.sparkSession, "sharding").save(placed, "placed")
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(rank_buckets(placed.count())))
    ranked = gapless_rank(placed, ["shard"], bucket, ["doc_id", "text_crc32", "size"], "slot")
    return ranked.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, weights: Mapping[int, float], path: str) -> None:
    """Write whole documents as Parquet, one ``shard=N`` folder per shard; large shards get several files.

    An input column named ``shard`` is replaced.
    """
    (docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).hint("rebalance", "shard")
     .write.option("maxRecordsPerFile", 1_000_000).partitionBy("shard").parquet(path))
