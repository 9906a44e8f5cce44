"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, gapless_rank, rank_buckets, small_side

#: A word is a run of characters other than space and the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 60
REPAIRS = 4


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def token_targets(sizes: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``): its share of all tokens.

    A source gets at most ``cap`` times its size; the excess goes to the
    others by weight, until none is above.  In the order of size per weight
    the full sources come first, so running totals give the common factor
    of the rest directly.
    """
    limit = F.col("source_size") * F.lit(float(cap))
    by_ratio = Window.orderBy(F.col("_limit") / F.col("weight"), "weight", "_limit").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(by_ratio), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0))))
    # The first source in this order that stays below its limit fixes the factor of all that follow.
    first = F.struct((F.col("_limit") / F.col("weight")).alias("ratio"), "weight", "_limit", F.col("_level").alias("level"))
    factor = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), first)).over(every)["level"]
    return (sizes.withColumn("_limit", limit).withColumn("_level", level).withColumn("_factor", factor)
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_factor") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_level", "_factor"))


def tilt(mass: Column, target: Column) -> Column:
    """The dual variable of one token constraint, by Newton steps on ``mass * exp(x) - target * x``.

    This convex dual belongs to the rates that stay closest to 1 in
    relative entropy of tokens while the source's tokens reach ``target``;
    its gradient and its curvature both come from the token mass at the
    current rate.
    """
    def step(x: Column, _: Column) -> Column:
        reached = mass * F.exp(x)
        return x - F.least(F.lit(1.0), F.greatest(F.lit(-2.0), (reached - target) / reached))

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)


def mix_sources(docs: DataFrame, cap: int = 3, cycle: int = 3) -> DataFrame:
    """Copies of each document so that the sources' tokens meet their target weights.

    Sources, by code point with null last, weigh 1 to ``cycle`` in turn and
    share as many tokens (words) as there are.  Returns ``doc_id, size,
    source_size, target, taken, copies``: the document's words, its
    source's words and target, the words taken and how often the document
    is taken (0 to ``cap``).

    A document's rate is the exponential of its source's dual variable.
    Rates become copies by systematic rounding along the documents ordered
    by size class, which keeps each source within about one document of its
    target; a few repairs then add or remove the document that fits the
    rest best.  No randomness is used, so reruns agree.  Null or blank
    texts have size 0; a source without words has target 0; each row counts
    by itself, whatever its id; no rows give no rows.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    words = docs.select("doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
                        word_count(F.col("text")).alias("size"))
    sized = scratch.save(words.withColumn("row", F.monotonically_increasing_id()), "sized")
    group = ["no_source", "source"]
    place = F.row_number().over(Window.orderBy(*group)) - 1
    sources = (sized.groupBy(*group).agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.pmod(place, F.lit(cycle)) + 1))
    rate = F.when(F.col("target") > 0, F.least(F.lit(float(cap)), F.round(F.exp(tilt(F.col("source_size").cast("double"), F.col("target"))), 12)))
    sources = scratch.save(token_targets(sources, cap).withColumn("rate", F.coalesce(rate, F.lit(0.0))), "sources")
    known = sources.count()

    buckets = rank_buckets(sized.count())
    size_class = F.floor(F.log2(F.col("size") + 1) * 4)
    bucket = size_class * buckets + F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    ranked = gapless_rank(sized, group, bucket, ["size", "doc_id"], "rank").join(small_side(sources, known), group)
    start = F.col("rate") * F.col("rank") + 0.5
    copies = (F.floor(F.round(start + F.col("rate"), 6)) - F.floor(F.round(start, 6))).cast("int")
    rounded = scratch.save(ranked.withColumn("copies", F.least(copies, F.lit(cap))).drop("rank", "rate", "weight"), "rounded")

    open_ = rounded.groupBy(*group).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("rest"))
    open_ = open_.withColumn("changes", F.expr("cast(array() as array<struct<row:bigint,by:int>>)"))
    for _ in range(REPAIRS):
        up = F.col("rest") > 0
        fits = (F.col("size") > 0) & F.when(up, F.col("copies") < cap).otherwise(F.col("copies") > 0)
        fits &= ~F.exists("changes", lambda c: c["row"] == F.col("row")) & (F.abs(F.abs("rest") - F.col("size")) < F.abs("rest"))
        best = F.min(F.when(fits, F.struct(F.abs(F.abs("rest") - F.col("size")).alias("left"), "doc_id", "row", "size")))
        sign = F.when(up, 1).otherwise(-1)
        open_ = (rounded.select(*group, "doc_id", "row", "size", "copies").join(small_side(open_, known), group)
                 .groupBy(*group).agg(F.first("rest").alias("rest"), F.first("changes").alias("changes"), best.alias("best"))
                 .withColumn("changes", F.when(F.col("best").isNull(), F.col("changes")).otherwise(
                     F.concat("changes", F.array(F.struct(F.col("best.row").alias("row"), sign.cast("int").alias("by"))))))
                 .withColumn("rest", F.col("rest") - F.coalesce(F.col("best.size"), F.lit(0)) * sign).drop("best"))
    change = F.aggregate("changes", F.lit(0), lambda n, c: n + F.when(c["row"] == F.col("row"), c["by"]).otherwise(0))
    mixed = rounded.join(small_side(scratch.save(open_, "changes"), known), group).withColumn("copies", F.col("copies") + change)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
