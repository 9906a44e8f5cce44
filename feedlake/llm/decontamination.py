"""Benchmark passages in training texts, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, small_side
from feedlake.llm.words import lower_ascii, words

#: Rarest terms of a window whose posting lists are intersected first.
LEADING = 2
#: The term of a document's end mark.
END = ""


def positional_index(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Postings ``term, row, pos``: each word of each document (``doc_id, text``) and its place.

    Each part of the index covers the documents of one task and is sorted by
    term, so a term's postings lie together and no text is shuffled.  Each
    document has a number of its own, ``row``, and an end mark: the empty
    term after its last word, which also carries the ``doc_id``.
    """
    ended = F.concat(F.coalesce(words(F.col("text")), F.array().cast("array<string>")), F.array(F.lit(END)))
    # The number comes first: beside the generator it would number the words.
    numbered = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), ended.alias("words"))
    postings = (numbered.select("doc_id", "row", F.posexplode("words").alias("pos", "word"))
                .select(lower_ascii(F.col("word")).alias("term"), "row", "pos", F.when(F.col("word") == END, F.col("doc_id")).alias("doc_id")))
    return scratch.save(postings.sortWithinPartitions(F.xxhash64("term")), "index")


def item_windows(items: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """``item_id, terms, window``: all runs of ``length`` words of each item, or the whole item if it has fewer.

    Equal runs share the number ``window``.
    """
    terms = F.transform(words(F.col("text")), lower_ascii)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (length - 1), F.lit(1)))
    runs = (items.select("item_id", terms.alias("all")).where(F.size("all") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, length))).alias("terms")).distinct())
    numbers = scratch.save(runs.select("terms").distinct().withColumn("window", F.monotonically_increasing_id()), "numbers")
    return scratch.save(runs.join(numbers, "terms"), "windows")


def find_windows(index: DataFrame, windows: DataFrame, scratch: Scratch, slack: int = 0) -> DataFrame:
    """``row, window, start, length``: every place where all terms of a window stand together.

    Without ``slack`` the terms stand one after the other: an exact phrase.
    With it, each may stand up to ``slack`` words away from its place in the
    window that starts at ``start``: a match by proximity.  A window holds 62
    terms at most.

    Each posting of a term says where a window would start that holds it.
    These starts are intersected for the two rarest terms of each window,
    and only what remains is looked up for all of its terms.
    """
    places = windows.select("window", "terms").distinct().select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    vocabulary = places.select("term").distinct()
    asked = places.count()
    counts = index.join(small_side(vocabulary, asked), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    # A window with a term that no document holds drops out here.
    rare = Window.partitionBy("window").orderBy("postings", "place")
    places = places.join(counts, "term").withColumn("order", F.row_number().over(rare) - 1)
    places = places.withColumn("known", F.count(F.lit(1)).over(Window.partitionBy("window"))).where("known = length").drop("known", "postings")
    places = scratch.save(places, "places")
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift")

    leading = small_side(places.where(F.col("order") < LEADING), asked)
    begun = (index.select("term", "row", "pos").join(leading, "term")
             .select("row", "window", "length", "order", "pos", "place", shifts)
             .select("row", "window", "length", "order", (F.col("pos") - F.col("place") - F.col("shift")).alias("start")))
    met = F.bit_or(F.expr("shiftleft(1L, order)"))
    begun = (begun.groupBy("row", "window", "length", "start").agg(met.alias("met"))
             .where(F.col("met") == F.expr(f"shiftleft(1L, least(length, {LEADING})) - 1")).drop("met"))
    begun = scratch.save(begun, "begun")
    rows = scratch.save(begun.select("row").distinct(), "rows")
    near = index.where(F.col("term") != END).select("term", "row", "pos").join(small_side(rows, rows.count()), "row", "left_semi")
    wanted = (begun.join(small_side(places.select("window", "place", "term"), asked), "window")
              .select("row", "window", "length", "start", "place", "term", shifts)
              .withColumn("pos", F.col("start") + F.col("place") + F.col("shift")))
    met = F.bit_or(F.expr("shiftleft(1L, place)"))
    return (wanted.join(near, ["row", "pos", "term"], "left_semi").groupBy("row", "window", "length", "start").agg(met.alias("met"))
            .where(F.col("met") == F.expr("shiftleft(1L, length) - 1")).drop("met"))


def find_contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per document, how many of its words belong to passages of ``items``, and which items these are.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``.  A passage is a run of ``length`` words that also stands in an
    item; an item with fewer words is one passage.  Words are runs of
    letters and non-ASCII characters and digits, with A to Z in lower case.

    Returns ``doc_id, n_words, n_hit, items`` (the sorted ids as text), and
    ``contaminated``.  Each row of ``documents`` gives one row, whatever its
    id.  Null and empty texts have no words.  Items that share an id count as
    one; passages of items without an id are found but not named.  Without
    items every document is clean.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    index = positional_index(documents.select("doc_id", "text"), scratch)
    windows = item_windows(items, length, scratch)
    found = scratch.save(find_windows(index, windows, scratch), "found")
    # Passages overlap: each adds the words behind the furthest end so far.
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    reached = F.coalesce(F.max(end).over(before), F.lit(0))
    hits = (found.select("row", "start", "length").distinct().withColumn("new", F.greatest(end - F.greatest("start", reached), F.lit(0)))
            .groupBy("row").agg(F.sum("new").alias("n_hit")))
    named = (found.select("row", "window").distinct().join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    marks = index.where(F.col("term") == END).select("row", "doc_id", F.col("pos").cast("bigint").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return (marks.join(hits.join(named, "row", "left"), "row", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (hit > 0).alias("contaminated")))
