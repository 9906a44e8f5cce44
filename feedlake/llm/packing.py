"""Packing documents into training sequences by a configuration linear program over their lengths."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import Scratch, gapless_rank, rank_buckets

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Latin text, on which both tokenizer libraries agree about letters, digits and white space.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e¡-ſ]*")
#: White space this long makes the faster library fail.
LONG_SPACE, LONG = re.compile(r"\s{100000}"), 100_000
#: Steps of the multiplicative weights, and how near to the dearest content those are that a step uses.
STEPS, CLOSE = 200, 0.02
#: The knapsack behind whole sequences is solved again when one in so many lengths has run out.
RENEWALS = 32
LONGER_FIRST = 1e-4


@lru_cache(maxsize=2)
def _encoders(folder: str):
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's token ids and the id that ends a document.

    Plain Latin text takes the faster of two libraries with the same
    vocabulary and merges.  Any other text, and any that may hold the name of
    a special token or very long white space, takes the one that defines them.
    """
    fast, exact = _encoders(folder)
    text = text or ""
    plain = PLAIN.fullmatch(text) and "<|" not in text and not (len(text) >= LONG and LONG_SPACE.search(text))
    ids = fast.encode_ordinary(text) if plain else exact.encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_OF_DOCUMENT], dtype="<u4")


def pieces(docs: DataFrame, folder: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Cut tokenised documents: full pieces at the end, what is left over first."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = [[] for _ in schema.names]
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = token_ids(text.as_py(), folder)
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[start:end]
                        for column, value in zip(out, (doc_id, piece, start, end - start, zlib.crc32(own.tobytes()), own)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int64()))] * keep_ids)
    names = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scan, names)


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the price of its dearest content and the place in ``lengths`` of one piece of it, or -1.

    The rest of the content is that of the room which the piece leaves.
    ``lengths`` ascend.
    """
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        value = best[room - lengths[:fitting[room]]] + prices[:fitting[room]]
        choice = int(value.argmax())
        best[room], pick[room] = (value[choice], choice) if value[choice] > best[room - 1] else (best[room - 1], pick[room - 1])
    return best, pick


def length_prices(lengths: np.ndarray, need: np.ndarray, capacity: int) -> np.ndarray:
    """What a piece of each length costs in sequences, in a near solution of the linear program.

    The program asks for the fewest sequences, of any content, that hold
    ``need`` pieces of each length.  Every length has a weight, at first its
    share of all tokens.  In each step a knapsack finds, at prices that
    follow from the weights, the dearest content that holds each length.  The
    contents that are close to the dearest of all are used as far as there
    are pieces for them, and the weights of the lengths that they hold fall.
    The mean of all steps' prices tends to the program's optimal ones.
    """
    weights, mean = need * lengths / (need @ lengths), np.zeros(len(lengths))
    for step in range(1, STEPS + 1):
        prices = weights / need
        best, pick = _knapsack(lengths, prices, capacity)
        value = prices + best[capacity - lengths]
        mean += prices / value.max()
        own = np.flatnonzero(value >= (1 - CLOSE) * value.max())
        room, live = capacity - lengths[own], np.arange(len(own))
        contents, places = [live], [own]
        while len(live):
            choice = pick[room[live]]
            live, choice = live[choice >= 0], choice[choice >= 0]
            contents.append(live)
            places.append(choice)
            room[live] -= lengths[choice]
        contents, places = np.concatenate(contents), np.concatenate(places)
        amounts = need[own]
        for _ in range(3):
            used = np.bincount(places, amounts[contents], len(lengths))
            scarcest = np.full(len(own), np.inf)
            np.minimum.at(scarcest, contents, (need / np.maximum(used, 1e-300))[places])
            amounts = amounts * scarcest
        weights = weights * np.exp(-np.bincount(places, amounts[contents], len(lengths)) / need / step ** 0.5)
        weights /= weights.sum()
    return mean / STEPS


def _whole(left: np.ndarray, prices: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole sequences for all pieces: the longest piece left, with the dearest of the others in the rest of its room.

    The knapsack is solved anew whenever a part of the lengths has run out;
    until then the longest piece that fits stands in for a missing one.
    """
    left, plan = left.copy(), []
    while len(known := np.flatnonzero(left)):
        pick = _knapsack(known, prices[known], capacity)[1]
        pick = np.where(pick < 0, 0, known[pick]).tolist()
        gone, at = 0, len(known) - 1
        while at >= 0 and gone * RENEWALS <= len(known):
            first = int(known[at])
            if not left[first]:
                at -= 1
                continue
            content, room = {first: 1}, capacity - first
            while room and (length := pick[room]):
                if left[length] <= content.get(length, 0):
                    fitting = np.flatnonzero(left[:room + 1])[::-1][:len(content) + 1].tolist()
                    length = next((x for x in fitting if left[x] > content.get(x, 0)), 0)
                    if not length:
                        break
                content[length] = content.get(length, 0) + 1
                room -= length
            times = min(int(left[x]) // n for x, n in content.items())
            plan.append((content, times))
            for x, n in content.items():
                left[x] -= n * times
                gone += left[x] == 0
    return plan


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences with the longest piece that fits, until no piece is left."""
    left, plan = left.copy(), []
    while len(fitting := np.flatnonzero(left)):
        content, room = {}, capacity
        while len(fitting):
            longest = int(fitting[-1])
            content[longest] = min(int(left[longest]), room // longest)
            room -= longest * content[longest]
            fitting = fitting[:np.searchsorted(fitting, min(room, longest - 1), side="right")]
        times = min(int(left[x]) // n for x, n in content.items())
        plan.append((content, times))
        for x, n in content.items():
            left[x] -= n * times
    return plan


def solve_configurations(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Contents of sequences (length to number) and how many sequences get each, for all pieces counted.

    The configuration linear program gives the lengths prices, at which whole
    sequences are put together.  Best fit takes the place of that plan only
    if it needs fewer sequences, as it may where short pieces abound.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    full = [({capacity: 1}, int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    known = np.flatnonzero(left)
    if not len(known):
        return full
    shares, prices = np.arange(capacity + 1) / capacity, np.zeros(capacity + 1)
    prices[known] = length_prices(known, left[known].astype(np.float64), capacity)
    # Among contents of one price, those of longer pieces go first; the difference is less than a token's price.
    plans = _whole(left, prices + LONGER_FIRST * shares ** 2, capacity), _best_fit(left, capacity)
    return full + min(plans, key=lambda plan: sum(times for _, times in plan))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the method finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``keep_ids``, its token ``ids``.  A
    document is its token ids and one end-of-document id.  Only documents
    above ``capacity`` are cut; their first piece takes what full pieces
    leave over.  ``offset`` is the piece's place in its sequence, without gaps.

    Only the number of pieces of each length goes to Spark's driver.  Null
    and empty texts hold just the end id; repeated rows are packed each; no
    rows give no rows.  Other columns are ignored.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR and is there on
    every executor.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    cut = scratch.save(pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    entries, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for content, times in solve_configurations(counts, capacity):
        offset = 0
        for length, number in content.items():
            entries.append((length, used[length], used[length] + number * times, number, sequence, offset))
            used[length] += number * times
            offset += length * number
        sequence += times
    # At most a few sequence contents per length, and no more lengths than tokens in a sequence.
    slots = F.broadcast(spark.createDataFrame(entries, "length bigint, first bigint, last bigint, number bigint, sequence bigint, place bigint"))
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rank_buckets(sum(counts.values()))))
    ranked = gapless_rank(cut, ["length"], bucket, ["doc_id", "piece", "ids_crc32"], "rank")
    at = F.col("rank") - F.col("first")
    return (ranked.join(slots, "length").where("rank >= first and rank < last")
            .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("number")))
            .withColumn("offset", F.col("place") + F.pmod(at, F.col("number")) * F.col("length"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: whole training sequences from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
