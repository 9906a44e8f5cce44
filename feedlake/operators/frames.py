"""Frame filters: text frames, distinct frames, and per-channel feed selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions import closes_twice, framed_object, is_strict_json

_CHANNEL_ONLY = T.StructType([
    T.StructField("v", T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("_corrupt", T.StringType()),
])


def text_frames(frames: DataFrame) -> DataFrame:
    """Keep text frames; pings, pongs, binary, close frames and read errors are dropped."""
    return frames.where(F.col("frame_kind") == "text")


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame ``(provider, symbol, feed_type, seq)``; redelivered copies collapse.

    Rows sharing a frame id are exact copies, so a whole-row ``distinct``
    gives the same rows as deduplicating on the id, and it plans as a hash
    aggregate that drops copies map-side before the shuffle.  (Keeping one
    row per id with ``dropDuplicates`` needs string aggregation buffers,
    which Spark runs as a sort of every payload on both sides of the
    exchange.)  The shuffle hashes on all columns including ``seq``, so a
    hot symbol spreads over all partitions.
    """
    return frames.distinct()


def distinct_text_frames(frames: DataFrame) -> DataFrame:
    return distinct_frames(text_frames(frames))


def distinct_text_ids(frames: DataFrame, *extra) -> DataFrame:
    """Distinct text frames reduced to the frame id, ``recv_ts`` and ``extra`` columns or expressions.

    The projection runs before the deduplication, so jobs that only count
    frames never read or shuffle the payload.  ``extra`` expressions must
    be functions of the frame (its copies give equal values).
    """
    return distinct_frames(text_frames(frames).select(*schemas.FRAME_ID, "recv_ts", *extra))


def feed_select(frames: DataFrame, channel: str, symbols: Sequence[str],
                snapshot: bool = False) -> DataFrame:
    """Frames of one WebSocket channel for a list of symbols, as a feed subscription receives them.

    A frame is selected when its payload is a strict JSON object whose
    top-level ``channel`` equals ``channel``; with ``snapshot=False`` those
    whose ``type`` is ``snapshot`` are dropped.  The symbol filter runs
    first so it reaches the scan.
    """
    if channel not in ("ticker", "book", "level3"):
        raise ValueError(f"unknown channel {channel!r}")
    selected = text_frames(frames).where(F.col("symbol").isin(list(symbols)))
    head = F.from_json(framed_object(F.col("raw")), _CHANNEL_ONLY, schemas.STRICT_JSON)

    def wanted(h):
        ok = h["_corrupt"].isNull() & (h["v"]["channel"] == channel)
        if not snapshot:
            ok = ok & ~F.coalesce(h["v"]["type"] == "snapshot", F.lit(False))
        return ok
    # Binding the parse to a lambda variable parses each payload once, however often it is referenced.
    keep = F.exists(F.array(head), wanted) & (~closes_twice(F.col("raw")) | is_strict_json(F.col("raw")))
    return (distinct_frames(selected.where(keep))
            .select("provider", "symbol", "feed_type", "seq", "recv_ts", "raw"))
