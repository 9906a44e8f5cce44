"""Subscription routing: which frames belong to a raw or a normalized subscription.

Subscriptions and capabilities are configuration, a few hundred rows, so
they are broadcast into the frame side after a size check; beyond the
limit the same join runs as an ordinary shuffle join.  All joins here are
also valid stream-static joins.

Small tables derived from the data (per-key statistics, bucket offsets,
interval pieces) are joined without a hint: counting them up front would
compute their whole input twice, while adaptive execution sees their real
size after the shuffle that builds them and switches to a broadcast join
only when that size is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.frames import distinct_text_frames
from feedlake.session import small_enough

BROADCAST_MAX_ROWS = 100_000


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven to hold at most ``max_rows`` rows, else ``df``."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if small_enough(df, max_rows) else df


def usable_subscriptions(subscriptions: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Distinct ``(provider, symbol, feed_type, mode)`` whose provider offers the feed type.

    Markets are not compared; a provider without a capabilities row offers nothing.
    """
    subs = subscriptions.select(*schemas.FEED_KEY, "mode").dropDuplicates()
    caps = capabilities.select("provider", "feed_types")
    return (subs.join(caps, "provider", "inner")
            .where(F.array_contains("feed_types", F.col("feed_type")))
            .select(*schemas.FEED_KEY, "mode"))


def routed_frames(frames: DataFrame, subscriptions: DataFrame, capabilities: DataFrame,
                  mode: str, feed_type: str | None = None) -> DataFrame:
    """Distinct text frames whose key has a usable subscription in ``mode``.

    A left-semi join against the broadcast subscriptions keeps each frame
    once however many subscription rows match; the key and kind filters run
    before it, at the scan.
    """
    subs = usable_subscriptions(subscriptions, capabilities).where(F.col("mode") == mode)
    if feed_type is not None:
        frames = frames.where(F.col("feed_type") == feed_type)
        subs = subs.where(F.col("feed_type") == feed_type)
    text = frames.where(F.col("frame_kind") == "text")
    keys = maybe_broadcast(subs.select(*schemas.FEED_KEY).dropDuplicates())
    return distinct_text_frames(text.join(keys, schemas.FEED_KEY, "left_semi"))


def subscription_route(frames: DataFrame, subscriptions: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Tag every distinct text frame with ``route`` = the mode of each usable subscription, or ``unrouted``.

    A key subscribed in both modes gives two rows.  Output columns are the
    frame columns plus ``route``; split them with :func:`split_routes`.
    """
    subs = maybe_broadcast(usable_subscriptions(subscriptions, capabilities))
    text = distinct_text_frames(frames)
    return (text.join(subs, schemas.FEED_KEY, "left")
            .withColumn("route", F.coalesce(F.col("mode"), F.lit("unrouted")))
            .drop("mode"))


def split_routes(routed: DataFrame) -> dict[str, DataFrame]:
    """The three outputs of :func:`subscription_route`: ``raw``, ``normalized`` and ``unrouted``."""
    return {r: routed.where(F.col("route") == r).drop("route") for r in ("raw", "normalized", "unrouted")}
