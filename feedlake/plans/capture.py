"""Capture jobs: feed selection, routing, and the typed normalized tables with their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import decode
from feedlake.operators.frames import distinct_text_frames, feed_select as _feed_select
from feedlake.operators.dispatch import normalize_dispatch
from feedlake.operators.payloads import schema_drift
from feedlake.operators.routing import routed_frames, subscription_route, usable_subscriptions
from feedlake.plans.inputs import Capture

# Feed type (config spelling) to the wire channel name.
CHANNELS = {"ticks": "ticker", "book": "book", "orders": "level3", "trades": "trade"}


def normalized_frames(cap: Capture, feed_type: str) -> DataFrame:
    """Distinct text frames of ``feed_type`` routed to a usable normalized subscription."""
    return routed_frames(cap.frames, cap.subscriptions, cap.capabilities, "normalized", feed_type)


def all_text_frames(cap: Capture, feed_type: str) -> DataFrame:
    """Distinct text frames of ``feed_type`` from any subscription, or none."""
    return distinct_text_frames(cap.frames.where(F.col("feed_type") == feed_type))


def feed_select(spark: SparkSession, folder: str, channel: str = "book",
                symbols=("BTC/USD", "ETH/USD"), snapshot: bool = False) -> DataFrame:
    """Text frames of one channel for a list of symbols, snapshots dropped unless asked."""
    return _feed_select(Capture(spark, folder).frames, channel, list(symbols), snapshot)


def feed_router(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text frame with the mode of each usable subscription, or ``unrouted``."""
    cap = Capture(spark, folder)
    frames = cap.frames.select("provider", "symbol", "feed_type", "seq", "recv_ts", "frame_kind")
    return (subscription_route(frames, cap.subscriptions, cap.capabilities)
            .select("provider", "symbol", "feed_type", "seq", "recv_ts", "route"))


def ticker_normalized_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Typed L1 rows, one per ticker item of normalized ticker subscriptions."""
    rows, _ = decode.ticker_decode(normalized_frames(Capture(spark, folder), "ticks"))
    return rows


def book_normalized_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Typed L2 rows, one per price level and side of normalized book subscriptions."""
    rows, _ = decode.book_decode(normalized_frames(Capture(spark, folder), "book"))
    return rows


def orders_normalized_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Typed L3 rows, one per order entry and side of normalized order subscriptions."""
    rows, _ = decode.orders_decode(normalized_frames(Capture(spark, folder), "orders"))
    return rows


def trade_normalized_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trades with exact decimal price and quantity from normalized trade subscriptions."""
    rows, _ = decode.trade_normalize(normalized_frames(Capture(spark, folder), "trades"))
    return rows


def normalized_routes(cap: Capture) -> list[tuple[str, str]]:
    """``(provider, feed_type)`` pairs with a usable normalized subscription (a short config list)."""
    subs = usable_subscriptions(cap.subscriptions, cap.capabilities).where(F.col("mode") == "normalized")
    return sorted({(r.provider, r.feed_type) for r in subs.select("provider", "feed_type").distinct().collect()})


def frame_rejects(spark: SparkSession, folder: str, normalizers=None) -> DataFrame:
    """Every normalized-routed frame its feed's normalizer rejects, with one reason.

    ``normalizers`` maps ``(provider, feed_type)`` (or ``(None, feed_type)``)
    to a function ``frames -> (rows, rejects)`` that replaces the built-in rule.
    """
    cap = Capture(spark, folder)
    routes = normalized_routes(cap)
    frames = routed_frames(cap.frames, cap.subscriptions, cap.capabilities, "normalized")
    _, rejects = normalize_dispatch(frames, routes, normalizers)
    if rejects is None:
        return spark.createDataFrame([], "provider string, symbol string, feed_type string, seq bigint, "
                                         "recv_ts timestamp, frame_kind string, raw string, reason string")
    return rejects


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected frames per feed key and reason, with the first and last arrival."""
    return (frame_rejects(spark, folder).groupBy("provider", "symbol", "feed_type", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"), F.min("recv_ts").alias("first_recv_ts"), F.max("recv_ts").alias("last_recv_ts")))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field in the JSON payloads of each provider's feeds, with its types and dates, known to a decoder or not."""
    frames = Capture(spark, folder).frames.select("provider", "symbol", "feed_type", "seq", "recv_ts", "frame_kind", "raw")
    return schema_drift(distinct_text_frames(frames))


# Reference SQL (DuckDB, tables registered as views under their own names), used by the tests.

FEED_ROUTER_SQL = """
WITH usable AS (
  SELECT DISTINCT s.provider, s.symbol, s.feed_type, s.mode FROM subscriptions s JOIN capabilities c USING (provider)
  WHERE list_contains(c.feed_types, s.feed_type)),
text AS (SELECT DISTINCT provider, symbol, feed_type, seq, recv_ts FROM feed_frames WHERE frame_kind = 'text')
SELECT t.provider, t.symbol, t.feed_type, t.seq, t.recv_ts, coalesce(u.mode, 'unrouted') AS route
FROM text t LEFT JOIN usable u USING (provider, symbol, feed_type)
"""
