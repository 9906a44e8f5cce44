"""Counter, activity and substring-extraction jobs over captured frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import extract_price as _price, extract_quantity as _qty
from feedlake.operators import metrics as m
from feedlake.operators import sequence
from feedlake.operators.frames import distinct_frames, distinct_text_ids
from feedlake.plans.inputs import Capture


def _text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct text frames without their payload: all a counter needs."""
    return distinct_text_ids(Capture(spark, folder).frames)


def messages_total(spark: SparkSession, folder: str) -> DataFrame:
    return m.messages_total(_text(spark, folder))


def buffer_swaps_total(spark: SparkSession, folder: str, capacity: int = 1000, trigger: float = 0.8) -> DataFrame:
    return m.buffer_swaps_total(_text(spark, folder), capacity, trigger)


def count_batches(spark: SparkSession, folder: str, capacity: int = 100, trigger: float = 0.29) -> DataFrame:
    return sequence.count_batches(_text(spark, folder), capacity, trigger)


def frame_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frames per key and kind, with null and empty payload counts.

    Only whether a payload is null or empty matters, so it is replaced by a
    one-character stand-in before deduplication and never shuffled.
    """
    raw = F.col("raw")
    stand_in = F.when(raw.isNull(), F.lit(None)).when(raw == "", F.lit("")).otherwise(F.lit("x"))
    frames = Capture(spark, folder).frames.select("provider", "symbol", "feed_type", "seq", "frame_kind",
                                                  stand_in.alias("raw"))
    return m.frame_kind_counts(distinct_frames(frames))


def message_rate_minutely(spark: SparkSession, folder: str) -> DataFrame:
    return m.message_rate_minutely(_text(spark, folder))


def top_symbols_by_messages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return m.top_symbols_by_messages(_text(spark, folder), k)


def hourly_message_profile(spark: SparkSession, folder: str) -> DataFrame:
    return m.hourly_message_profile(_text(spark, folder))


def frames_by_feed_daily(spark: SparkSession, folder: str) -> DataFrame:
    return m.frames_by_feed_daily(_text(spark, folder))


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    return m.duplicate_frames(Capture(spark, folder).frames)


def feed_staleness(spark: SparkSession, folder: str, stale_seconds: float = 3600.0) -> DataFrame:
    return m.feed_staleness(Capture(spark, folder).frames, stale_seconds)


def feed_silence_gaps(spark: SparkSession, folder: str, min_seconds: float = 300.0) -> DataFrame:
    return sequence.silence_gaps(_text(spark, folder), min_seconds)


def subscription_coverage(spark: SparkSession, folder: str) -> DataFrame:
    cap = Capture(spark, folder)
    return m.subscription_coverage(distinct_text_ids(cap.frames), cap.subscriptions, cap.capabilities)


def unsupported_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    cap = Capture(spark, folder)
    return m.unsupported_subscriptions(cap.subscriptions, cap.capabilities)


def extract_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price text of every distinct text frame by the collector's substring rule."""
    frames = distinct_text_ids(Capture(spark, folder).frames, _price(F.col("raw")).alias("price_text"))
    return frames.select("provider", "symbol", "feed_type", "seq", "price_text")


def extract_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity text of every distinct text frame by the collector's substring rule."""
    frames = distinct_text_ids(Capture(spark, folder).frames, _qty(F.col("raw")).alias("qty_text"))
    return frames.select("provider", "symbol", "feed_type", "seq", "qty_text")


# Reference SQL (DuckDB, tables registered as views under their own names), used by the tests.

DISTINCT_TEXT_SQL = """
distinct_text AS (
  SELECT DISTINCT ON (provider, symbol, feed_type, seq) *
  FROM feed_frames WHERE frame_kind = 'text')
"""

MESSAGES_TOTAL_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT provider, symbol, feed_type, count(*)::BIGINT AS messages
FROM distinct_text GROUP BY ALL
"""

BUFFER_SWAPS_TOTAL_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT provider, symbol, feed_type, count(*)::BIGINT AS messages, (count(*) // 800)::BIGINT AS swaps
FROM distinct_text GROUP BY ALL
"""

COUNT_BATCHES_SQL = "WITH" + DISTINCT_TEXT_SQL + """,
ranked AS (
  SELECT provider, symbol, feed_type, seq,
         row_number() OVER (PARTITION BY provider, symbol, feed_type ORDER BY seq) - 1 AS r,
         count(*) OVER (PARTITION BY provider, symbol, feed_type) AS n
  FROM distinct_text)
SELECT provider, symbol, feed_type, seq, (r // 29)::BIGINT AS segment_id, (r % 29)::INT AS pos,
       ((r // 29) + 1) * 29 <= n AS complete
FROM ranked
"""

FRAME_KIND_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (provider, symbol, feed_type, seq) * FROM feed_frames)
SELECT provider, symbol, feed_type, frame_kind, count(*)::BIGINT AS frames,
       count(*) FILTER (WHERE raw IS NULL)::BIGINT AS null_raw,
       count(*) FILTER (WHERE raw = '')::BIGINT AS empty_raw
FROM d GROUP BY ALL
"""

MESSAGE_RATE_MINUTELY_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT provider, symbol, feed_type, date_trunc('minute', recv_ts) AS minute, count(*)::BIGINT AS messages
FROM distinct_text GROUP BY ALL
"""

TOP_SYMBOLS_BY_MESSAGES_SQL = "WITH" + DISTINCT_TEXT_SQL + """,
c AS (SELECT provider, symbol, count(*)::BIGINT AS messages FROM distinct_text GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY messages DESC, provider COLLATE "C", symbol COLLATE "C"))::INT AS rank,
       provider, symbol, messages
FROM c QUALIFY rank <= 10
"""

HOURLY_MESSAGE_PROFILE_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT feed_type, hour(recv_ts)::INT AS hour_of_day, count(*)::BIGINT AS messages,
       count(DISTINCT recv_ts::DATE)::BIGINT AS days,
       count(*) / count(DISTINCT recv_ts::DATE) AS avg_per_day
FROM distinct_text GROUP BY ALL
"""

FRAMES_BY_FEED_DAILY_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT provider, symbol, recv_ts::DATE AS day,
       count(*) FILTER (WHERE feed_type = 'trades')::BIGINT AS trades,
       count(*) FILTER (WHERE feed_type = 'book')::BIGINT AS book,
       count(*) FILTER (WHERE feed_type = 'orders')::BIGINT AS orders,
       count(*) FILTER (WHERE feed_type = 'ticks')::BIGINT AS ticks,
       count(*) FILTER (WHERE feed_type IN ('trades', 'book', 'orders', 'ticks'))::BIGINT AS total
FROM distinct_text GROUP BY ALL
"""

DUPLICATE_FRAMES_SQL = """
WITH s AS (SELECT provider, symbol, feed_type, seq, count(*) AS c FROM feed_frames GROUP BY ALL)
SELECT provider, symbol, feed_type, sum(c)::BIGINT AS rows, count(*)::BIGINT AS frames,
       (sum(c) - count(*))::BIGINT AS repeated, max(c)::BIGINT AS max_copies
FROM s GROUP BY ALL
"""

FEED_STALENESS_SQL = """
WITH now AS (SELECT max(recv_ts) AS now FROM feed_frames)
SELECT provider, symbol, feed_type, max(recv_ts) AS last_recv_ts,
       (epoch_us(any_value(now)) - epoch_us(max(recv_ts))) / 1e6 AS age_seconds,
       (epoch_us(any_value(now)) - epoch_us(max(recv_ts))) / 1e6 > 3600 AS stale
FROM feed_frames, now WHERE frame_kind = 'text' GROUP BY provider, symbol, feed_type
"""

FEED_SILENCE_GAPS_SQL = "WITH" + DISTINCT_TEXT_SQL + """,
p AS (
  SELECT provider, symbol, feed_type, seq AS after_seq, recv_ts AS gap_end,
         lag(recv_ts) OVER (PARTITION BY provider, symbol, feed_type ORDER BY seq) AS gap_start
  FROM distinct_text)
SELECT provider, symbol, feed_type, after_seq, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds
FROM p WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300
"""

SUBSCRIPTION_COVERAGE_SQL = "WITH" + DISTINCT_TEXT_SQL + """,
s AS (SELECT DISTINCT provider, symbol, feed_type, mode FROM subscriptions),
d AS (SELECT provider, symbol, feed_type, count(*) AS n, min(recv_ts) AS lo, max(recv_ts) AS hi
      FROM distinct_text GROUP BY ALL)
SELECT s.provider, s.symbol, s.feed_type, s.mode,
       coalesce(list_contains(c.feed_types, s.feed_type), false) AS supported,
       CASE WHEN coalesce(list_contains(c.feed_types, s.feed_type), false) THEN NULL
            WHEN c.provider IS NULL THEN 'no_provider' ELSE 'feed_not_offered' END AS reason,
       coalesce(d.n, 0)::BIGINT AS text_frames, d.lo AS first_recv_ts, d.hi AS last_recv_ts
FROM s LEFT JOIN capabilities c ON c.provider = s.provider
LEFT JOIN d ON d.provider = s.provider AND d.symbol = s.symbol AND d.feed_type = s.feed_type
"""

UNSUPPORTED_SUBSCRIPTIONS_SQL = """
WITH s AS (SELECT provider, symbol, feed_type, mode, count(*)::BIGINT AS copies FROM subscriptions GROUP BY ALL),
r AS (
  SELECT s.*, CASE WHEN s.provider NOT IN ('kraken', 'databento') THEN 'unknown_provider'
                   WHEN c.provider IS NULL THEN 'no_capability'
                   WHEN NOT list_contains(c.feed_types, s.feed_type) THEN 'feed_not_offered' END AS reason
  FROM s LEFT JOIN capabilities c ON c.provider = s.provider)
SELECT provider, symbol, feed_type, mode, reason, copies FROM r WHERE reason IS NOT NULL
"""

EXTRACT_PRICE_SQL = "WITH" + DISTINCT_TEXT_SQL + """
SELECT provider, symbol, feed_type, seq,
       CASE WHEN strpos(raw, '"p":"') > 0
             AND strpos(substr(raw, strpos(raw, '"p":"') + 5), '"') > 0
            THEN substr(raw, strpos(raw, '"p":"') + 5, strpos(substr(raw, strpos(raw, '"p":"') + 5), '"') - 1)
       END AS price_text
FROM distinct_text
"""

EXTRACT_QUANTITY_SQL = EXTRACT_PRICE_SQL.replace('"p":"', '"q":"').replace("price_text", "qty_text")
