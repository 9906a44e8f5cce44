"""Feed-health jobs over collector logs, and their reconciliation with captured frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions.unicode import reason_key
from feedlake.operators import lifecycle as lc
from feedlake.operators.frames import distinct_text_ids
from feedlake.operators.intervals import nearest_mark
from feedlake.operators.metrics import buffer_swaps_total
from feedlake.operators.sequence import silence_gaps
from feedlake.operators.stalls import stall_causes as find_causes
from feedlake.plans.inputs import Capture
from feedlake.plans.metrics import FEED_SILENCE_GAPS_SQL
from feedlake.session import materialize

SPAN_END = "2025-04-07 00:00:00"


def events_of(cap: Capture) -> DataFrame:
    return lc.lifecycle_parse(cap.log_lines)[0]


def lifecycle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lifecycle events from collector log lines, both layouts."""
    return events_of(Capture(spark, folder))


def lifecycle_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that are not lifecycle events (the quarantine of :func:`lifecycle_ingest`)."""
    return lc.lifecycle_parse(Capture(spark, folder).log_lines)[1]


def lifecycle_format(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle events rendered back to log lines."""
    return lc.lifecycle_format(events_of(Capture(spark, folder)))


def reconnect_attempts_total(spark: SparkSession, folder: str) -> DataFrame:
    return lc.reconnect_attempts_total(events_of(Capture(spark, folder)))


def feed_up(spark: SparkSession, folder: str) -> DataFrame:
    return lc.feed_up(events_of(Capture(spark, folder)))


def feeds_running(spark: SparkSession, folder: str) -> DataFrame:
    return lc.feeds_running(lc.feed_up(events_of(Capture(spark, folder))))


def feed_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed key: message and swap counters, reconnect attempts, up state, last arrival."""
    cap = Capture(spark, folder)
    text = distinct_text_ids(cap.frames)
    counters = (buffer_swaps_total(text, 1000, 0.8)
                .join(text.groupBy(*schemas.FEED_KEY).agg(F.max("recv_ts").alias("last_recv_ts")),
                      schemas.FEED_KEY, "inner"))
    events = events_of(cap)
    logs = lc.reconnect_attempts_total(events).join(lc.feed_up(events), schemas.FEED_KEY, "left")
    return (counters.join(logs, schemas.FEED_KEY, "full")
            .select(*schemas.FEED_KEY,
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("swaps", F.lit(0)).cast("bigint").alias("swaps"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "up", "last_recv_ts"))


def uptime_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return lc.uptime_sessions(events_of(Capture(spark, folder)))


def uptime_ratio_daily(spark: SparkSession, folder: str, span_end: str = SPAN_END) -> DataFrame:
    events = events_of(Capture(spark, folder))
    return lc.uptime_ratio_daily(events, lc.uptime_sessions(events), span_end)


def reconnect_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return lc.reconnect_outcomes(events_of(Capture(spark, folder)))


def reconnects_hourly(spark: SparkSession, folder: str, storm_threshold: int = 3) -> DataFrame:
    return lc.reconnects_hourly(events_of(Capture(spark, folder)), storm_threshold)


def error_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors grouped by normalised reason text per provider and feed type.

    Errors are first reduced per exact reason and symbol, so the Python
    normaliser sees each distinct text once per group, not once per line.
    """
    errors = events_of(Capture(spark, folder)).where(F.col("event") == "error")
    per_text = (errors.groupBy("provider", "feed_type", "reason", "symbol")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    return (per_text.withColumn("reason_key", reason_key(F.col("reason")))
            .groupBy("provider", "feed_type", "reason_key")
            .agg(F.sum("_n").cast("bigint").alias("errors"), F.count_distinct("symbol").alias("keys"),
                 F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts")))


def frames_while_down(spark: SparkSession, folder: str) -> DataFrame:
    """Text frames per key, and those that arrived while the key's logs say it was down."""
    cap = Capture(spark, folder)
    sessions = materialize(lc.uptime_sessions(events_of(cap)), "sessions")
    downs = lc.down_intervals(sessions).select(*schemas.FEED_KEY, F.col("down_start").alias("recv_ts"), F.struct("down_end").alias("mark"))
    frames = nearest_mark(distinct_text_ids(cap.frames), downs, schemas.FEED_KEY, ["recv_ts"])
    down = F.expr("mark is not null and (mark.down_end is null or recv_ts < mark.down_end)")
    counts = frames.groupBy(*schemas.FEED_KEY).agg(F.count(F.lit(1)).alias("frames_total"), F.count_if(down).alias("frames_down"))
    return (sessions.select(*schemas.FEED_KEY).distinct().join(counts, schemas.FEED_KEY, "left")
            .select(*schemas.FEED_KEY, F.coalesce("frames_total", F.lit(0)).alias("frames_total"),
                    F.coalesce("frames_down", F.lit(0)).alias("frames_down")))


def stall_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each silence of a feed with the downtime, errors and reconnect attempts that its logs show for it."""
    cap = Capture(spark, folder)
    gaps = materialize(silence_gaps(distinct_text_ids(cap.frames)), "stalls")
    events = materialize(events_of(cap), "events")
    return find_causes(gaps, events, lc.down_intervals(lc.uptime_sessions(events)))


# Reference SQL (DuckDB, tables registered as views under their own names), used by the tests.

EVENTS_SQL = r"""
lines AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, regexp_replace(line, '\r$', '') AS line
  FROM collector_log_lines),
m AS (
  SELECT log_file, line_no,
         regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] \[(INFO|WARN|ERROR)\] (.*?) \| (.*?) \| (Trades|Book|Candles|Orders|Ticks) \| (?:(Normalized|Raw) \| )?(.*)$',
                        ['ts', 'level', 'provider', 'symbol', 'ft', 'mode', 'text']) AS g,
         regexp_full_match(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] \[(INFO|WARN|ERROR)\] (.*?) \| (.*?) \| (Trades|Book|Candles|Orders|Ticks) \| (?:(Normalized|Raw) \| )?(.*)$') AS ok
  FROM lines),
e AS (
  SELECT log_file, line_no, try_strptime(g.ts, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts, g.level AS level,
         g.provider AS provider, g.symbol AS symbol, lower(g.ft) AS feed_type,
         CASE WHEN g.mode <> '' THEN lower(g.mode) END AS mode,
         CASE WHEN g.level = 'ERROR' THEN 'error'
              WHEN g.level = 'INFO' AND g.text = 'started' THEN 'started'
              WHEN g.level = 'INFO' AND g.text = 'stopped' THEN 'stopped'
              WHEN g.level = 'WARN' AND regexp_full_match(g.text, 'reconnecting attempt [0-9]+/[0-9]+') THEN 'reconnecting'
              WHEN g.level = 'WARN' AND g.text = 'reconnected' THEN 'reconnected'
              WHEN g.level = 'WARN' AND g.text = 'reconnect failed' THEN 'reconnect_failed' END AS event,
         CASE WHEN g.level = 'ERROR' THEN g.text END AS reason,
         CASE WHEN g.level = 'WARN' AND regexp_full_match(g.text, 'reconnecting attempt [0-9]+/[0-9]+')
              THEN regexp_extract(g.text, '([0-9]+)/', 1)::BIGINT END AS attempt,
         CASE WHEN g.level = 'WARN' AND regexp_full_match(g.text, 'reconnecting attempt [0-9]+/[0-9]+')
              THEN regexp_extract(g.text, '/([0-9]+)$', 1)::BIGINT END AS max_attempts
  FROM m WHERE ok),
events AS (SELECT * FROM e WHERE event IS NOT NULL AND ts IS NOT NULL)
"""

LIFECYCLE_INGEST_SQL = "WITH" + EVENTS_SQL + "SELECT * FROM events"

LIFECYCLE_FORMAT_SQL = "WITH" + EVENTS_SQL + r""",
src AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, regexp_replace(line, '\r$', '') AS line
        FROM collector_log_lines)
SELECT log_file, line_no, line FROM src SEMI JOIN events USING (log_file, line_no)
"""

RECONNECT_ATTEMPTS_TOTAL_SQL = "WITH" + EVENTS_SQL + """
SELECT provider, symbol, feed_type, count(*) FILTER (WHERE event = 'reconnecting')::BIGINT AS attempts
FROM events GROUP BY ALL
"""

FEED_UP_SQL = "WITH" + EVENTS_SQL + """
SELECT provider, symbol, feed_type,
       arg_max(CASE WHEN event IN ('started', 'reconnected') THEN 1 ELSE 0 END, (ts, log_file, line_no))::INT AS up
FROM events WHERE event IN ('started', 'reconnected', 'stopped', 'reconnect_failed') GROUP BY ALL
"""

FEEDS_RUNNING_SQL = "WITH" + EVENTS_SQL + """,
up AS (
  SELECT provider, symbol, feed_type,
         arg_max(CASE WHEN event IN ('started', 'reconnected') THEN 1 ELSE 0 END, (ts, log_file, line_no)) AS up
  FROM events WHERE event IN ('started', 'reconnected', 'stopped', 'reconnect_failed') GROUP BY ALL)
SELECT coalesce(sum(up), 0)::BIGINT AS running, count(*)::BIGINT AS keys FROM up
"""

RECONNECTS_HOURLY_SQL = "WITH" + EVENTS_SQL + """
SELECT provider, symbol, feed_type, date_trunc('hour', ts) AS hour, count(*)::BIGINT AS attempts,
       count(*) >= 3 AS storm
FROM events WHERE event = 'reconnecting' GROUP BY ALL
"""

UPTIME_SESSIONS_SQL = "WITH" + EVENTS_SQL + """,
s AS (
  SELECT *, CASE WHEN event IN ('started', 'reconnected') THEN 1 ELSE 0 END AS up
  FROM events WHERE event IN ('started', 'reconnected', 'stopped', 'reconnect_failed')),
t AS (
  SELECT *, coalesce(lag(up) OVER (PARTITION BY provider, symbol, feed_type ORDER BY ts, log_file, line_no), 0) AS prev
  FROM s QUALIFY up <> prev),
p AS (
  SELECT provider, symbol, feed_type, up, ts AS session_start,
         lead(ts) OVER (PARTITION BY provider, symbol, feed_type ORDER BY ts, log_file, line_no) AS session_end,
         lead(event) OVER (PARTITION BY provider, symbol, feed_type ORDER BY ts, log_file, line_no) AS end_event
  FROM t)
SELECT provider, symbol, feed_type, session_start, session_end, end_event,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds
FROM p WHERE up = 1
"""

RECONNECT_OUTCOMES_SQL = "WITH" + EVENTS_SQL + """,
r AS (
  SELECT *, coalesce(sum(CASE WHEN event <> 'reconnecting' THEN 1 ELSE 0 END) OVER (
           PARTITION BY provider, symbol, feed_type ORDER BY ts, log_file, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ep
  FROM events WHERE event IN ('reconnecting', 'reconnected', 'reconnect_failed')),
g AS (
  SELECT provider, symbol, feed_type, ep,
         count(*) FILTER (WHERE event = 'reconnecting') AS attempts,
         min(ts) FILTER (WHERE event = 'reconnecting') AS first_attempt_ts,
         max(attempt) FILTER (WHERE event = 'reconnecting') AS max_attempt,
         max(ts) FILTER (WHERE event <> 'reconnecting') AS end_ts,
         max(event) FILTER (WHERE event <> 'reconnecting') AS end_event
  FROM r GROUP BY ALL)
SELECT provider, symbol, feed_type, first_attempt_ts, end_ts,
       CASE end_event WHEN 'reconnected' THEN 'reconnected' WHEN 'reconnect_failed' THEN 'failed' ELSE 'open' END AS outcome,
       attempts::BIGINT AS attempts, max_attempt::BIGINT AS max_attempt,
       (epoch_us(end_ts) - epoch_us(first_attempt_ts)) / 1e6 AS seconds
FROM g WHERE attempts > 0
"""

ERROR_REASON_COUNTS_SQL = "WITH" + EVENTS_SQL + r"""
SELECT provider, feed_type,
       lower(nfc_normalize(regexp_replace(reason, '^\s+|\s+$', '', 'g'))) AS reason_key,
       count(*)::BIGINT AS errors, count(DISTINCT symbol)::BIGINT AS keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM events WHERE event = 'error' GROUP BY ALL
"""

UPTIME_RATIO_DAILY_SQL = UPTIME_SESSIONS_SQL.replace(
    "SELECT provider, symbol, feed_type, session_start, session_end, end_event,\n"
    "       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds\nFROM p WHERE up = 1\n",
    """, sessions AS (SELECT provider, symbol, feed_type, session_start,
                    coalesce(session_end, TIMESTAMPTZ '2025-04-07 00:00:00+00') AS session_end FROM p WHERE up = 1),
firsts AS (SELECT provider, symbol, feed_type, min(ts)::DATE AS d0 FROM events GROUP BY ALL),
days AS (
  SELECT provider, symbol, feed_type, unnest(generate_series(d0, DATE '2025-04-06', INTERVAL 1 DAY))::DATE AS day
  FROM firsts),
o AS (
  SELECT d.provider, d.symbol, d.feed_type, d.day,
         sum(CASE WHEN s.provider IS NOT NULL THEN
                  greatest(0, epoch_us(least(s.session_end, (d.day + 1)::TIMESTAMPTZ)) -
                              epoch_us(greatest(s.session_start, d.day::TIMESTAMPTZ))) / 1e6 END) AS up_seconds
  FROM days d LEFT JOIN sessions s
    ON s.provider = d.provider AND s.symbol = d.symbol AND s.feed_type = d.feed_type
   AND s.session_start < (d.day + 1)::TIMESTAMPTZ AND s.session_end > d.day::TIMESTAMPTZ
  GROUP BY ALL)
SELECT provider, symbol, feed_type, day, coalesce(up_seconds, 0.0) AS up_seconds,
       coalesce(up_seconds, 0.0) / 86400 AS ratio FROM o
""")

DOWN_SQL = UPTIME_SESSIONS_SQL.replace(
    "SELECT provider, symbol, feed_type, session_start, session_end, end_event,\n"
    "       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds\nFROM p WHERE up = 1\n",
    """, sessions AS (SELECT * FROM p WHERE up = 1),
down AS (
  SELECT provider, symbol, feed_type, session_end AS a,
         lead(session_start) OVER (PARTITION BY provider, symbol, feed_type ORDER BY session_start) AS b,
         session_end IS NOT NULL AS closed
  FROM sessions)
""")

FRAMES_WHILE_DOWN_SQL = DOWN_SQL + """,
text AS (SELECT DISTINCT ON (provider, symbol, feed_type, seq) * FROM feed_frames WHERE frame_kind = 'text'),
keys AS (SELECT DISTINCT provider, symbol, feed_type FROM sessions)
SELECT k.provider, k.symbol, k.feed_type,
       (SELECT count(*) FROM text f WHERE f.provider = k.provider AND f.symbol = k.symbol AND f.feed_type = k.feed_type)::BIGINT AS frames_total,
       (SELECT count(*) FROM text f JOIN down d ON f.provider = d.provider AND f.symbol = d.symbol AND f.feed_type = d.feed_type
         AND d.closed AND f.recv_ts >= d.a AND (d.b IS NULL OR f.recv_ts < d.b)
        WHERE f.provider = k.provider AND f.symbol = k.symbol AND f.feed_type = k.feed_type)::BIGINT AS frames_down
FROM keys k
"""

STALL_CAUSES_SQL = DOWN_SQL + ", gaps AS (" + FEED_SILENCE_GAPS_SQL + """),
d AS (
  SELECT g.provider, g.symbol, g.feed_type, g.after_seq,
         sum(epoch_us(least(g.gap_end, coalesce(d.b, g.gap_end))) - epoch_us(greatest(g.gap_start, d.a))) / 1e6 AS seconds_down
  FROM gaps g JOIN down d ON d.provider = g.provider AND d.symbol = g.symbol AND d.feed_type = g.feed_type
   AND d.closed AND d.a < g.gap_end AND (d.b IS NULL OR d.b > g.gap_start)
  GROUP BY ALL),
l AS (
  SELECT g.provider, g.symbol, g.feed_type, g.after_seq, count(*) FILTER (WHERE event = 'error') AS errors,
         count(*) FILTER (WHERE event = 'reconnecting') AS reconnect_attempts,
         arg_min(reason, (ts, log_file, line_no)) FILTER (WHERE event = 'error') AS first_reason
  FROM gaps g JOIN events e ON e.provider = g.provider AND e.symbol = g.symbol AND e.feed_type = g.feed_type
   AND e.ts >= g.gap_start AND e.ts < g.gap_end
  GROUP BY ALL)
SELECT provider, symbol, feed_type, after_seq, gap_start, gap_end, coalesce(seconds_down, 0.0) AS seconds_down,
       coalesce(errors, 0)::BIGINT AS errors, coalesce(reconnect_attempts, 0)::BIGINT AS reconnect_attempts, first_reason
FROM gaps LEFT JOIN d USING (provider, symbol, feed_type, after_seq) LEFT JOIN l USING (provider, symbol, feed_type, after_seq)
"""

FEED_HEALTH_SNAPSHOT_SQL = "WITH" + EVENTS_SQL + """,
text AS (SELECT DISTINCT ON (provider, symbol, feed_type, seq) * FROM feed_frames WHERE frame_kind = 'text'),
c AS (SELECT provider, symbol, feed_type, count(*) AS messages, max(recv_ts) AS last_recv_ts FROM text GROUP BY ALL),
a AS (SELECT provider, symbol, feed_type, count(*) FILTER (WHERE event = 'reconnecting') AS attempts FROM events GROUP BY ALL),
u AS (SELECT provider, symbol, feed_type,
             arg_max(CASE WHEN event IN ('started', 'reconnected') THEN 1 ELSE 0 END, (ts, log_file, line_no))::INT AS up
      FROM events WHERE event IN ('started', 'reconnected', 'stopped', 'reconnect_failed') GROUP BY ALL),
k AS (SELECT provider, symbol, feed_type FROM c UNION SELECT provider, symbol, feed_type FROM a)
SELECT k.provider, k.symbol, k.feed_type, coalesce(c.messages, 0)::BIGINT AS messages,
       (coalesce(c.messages, 0) // 800)::BIGINT AS swaps, coalesce(a.attempts, 0)::BIGINT AS attempts,
       u.up, c.last_recv_ts
FROM k LEFT JOIN c USING (provider, symbol, feed_type) LEFT JOIN a USING (provider, symbol, feed_type)
LEFT JOIN u USING (provider, symbol, feed_type)
"""
