"""Collector log lines <-> typed lifecycle events, and the feed-state views built on them.

Log layout::

    [YYYY-MM-DD HH:MM:SS] [LEVEL] provider | symbol | FeedType | Mode | text

Older lines lack the ``Mode |`` part.  The level decides the event first,
so an ERROR whose reason reads ``stopped`` stays an error.

Event kinds and their effect on the up state of a feed key:

    started (INFO)              -> up
    stopped (INFO)              -> down
    error (ERROR, free reason)  -> no change
    reconnecting attempt n/m    -> no change
    reconnected (WARN)          -> up
    reconnect failed (WARN)     -> down
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas

# Java pattern flags: (?d) makes only \n a line terminator, as in the log writer.  The look-ahead reads
# the numbers of a reconnect attempt; one carriage return may end the line.
LINE_PATTERN = (r"(?d)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] \[(INFO|WARN|ERROR)\] "
                r"(.*?) \| (.*?) \| (Trades|Book|Candles|Orders|Ticks) \| (?:(Normalized|Raw) \| )?"
                r"(?=(?:reconnecting attempt (0|[1-9][0-9]*)/(0|[1-9][0-9]*)\r?\z)?)(.*?)\r?\z")
LINE_FIELDS = ["time", "level", "provider", "symbol", "feed", "mode", "attempt", "max_attempts", "text"]
LOG_TIME = "yyyy-MM-dd HH:mm:ss"

LINE_COLUMNS = ["log_file", "line_no", "line"]
LIFECYCLE_COLUMNS = ["log_file", "line_no", "ts", "level", "provider", "symbol", "feed_type",
                     "mode", "event", "reason", "attempt", "max_attempts"]

UP_EVENTS = ("started", "reconnected")
DOWN_EVENTS = ("stopped", "reconnect_failed")
ORDER = ["ts", "log_file", "line_no"]


def _parse(lines: DataFrame) -> DataFrame:
    # One match per line writes the groups a line feed apart, which no group can hold.
    groups = "\n".join(f"${i + 1}" for i in range(len(LINE_FIELDS)))
    matched = F.split(F.regexp_replace("line", LINE_PATTERN, groups), "\n")
    # A generator keeps the optimizer from copying the match into every expression that reads a field.
    df = lines.select("log_file", "line_no", "line",
                      F.explode(F.array(F.when(~F.contains("line", F.lit("\n")), matched))).alias("_fields"))
    ok = F.size("_fields") == len(LINE_FIELDS)
    time, level, provider, symbol, feed, mode, attempt, max_attempts, text = (
        F.get("_fields", F.lit(i)) for i in range(len(LINE_FIELDS)))
    is_reconnecting = (level == "WARN") & (attempt != "")
    event = (F.when(level == "ERROR", "error")
             .when((level == "INFO") & (text == "started"), "started")
             .when((level == "INFO") & (text == "stopped"), "stopped")
             .when(is_reconnecting, "reconnecting")
             .when((level == "WARN") & (text == "reconnected"), "reconnected")
             .when((level == "WARN") & (text == "reconnect failed"), "reconnect_failed"))
    parsed = df.select(
        "log_file", "line_no", "line", ok.alias("_ok"),
        F.try_to_timestamp(time, F.lit(LOG_TIME)).alias("ts"),
        level.alias("level"), provider.alias("provider"), symbol.alias("symbol"), F.lower(feed).alias("feed_type"),
        F.when(mode != "", F.lower(mode)).alias("mode"),
        event.alias("event"),
        F.when(level == "ERROR", text).alias("reason"),
        F.when(is_reconnecting, attempt.try_cast("bigint")).alias("attempt"),
        F.when(is_reconnecting, max_attempts.try_cast("bigint")).alias("max_attempts"),
    )
    good = (F.col("_ok") & F.col("event").isNotNull() & F.col("ts").isNotNull()
            & (~(F.col("event") == "reconnecting") | (F.col("attempt").isNotNull() & F.col("max_attempts").isNotNull())))
    return parsed.withColumn("_good", F.coalesce(good, F.lit(False)))


def lifecycle_events(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Parsed lifecycle events only; ``distinct=False`` skips the deduplication (for order-free aggregates)."""
    parsed = _parse(lines.select(*LINE_COLUMNS).distinct() if distinct else lines)
    return parsed.where(F.col("_good")).select(*LIFECYCLE_COLUMNS)


def lifecycle_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log lines ``(log_file, line_no, line)`` to ``(lifecycle, unparsed)``.

    Repeated rows count once; one trailing carriage return is dropped; the
    log time is read as UTC.
    """
    parsed = _parse(lines.select(*LINE_COLUMNS).distinct())
    events = parsed.where(F.col("_good")).select(*LIFECYCLE_COLUMNS)
    unparsed = parsed.where(~F.col("_good")).select("log_file", "line_no", "line")
    return events, unparsed


def lifecycle_format(events: DataFrame) -> DataFrame:
    """Typed events back to log lines ``(log_file, line_no, line)``, the inverse of :func:`lifecycle_parse`."""
    text = (F.when(F.col("event") == "started", F.lit("started"))
            .when(F.col("event") == "stopped", F.lit("stopped"))
            .when(F.col("event") == "error", F.col("reason"))
            .when(F.col("event") == "reconnecting",
                  F.format_string("reconnecting attempt %d/%d", F.col("attempt"), F.col("max_attempts")))
            .when(F.col("event") == "reconnected", F.lit("reconnected"))
            .when(F.col("event") == "reconnect_failed", F.lit("reconnect failed")))
    mode_part = F.when(F.col("mode").isNotNull(), F.concat(F.initcap("mode"), F.lit(" | "))).otherwise(F.lit(""))
    line = F.concat(F.lit("["), F.date_format("ts", LOG_TIME), F.lit("] ["), F.col("level"), F.lit("] "),
                    F.col("provider"), F.lit(" | "), F.col("symbol"), F.lit(" | "),
                    F.initcap("feed_type"), F.lit(" | "), mode_part, text)
    return events.select("log_file", "line_no", line.alias("line"))


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write lines as text to a new folder, one file per ``log_file`` folder, in ``line_no`` order."""
    (lines.repartition("log_file").sortWithinPartitions("log_file", "line_no")
     .select("log_file", "line").write.partitionBy("log_file").text(path))


# ---------------------------------------------------------------- gauges and counters

def up_value() -> Column:
    return (F.when(F.col("event").isin(*UP_EVENTS), F.lit(1))
            .when(F.col("event").isin(*DOWN_EVENTS), F.lit(0)))


def reconnect_attempts_total(events: DataFrame) -> DataFrame:
    """``reconnecting`` events per feed key; every key with an event appears, 0 if none."""
    return (events.groupBy(*schemas.FEED_KEY)
            .agg(F.count_if(F.col("event") == "reconnecting").alias("attempts")))


def feed_up(events: DataFrame) -> DataFrame:
    """1 if the key's last state-changing event (by ts, log_file, line_no) says it runs, else 0.

    ``max_by`` keeps one running candidate per group and partition, so the
    aggregate is partial before the shuffle and no group is gathered whole.
    """
    state = events.withColumn("_up", up_value()).where(F.col("_up").isNotNull())
    return (state.groupBy(*schemas.FEED_KEY)
            .agg(F.max_by("_up", F.struct(*ORDER)).cast("int").alias("up")))


def feeds_running(up: DataFrame) -> DataFrame:
    """One row: feed keys that are up, and feed keys with a known state."""
    return up.agg(F.coalesce(F.sum("up"), F.lit(0)).cast("bigint").alias("running"),
                  F.count(F.lit(1)).alias("keys"))


# ---------------------------------------------------------------- sessions and episodes

def _by_key() -> Window:
    return Window.partitionBy(*schemas.FEED_KEY).orderBy(*ORDER)


def _carry_in(per_day: DataFrame, value: str) -> DataFrame:
    """Per (key, day): ``value`` of the key's previous day that has one (a window over a small table)."""
    w = Window.partitionBy(*schemas.FEED_KEY).orderBy("_day")
    return per_day.withColumn("_carry", F.lag(value).over(w)).drop(value)


def uptime_sessions(events: DataFrame) -> DataFrame:
    """Up intervals per key: from an up event while down to the next down event.

    Only state changes matter, so the events are reduced to transitions,
    which alternate open, close, open, ...; each open pairs with the next row.
    Finding transitions needs each event's previous state: it is taken
    within (key, day) by a window, and for a day's first event from the
    last state of the key's previous active day (a small per-day table), so
    no task sees all of a key's events.  Only the transitions, few per key,
    are paired by a per-key window.
    """
    state = (events.withColumn("_up", up_value()).where(F.col("_up").isNotNull())
             .withColumn("_day", F.to_date("ts")))
    last_of_day = (state.groupBy(*schemas.FEED_KEY, "_day")
                   .agg(F.max_by("_up", F.struct(*ORDER)).alias("_last")))
    carry = _carry_in(last_of_day, "_last")
    within = Window.partitionBy(*schemas.FEED_KEY, "_day").orderBy(*ORDER)
    prev = F.coalesce(F.lag("_up").over(within), F.col("_carry"), F.lit(0))
    transitions = (state.join(carry, schemas.FEED_KEY + ["_day"], "inner")
                   .withColumn("_prev", prev).where(F.col("_up") != F.col("_prev")))
    w = _by_key()
    nxt = transitions.select(*schemas.FEED_KEY, "ts", "_up",
                             F.lead("ts").over(w).alias("_end"),
                             F.lead("event").over(w).alias("_end_event"))
    return (nxt.where(F.col("_up") == 1)
            .select(*schemas.FEED_KEY, F.col("ts").alias("session_start"),
                    F.col("_end").alias("session_end"), F.col("_end_event").alias("end_event"),
                    ((F.unix_micros("_end") - F.unix_micros("ts")) / 1e6).alias("seconds")))


def uptime_ratio_daily(events: DataFrame, sessions: DataFrame, span_end: str = "2025-04-07 00:00:00") -> DataFrame:
    """Fraction of each UTC day a key was up, from the day of its first event to the end of the span.

    Each session is cut into the days it overlaps; missing days get 0.
    """
    end = F.to_timestamp(F.lit(span_end))
    last_day = F.date_sub(F.to_date(end), 1)
    s = sessions.withColumn("_end", F.coalesce("session_end", end))
    pieces = (s.withColumn("day", F.explode(F.sequence(F.to_date("session_start"),
                                                         F.to_date(F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")))))
              .withColumn("_d0", F.to_timestamp(F.col("day")))
              .withColumn("_d1", F.to_timestamp(F.date_add("day", 1)))
              .withColumn("_a", F.greatest("session_start", "_d0"))
              .withColumn("_b", F.least("_end", "_d1"))
              .where(F.col("_b") > F.col("_a"))
              .groupBy(*schemas.FEED_KEY, "day")
              .agg(F.sum((F.unix_micros("_b") - F.unix_micros("_a")) / 1e6).alias("up_seconds")))
    days = (events.groupBy(*schemas.FEED_KEY).agg(F.to_date(F.min("ts")).alias("_first"))
            .where(F.col("_first") <= last_day)
            .select(*schemas.FEED_KEY, F.explode(F.sequence("_first", last_day)).alias("day")))
    return (days.join(pieces, schemas.FEED_KEY + ["day"], "left")
            .select(*schemas.FEED_KEY, "day",
                    F.coalesce("up_seconds", F.lit(0.0)).alias("up_seconds"))
            .withColumn("ratio", F.col("up_seconds") / 86400.0))


def reconnect_outcomes(events: DataFrame) -> DataFrame:
    """One row per reconnect episode: attempts, how it ended, and how long it took.

    An episode is a run of ``reconnecting`` events closed by the next
    ``reconnected`` or ``reconnect_failed``; the episode number of a row is
    the count of closing events before it.  That running count is a
    per-(key, day) window plus the key's closing events on earlier days,
    taken from a small per-day table, so no task sees all of a key's events.
    """
    rel = (events.where(F.col("event").isin("reconnecting", "reconnected", "reconnect_failed"))
           .withColumn("_day", F.to_date("ts")))
    terminal = (F.col("event") != "reconnecting").cast("int")
    per_day = rel.groupBy(*schemas.FEED_KEY, "_day").agg(F.sum(terminal).alias("_closed"))
    earlier = Window.partitionBy(*schemas.FEED_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_before", F.coalesce(F.sum("_closed").over(earlier), F.lit(0))).drop("_closed")
    within = Window.partitionBy(*schemas.FEED_KEY, "_day").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    tagged = (rel.join(offsets, schemas.FEED_KEY + ["_day"], "inner")
              .withColumn("_episode", F.col("_before") + F.coalesce(F.sum(terminal).over(within), F.lit(0))))
    attempt_row = F.col("event") == "reconnecting"
    agg = (tagged.groupBy(*schemas.FEED_KEY, "_episode")
           .agg(F.count_if(attempt_row).alias("attempts"),
                F.min(F.when(attempt_row, F.col("ts"))).alias("first_attempt_ts"),
                F.max(F.when(attempt_row, F.col("attempt"))).alias("max_attempt"),
                F.max(F.when(~attempt_row, F.col("ts"))).alias("end_ts"),
                F.max(F.when(~attempt_row, F.col("event"))).alias("_end_event"))
           .where(F.col("attempts") > 0))
    outcome = (F.when(F.col("_end_event") == "reconnected", "reconnected")
               .when(F.col("_end_event") == "reconnect_failed", "failed").otherwise("open"))
    return agg.select(*schemas.FEED_KEY, "first_attempt_ts", "end_ts", outcome.alias("outcome"),
                      "attempts", "max_attempt",
                      ((F.unix_micros("end_ts") - F.unix_micros("first_attempt_ts")) / 1e6).alias("seconds"))


def reconnects_hourly(events: DataFrame, storm_threshold: int = 3) -> DataFrame:
    return (events.where(F.col("event") == "reconnecting")
            .groupBy(*schemas.FEED_KEY, F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"))
            .withColumn("storm", F.col("attempts") >= storm_threshold))


def down_intervals(sessions: DataFrame) -> DataFrame:
    """``[end, next start)`` after each closed session, empty ones left out; open-ended when no session follows."""
    w = Window.partitionBy(*schemas.FEED_KEY).orderBy("session_start", F.asc_nulls_last("session_end"))
    return (sessions.withColumn("down_end", F.lead("session_start").over(w))
            .where("session_end is not null and (down_end is null or down_end > session_end)")
            .select(*schemas.FEED_KEY, F.col("session_end").alias("down_start"), "down_end"))
