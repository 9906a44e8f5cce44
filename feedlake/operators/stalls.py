"""Explaining feed stalls by what the collector logged during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.intervals import nearest_mark
from feedlake.operators.lifecycle import ORDER
from feedlake.schemas import FEED_KEY


def _down_seconds(stalls: DataFrame, downs: DataFrame) -> DataFrame:
    """Time of each stall inside down intervals: the key's total down time at its end less that at its start."""
    before = Window.partitionBy(*FEED_KEY).orderBy("down_start").rowsBetween(Window.unboundedPreceding, -1)
    micros = F.unix_micros("down_end") - F.unix_micros("down_start")
    marks = downs.select(*FEED_KEY, F.col("down_start").alias("ts"),
                         F.struct("down_start", "down_end", F.coalesce(F.sum(micros).over(before), F.lit(0)).alias("before")).alias("mark"))
    edges = stalls.select(*FEED_KEY, "after_seq", F.explode(F.map_from_arrays(
        F.array(F.lit(-1), F.lit(1)), F.array("gap_start", "gap_end"))).alias("sign", "ts"))
    down_until = F.col("mark.before") + F.unix_micros(F.least("ts", "mark.down_end")) - F.unix_micros("mark.down_start")
    return (nearest_mark(edges, marks, FEED_KEY, ["ts"]).groupBy(*FEED_KEY, "after_seq")
            .agg((F.sum(F.col("sign") * F.coalesce(down_until, F.lit(0))) / 1e6).alias("seconds_down")))


def stall_causes(stalls: DataFrame, events: DataFrame, downs: DataFrame) -> DataFrame:
    """Each stall with its seconds of known downtime, its errors and reconnect attempts, and the first error's reason.

    An event belongs to the stall that spans its time.  ``stalls`` is read
    several times, so pass a stored table.
    """
    spans = stalls.select(*FEED_KEY, F.col("gap_start").alias("ts"), F.struct("after_seq", "gap_end").alias("mark"))
    error = F.col("event") == "error"
    logged = (nearest_mark(events.where("event in ('error', 'reconnecting')").select(*FEED_KEY, *ORDER, "event", "reason"),
                           spans, FEED_KEY, ["ts"])
              .where("ts < mark.gap_end").groupBy(*FEED_KEY, "mark.after_seq")
              .agg(F.count_if(error).alias("errors"), F.count_if(~error).alias("reconnect_attempts"),
                   F.min_by("reason", F.when(error, F.struct(*ORDER))).alias("first_reason")))
    return (stalls.join(_down_seconds(stalls, downs), [*FEED_KEY, "after_seq"], "left")
            .join(logged, [*FEED_KEY, "after_seq"], "left")
            .select(*FEED_KEY, "after_seq", "gap_start", "gap_end", "seconds_down",
                    F.coalesce("errors", F.lit(0)).alias("errors"),
                    F.coalesce("reconnect_attempts", F.lit(0)).alias("reconnect_attempts"), "first_reason"))
