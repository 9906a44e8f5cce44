"""Second chances for rejected frames, and candles that follow their trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import decode
from feedlake.operators.candles import candle_build
from feedlake.operators.requote import classify_requoted
from feedlake.plans.deliveries import Deliveries
from feedlake.plans.inputs import Capture
from feedlake.session import materialize, work_dir

RECOVERED = "provider string, symbol string, feed_type string, seq bigint, reason string, typed_rows bigint"


def _candles(loads: Deliveries, trades: DataFrame, days: list[str], interval: str) -> tuple[dict[str, dict], list[str]]:
    """New candle parts for ``days``, one each, from ``trades``, and the parts that they replace."""
    candles = candle_build(trades.where(F.col("day").isin(days)), interval).withColumn("day", F.to_date("start_ts"))
    written = loads.store.write(candles.hint("rebalance", "day"), f"{loads.dest}/candles", ["day"])
    parts = {part: {"table": "candles", "first_day": day, "last_day": day, "load": 0} for day, part in loads.store.partitions(written).items()}
    return parts, [part for part, facts in loads.store.parts().items() if facts["table"] == "candles" and facts["first_day"] in days]


def build_candles(loads: Deliveries, interval: str = "1 hour") -> None:
    """Build the ``candles`` of all loaded trades, in place of earlier ones.  ``interval`` divides a day."""
    trades = loads.table("trades")
    # One value per calendar day.
    days = [str(r.day) for r in trades.select("day").distinct().collect()]
    loads.store.commit(*_candles(loads, trades, days, interval))


def replay_quarantine(loads: Deliveries, interval: str = "1 hour") -> int:
    """Decode the rejected frames again, taking numbers with or without quotes; return how many now decode.

    Their rows join the typed tables, they leave ``rejects`` for
    ``recovered``, and the candles of the days of recovered trades are built
    anew, all in one step.  Rows that were there before don't change.
    Without a frame that decodes nothing is written.
    """
    store, held = loads.store, loads.store.parts()
    rejects = materialize(loads.table("rejects"), "rejects")
    id_, add, found = schemas.FRAME_ID, {}, []
    facts = {"load": max(facts["load"] for facts in held.values())}
    for feed_type, (table, rows) in decode.TYPED_ROWS.items():
        frames = rejects.where(F.col("feed_type") == feed_type)
        classified = materialize(classify_requoted(frames, feed_type), f"requoted_{feed_type}")
        good = classified.where(F.col("_status") == "ok")
        typed = materialize(rows(good).withColumn("day", F.to_date("recv_ts")), table)
        symbol = "symbol" if table == "trades" else "feed_symbol"
        counts = typed.groupBy("provider", F.col(symbol).alias("symbol"), "seq").agg(F.count(F.lit(1)).alias("n"))
        found.append(good.select(*id_, "reason").join(counts, ["provider", "symbol", "seq"], "left")
                     .select(*id_, "reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("typed_rows")))
        # One value per calendar day.
        days = sorted(str(r.day) for r in typed.select("day").distinct().collect())
        if days:
            add[store.write(typed, f"{loads.dest}/{table}")] = facts | {"table": table, "first_day": days[0], "last_day": days[-1]}
        if table == "trades" and days:
            new_candles, retired = _candles(loads, loads.table("trades").unionByName(typed), days, interval)
    recovered = materialize(found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]), "recovered")
    count = recovered.count()
    if count:
        whole = {"first_day": "0001-01-01", "last_day": "9999-12-31"}
        kept = rejects.join(recovered.select(*id_), id_, "left_anti").select(rejects.columns)
        add[store.write(kept, f"{loads.dest}/rejects")] = facts | whole | {"table": "rejects"}
        add[store.write(recovered, f"{loads.dest}/recovered")] = facts | whole | {"table": "recovered"}
        old = [part for part, facts in held.items() if facts["table"] == "rejects"]
        if any(facts["table"] == "trades" for facts in add.values()):
            add, old = add | new_candles, old + retired
        store.commit(add, old)
    return count


def quarantine_replay(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Load all frames, replay the rejected ones, and say of each whether it decodes now and how many typed rows it gave."""
    cap = Capture(spark, folder)
    loads = Deliveries(cap, run_dir or work_dir(spark, "quarantine_replay"))
    loads.load(cap.frames)
    build_candles(loads)
    replay_quarantine(loads)
    columns = [*schemas.FRAME_ID, "reason", "recovered", "typed_rows"]
    still = loads.table("rejects").withColumns({"recovered": F.lit(False), "typed_rows": F.lit(0).cast("bigint")}).select(columns)
    return still.unionByName(loads.table("recovered", RECOVERED).withColumn("recovered", F.lit(True)).select(columns))
