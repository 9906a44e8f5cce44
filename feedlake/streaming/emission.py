"""Tables that micro-batches change: latest values, and segments and candles that leave a stream once they are complete.

They keep what is still open in a table (:class:`~feedlake.sinks.ledger.Ledger`)
instead of operator state.  A micro-batch changes that table and the output
in one commit that carries its number, so a micro-batch that Spark repeats
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.candles import candle_fold, candle_parts
from feedlake.operators.frames import text_frames
from feedlake.operators.metrics import batch_threshold
from feedlake.operators.sequence import rank_by_seq
from feedlake.session import materialize
from feedlake.sinks.ledger import Ledger

KEY = schemas.FEED_KEY
#: Parts that are merged at once.
MERGE_EVERY = 10
_IDS = "provider string, symbol string, feed_type string, seq bigint"
WAITING = f"{_IDS}, day date"
SEGMENTS = f"{_IDS}, segment_id bigint, pos int, day date"
NEXT = "provider string, symbol string, feed_type string, next bigint"
TRADES = "provider string, symbol string, seq bigint, day date"
CANDLES = ("provider string, symbol string, start_ts timestamp, end_ts timestamp, open decimal(28,10), high decimal(28,10), low decimal(28,10), "
           "close decimal(28,10), volume decimal(38,10), n bigint, revision int")
WINDOWS = ("provider string, symbol string, start_ts timestamp, end_ts timestamp, open decimal(28,10), high decimal(28,10), low decimal(28,10), "
           "close decimal(28,10), volume decimal(38,10), n bigint, first_at struct<event_ts: timestamp, seq: bigint>, "
           "last_at struct<event_ts: timestamp, seq: bigint>, written int")


class _BatchTable:
    """Tables below ``dest`` that micro-batches change, each batch once."""

    def __init__(self, spark: SparkSession, dest: str):
        self.spark, self.dest, self.store = spark, dest, Ledger(spark, f"{dest}/table")

    def read(self, table: str, schema: str, wanted=lambda facts: True) -> DataFrame:
        return self.store.read(schema, lambda facts: facts["table"] == table and wanted(facts))

    def done(self, batch_id: int) -> bool:
        return any(facts["batch"] >= batch_id for facts in self.store.parts().values())

    def write(self, table: str, schema: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a part of ``table`` that :meth:`commit` is to add, and return it with its rows."""
        part = self.store.write(df, f"{self.dest}/{table}")
        return part, self.store.read_parts(schema, [part])

    def commit(self, batch_id: int, tables: dict[str, DataFrame | str], replaced: tuple[str, ...] = (), **facts) -> None:
        """Add rows, or parts that are written already, to ``tables``."""
        old = [part for part, held in self.store.parts().items() if held["table"] in replaced]
        parts = {name: rows if isinstance(rows, str) else self.store.write(rows, f"{self.dest}/{name}") for name, rows in tables.items()}
        self.store.commit({part: facts | {"table": name, "batch": batch_id} for name, part in parts.items()}, old)

    def merge(self, table: str, schema: str, fold=lambda rows: rows) -> None:
        """Merge parts of ``table`` that have been merged equally often, once there are ``MERGE_EVERY`` of them.

        A row is thus written again only each time the table has grown
        tenfold, and parts hold neighbouring days.  ``fold`` may put rows
        together that readers would.  A merge changes nothing else, so it may
        be broken off or left out at any time.
        """
        by_merges: dict[int, dict[str, dict]] = {}
        for part, facts in self.store.parts().items():
            if facts["table"] == table:
                by_merges.setdefault(facts.get("merges", 0), {})[part] = facts
        for merges, parts in by_merges.items():
            if len(parts) >= MERGE_EVERY:
                held = list(parts.values())
                facts = {name: (min if name == "first_day" else max)(f[name] for f in held) for name in held[0] if name != "table"}
                merged = self.store.write(fold(self.store.read_parts(schema, list(parts))).hint("rebalance"), f"{self.dest}/{table}")
                self.store.commit({merged: facts | {"table": table, "merges": merges + 1}}, parts)


def _range(first, last) -> dict[str, str]:
    """Facts of a part with these first and last days, or an empty range."""
    return {"first_day": str(first or "9999-12-31"), "last_day": str(last or "0001-01-01")}


def _days(df: DataFrame, day="day") -> dict[str, str]:
    return _range(*df.agg(F.min(day), F.max(day)).first())


def _meets(days: dict[str, str]):
    return lambda facts: facts["first_day"] <= days["last_day"] and facts["last_day"] >= days["first_day"]


class LatestTable(_BatchTable):
    """The latest row of each key, from a stream that sends changed rows.

    Each micro-batch adds its rows.  After every ``MERGE_EVERY`` of them
    the latest rows take the place of all others, so reading costs the same
    after ten micro-batches and after ten thousand.
    """

    def __init__(self, spark: SparkSession, dest: str, key: list[str]):
        super().__init__(spark, dest)
        self.key = key

    def current(self) -> DataFrame:
        return self._latest(self.store.read(None)).drop("batch_id")

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in rows.columns if name not in self.key])
        return rows.groupBy(*self.key).agg(F.max_by(values, "batch_id").alias("v")).select(*self.key, "v.*")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        # Written first as the stream's tasks make them: putting these together here would run all of the stream's state in few tasks.
        rows = materialize(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "updates")
        if len(self.store.parts()) < MERGE_EVERY:
            self.commit(batch_id, {"latest": rows.hint("rebalance")})
        else:
            self.commit(batch_id, {"latest": self._latest(self.store.read(None).unionByName(rows))}, ("latest",))


class SegmentTable(_BatchTable):
    """Segments of ``T`` frames of a feed key, written when the key has gathered ``T``.

    Frames are ranked in seq-range buckets, so a dominant key spreads over
    tasks.  Fewer than ``T`` frames of a key wait for the next micro-batch.
    """

    def __init__(self, spark: SparkSession, dest: str, capacity: int = 100, trigger: float = 0.29, target_rows: int = 1_000_000):
        super().__init__(spark, dest)
        self.size, self.target_rows = batch_threshold(capacity, trigger), target_rows

    def segments(self) -> DataFrame:
        return self.read("segments", SEGMENTS).drop("day")

    def add(self, frames: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of frames.  Copies of a frame share its day, so only segments of days in it are searched for them."""
        if self.done(batch_id):
            return
        new = text_frames(frames).select(*schemas.FRAME_ID, F.to_date("recv_ts").alias("day")).distinct()
        known = self.read("segments", SEGMENTS, _meets(_days(new))).select(*schemas.FRAME_ID)
        waiting = self.read("waiting", WAITING).select(*schemas.FRAME_ID)
        self.add_new(new.join(known.unionByName(waiting), schemas.FRAME_ID, "left_anti"), batch_id)

    def add_new(self, ids: DataFrame, batch_id: int) -> None:
        """Add the id and day of frames that never came before.  What this costs doesn't depend on the segments that are there."""
        if self.done(batch_id):
            return
        pool = materialize(ids.unionByName(self.read("waiting", WAITING)), "pool")
        ranked = materialize(rank_by_seq(pool, self.target_rows), "ranked")
        following = self.read("next", NEXT)
        whole = F.col("_n") - F.pmod("_n", F.lit(self.size))
        full = (ranked.where(F.col("rank") < whole).join(following, KEY, "left")
                .select(*schemas.FRAME_ID, (F.coalesce("next", F.lit(0)) + F.floor(F.col("rank") / self.size)).cast("bigint").alias("segment_id"),
                        F.pmod("rank", F.lit(self.size)).cast("int").alias("pos"), "day"))
        part, full = self.write("segments", SEGMENTS, full)
        reached = following.unionByName(full.groupBy(*KEY).agg((F.max("segment_id") + 1).alias("next"))).groupBy(*KEY).agg(F.max("next").alias("next"))
        self.commit(batch_id, {"segments": part, "waiting": ranked.where(F.col("rank") >= whole).select(*schemas.FRAME_ID, "day"), "next": reached},
                    ("waiting", "next"), **_days(full))
        self.merge("segments", SEGMENTS)


class CandleTable(_BatchTable):
    """Candles, each written once its window has closed, and again with the next ``revision`` if trades come later.

    A window closes when the newest trade is ``watermark`` past its end.
    Each micro-batch leaves one row per window that it touched, so a late
    trade corrects a candle without the trades before it.
    """

    def __init__(self, spark: SparkSession, dest: str, interval: str = "1 hour", watermark: str = "10 minutes"):
        super().__init__(spark, dest)
        self.interval = interval
        self.delay = spark.range(1).select((F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {watermark}")))).first()[0]

    def emitted(self) -> DataFrame:
        """Everything that was written: closed windows with revision 0, and corrections."""
        return self.read("candles", CANDLES)

    def current(self) -> DataFrame:
        """The latest revision of each closed window."""
        values = [name for name in self.emitted().columns if name not in ("provider", "symbol", "start_ts", "revision")]
        latest = self.emitted().groupBy("provider", "symbol", "start_ts").agg(F.max_by(F.struct(*values), "revision").alias("v"))
        return latest.select("provider", "symbol", "start_ts", "v.*")

    def add(self, trades: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of trades (``provider, symbol, seq, event_ts, price, qty``); those that are there already don't count."""
        if self.done(batch_id):
            return
        placed = materialize(trades.withColumn("day", F.to_date(F.window("event_ts", self.interval)["start"])), "trades")
        id_ = ["provider", "symbol", "seq"]
        stored = self.read("trades", TRADES, _meets(_days(placed)))
        new = materialize(placed.join(stored, id_, "left_anti"), "new_trades")
        self.add_new(new, batch_id, {"trades": new.select(*id_, "day")})
        self.merge("trades", TRADES)

    def add_new(self, trades: DataFrame, batch_id: int, more: dict[str, DataFrame] | None = None) -> None:
        """Add trades that never came before, and ``more`` tables in the same commit.  No earlier trade is read."""
        if self.done(batch_id):
            return
        part = materialize(candle_parts(trades, self.interval).withColumn("written", F.lit(0)), "windows")
        day = F.to_date("start_ts")
        first, last, newest, last_end = part.agg(F.min(day), F.max(day), F.unix_micros(F.max("last_at.event_ts")), F.unix_micros(F.max("end_ts"))).first()
        days = _range(first, last)
        before = max((facts["newest"] for facts in self.store.parts().values()), default=-2 ** 62)
        reached = max(before, newest if newest is not None else before)
        closed, was_closed = F.unix_micros("end_ts") <= reached - self.delay, F.unix_micros("end_ts") <= before - self.delay
        # Windows that this micro-batch touches, and those that were still open.
        held = self.read("windows", WINDOWS, lambda facts: _meets(days)(facts) or facts["last_end"] > before - self.delay)
        rows = held.withColumn("new", F.lit(False)).unionByName(part.withColumn("new", F.lit(True)))
        windows = candle_fold(rows, F.sum("written").cast("int").alias("revision"), F.max("new").alias("new"))
        candles = windows.where(closed & (~was_closed | F.col("new"))).drop("first_at", "last_at", "new")
        written, candles = self.write("candles", CANDLES, candles)
        marks = candles.select("provider", "symbol", "start_ts", "end_ts", F.lit(1).alias("written"))
        corrected = _days(candles, day)
        # All tables are found by one range of days.
        span = {"first_day": min(days["first_day"], corrected["first_day"]), "last_day": max(days["last_day"], corrected["last_day"])}
        self.commit(batch_id, (more or {}) | {"windows": part.unionByName(marks, allowMissingColumns=True), "candles": written},
                    newest=reached, last_end=last_end or -2 ** 62, **span)
        self.merge("windows", WINDOWS, lambda rows: candle_fold(rows, F.sum("written").cast("int").alias("written")))
        self.merge("candles", CANDLES)
