"""Maintained order books (L2 price levels, L3 resting orders) rebuilt from decoded messages.

Replaying messages one by one would need each book in a single task.  The
end state has a declarative form instead: the last write to each price level
(or order id) wins, unless a snapshot has cleared the book since.  Snapshots
come as rows of their own among the levels, so one aggregate over one pass of
the messages finds both; it combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.intervals import nearest_mark
from feedlake.session import materialize

BOOK = ["provider", "symbol"]


def _last_writes(rows: DataFrame, place: list[str], values: list[str], order: F.Column) -> DataFrame:
    """The last write to each ``place`` of a book as ``_last``, without those that a later snapshot has cleared.

    ``rows`` hold a mark for each snapshot, whose ``place`` is null and which
    comes before the snapshot's own levels in ``order``.
    """
    last = materialize(rows.groupBy(*BOOK, *place).agg(F.max_by(F.struct(*values), order).alias("_last"), F.max(order).alias("_at")), "last_writes")
    cleared = last.where(F.col(place[0]).isNull()).select(*BOOK, F.col("_at").alias("_cleared"))
    return (last.where(F.col(place[0]).isNotNull()).join(cleared, BOOK, "left")
            .where(F.col("_cleared").isNull() | (F.col("_at") >= F.col("_cleared"))))


def book_state(levels: DataFrame) -> DataFrame:
    """Final L2 book per (provider, item symbol): one row per live (side, price) with qty > 0.

    ``levels`` are decoded book rows with snapshots and their marks.  Within
    one item, bids come before asks and levels follow their list position, so
    a later level at the same price overrides an earlier one.
    """
    order = F.struct("recv_ts", "feed_symbol", "seq", "item", "pos")
    last = _last_writes(levels, ["side", "price"], ["qty", "seq", "event_ts"], order)
    return (last.where(F.col("_last.qty") > 0)
            .select(*BOOK, "side", "price", F.col("_last.qty").alias("qty"),
                    F.col("_last.seq").alias("last_seq"), F.col("_last.event_ts").alias("last_event_ts")))


def _entry_order() -> F.Column:
    return F.struct("recv_ts", "feed_symbol", "seq", "item", "side", "pos")


def order_lifecycle(entries: DataFrame) -> DataFrame:
    """Per (provider, item symbol, order id): entry count, first and last arrival, last side, price, qty and event."""
    last = F.max_by(F.struct("side", "price", "qty", "event"), _entry_order())
    return (entries.groupBy(*BOOK, "order_id")
            .agg(F.count(F.lit(1)).alias("entries"), F.min("recv_ts").alias("first_recv_ts"),
                 F.max("recv_ts").alias("last_recv_ts"), last.alias("_last"))
            .select(*BOOK, "order_id", "entries", "first_recv_ts", "last_recv_ts",
                    F.col("_last.side").alias("side"), F.col("_last.price").alias("price"),
                    F.col("_last.qty").alias("qty"), F.col("_last.event").alias("event")))


def l3_book(entries: DataFrame) -> DataFrame:
    """Orders still resting at the end: the last entry of each id after the book's last snapshot,
    unless that entry deletes it (event ``delete`` or qty 0).  ``entries`` hold the marks of snapshots."""
    last = _last_writes(entries, ["order_id"], ["side", "price", "qty", "event", "seq"], _entry_order())
    removed = (F.coalesce(F.col("_last.event") == "delete", F.lit(False)) | (F.col("_last.qty") == 0))
    return (last.where(~removed)
            .select(*BOOK, "order_id", F.col("_last.side").alias("side"), F.col("_last.price").alias("price"),
                    F.col("_last.qty").alias("qty"), F.col("_last.seq").alias("last_seq")))


def distinct_orders_daily(entries: DataFrame) -> DataFrame:
    """Exact distinct order ids and entry count per (provider, item symbol, UTC day of arrival)."""
    return (entries.groupBy(*BOOK, F.to_date("recv_ts").alias("day"))
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("entries")))


def distinct_orders_sketch(entries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (provider, item symbol, day): an HLL sketch of the order ids and the exact entry count.

    Sketches are small and mergeable, so a dashboard over a long range
    unions stored daily sketches (``hll_union_agg``) instead of rescanning.
    """
    return (entries.groupBy(*BOOK, F.to_date("recv_ts").alias("day"))
            .agg(F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("entries")))


def distinct_orders_approx(entries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    return (distinct_orders_sketch(entries, lg_config_k)
            .select(*BOOK, "day", F.hll_sketch_estimate("sketch").alias("orders_est"), "entries"))


ITEM = ["recv_ts", "feed_symbol", "seq", "item"]

#: Blocks of up to 2**27 hours reach past the year 9999.
LARGEST_SCALE = 27


def _hour(ts: str) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def _block(hour: F.Column, scale: F.Column) -> F.Column:
    return F.call_function("shiftright", hour, scale)


def hour_blocks(start: F.Column, end: F.Column) -> F.Column:
    """The hours ``[start, end)`` as aligned blocks ``(scale, block)`` of ``2**scale`` hours, at most two a scale."""
    def at(scale):
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), scale)
        lo, hi = _block(start + size - 1, scale), _block(end, scale)
        odd = lo.bitwiseAND(1)
        left = F.when((lo < hi) & (odd == 1), lo)
        right = F.when((lo + odd < hi) & (hi.bitwiseAND(1) == 1), hi - 1)
        return F.transform(F.array_compact(F.array(left, right)),
                           lambda block: F.struct(scale.alias("scale"), block.alias("block")))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LARGEST_SCALE)), at))


def book_state_hourly(levels: DataFrame, items: DataFrame) -> DataFrame:
    """Top of each maintained L2 book at the end of every UTC hour in which the book received an item.

    Every write of a price level with qty > 0 is live from its item until
    the next write of the same (side, price) or the next snapshot, whichever
    comes first.  The hours whose end it sees are cut into aligned blocks,
    so a level that rests for months gives a few rows, not one an hour; an
    hour then combines the blocks that hold it.  ``items`` gives the active
    hours and the snapshots (items without levels count too).
    """
    snapshots = items.where("msg_type = 'snapshot'").select(*BOOK, *ITEM, F.struct(*ITEM).alias("mark"))
    writes = nearest_mark(levels.select(*BOOK, *ITEM, "side", "pos", "price", "qty"), snapshots, BOOK, ITEM, backward=True)
    same_price = Window.partitionBy(*BOOK, "side", "price").orderBy(*ITEM, "pos")
    spans = (writes.withColumn("stop", F.least("mark", F.lead(F.struct(*ITEM)).over(same_price)))
             .where("qty > 0")
             .select(*BOOK, "side", "price", _hour("recv_ts").alias("start"),
                     F.coalesce(_hour("stop.recv_ts"), F.lit(2 ** LARGEST_SCALE)).alias("end"))
             .where("start < end"))
    bid, ask = F.col("side") == "bid", F.col("side") == "ask"
    blocks = (spans.select(*BOOK, "side", "price", F.inline(hour_blocks(F.col("start"), F.col("end"))))
              .groupBy(*BOOK, "scale", "block")
              .agg(F.max(F.when(bid, F.col("price"))).alias("best_bid"), F.min(F.when(ask, F.col("price"))).alias("best_ask"),
                   F.count_if(bid).alias("bid_levels"), F.count_if(ask).alias("ask_levels")))
    active = (items.select(*BOOK, F.date_trunc("hour", "recv_ts").alias("hour")).distinct()
              .select("*", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(LARGEST_SCALE)), lambda scale: _block(_hour("hour"), scale))).alias("scale", "block")))
    return (active.join(blocks, [*BOOK, "scale", "block"], "left").groupBy(*BOOK, "hour")
            .agg(F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask"),
                 F.coalesce(F.sum("bid_levels"), F.lit(0)).alias("bid_levels"),
                 F.coalesce(F.sum("ask_levels"), F.lit(0)).alias("ask_levels")))
