"""The best levels of maintained books, second by second."""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_left
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators import decode
from feedlake.operators.routing import maybe_broadcast

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = 10
BOOK = ["conn_id", "symbol"]
SHOWN = ("conn_id bigint, symbol string, first_second bigint, last_second bigint, side string, level int, "
         "price double, qty double, verified boolean")


class BookSide:
    """Prices of one side, best first, with their quantities."""

    def __init__(self, sign: int):
        self.sign, self.ranks, self.quantity = sign, [], {}

    def apply(self, prices, quantities, depth: int) -> None:
        for price, qty in zip(prices, quantities):
            rank = self.sign * price
            at = bisect_left(self.ranks, rank)
            if qty and price not in self.quantity:
                self.ranks.insert(at, rank)
            elif not qty and price in self.quantity:
                del self.ranks[at], self.quantity[price]
            if qty:
                self.quantity[price] = qty
        for rank in self.ranks[depth:]:
            del self.quantity[self.sign * rank]
        del self.ranks[depth:]

    def best(self) -> list[tuple[float, float]]:
        return [(self.sign * rank, self.quantity[self.sign * rank]) for rank in self.ranks[:BEST]]


def _digits(value: float, decimals: int) -> str:
    return str(int(Decimal(repr(float(value))).scaleb(decimals)))


def _replay(items: pd.DataFrame) -> pd.DataFrame:
    asks, bids, out = BookSide(1), BookSide(-1), []
    for it in items.sort_values(["recv_ts", "seq", "item"]).itertuples():
        bids.apply(it.bid_prices, it.bid_quantities, it.depth)
        asks.apply(it.ask_prices, it.ask_quantities, it.depth)
        if it.first_second > it.last_second:
            continue
        best, verified = {"ask": asks.best(), "bid": bids.best()}, None
        if not pd.isna(it.price_decimals):
            scale = int(it.price_decimals), int(it.qty_decimals)
            text = "".join(_digits(value, decimals) for levels in best.values() for level in levels for value, decimals in zip(level, scale))
            verified = zlib.crc32(text.encode()) == it.checksum
        out += [(it.conn_id, it.symbol, it.first_second, it.last_second, side, level, price, qty, verified)
                for side, levels in best.items() for level, (price, qty) in enumerate(levels, 1)]
    return pd.DataFrame(out, columns=[field.split()[0] for field in SHOWN.split(", ")])


def depth_series(frames: DataFrame, instruments: DataFrame) -> DataFrame:
    """The ten best levels a side at every whole second of each connection's books: ``conn_id, symbol, ts, side, level, price, qty, verified``.

    A level is there at a second if it stands after all messages that
    arrived by then.  Beyond a connection's depth, levels are dropped as the
    exchange drops them.  ``verified`` tells whether the last message's
    checksum agrees with the book; it is null for symbols that are no instrument.

    A snapshot makes a book independent of what came before, so the
    stretches between snapshots replay in parallel.  A task's memory is
    bounded by the longest of them, and only messages that are the last
    before a second give rows.
    """
    items = decode.accepted_items(decode.classify_book(frames.distinct(), snapshot=True), "conn_id", "depth")
    levels = [F.col(f"it.{side}s.{field}").alias(f"{side}_{name}")
              for side in ("ask", "bid") for field, name in (("price", "prices"), ("qty", "quantities"))]
    formats = instruments.select("provider", "symbol", "price_decimals", "qty_decimals")
    order = Window.partitionBy(*BOOK).orderBy("recv_ts", "seq", "item")
    micros, following = F.unix_micros("recv_ts"), F.unix_micros(F.lead("recv_ts").over(order))
    second = F.lit(1_000_000)
    timed = (items.select("conn_id", "depth", "provider", "it.symbol", "seq", "item", "recv_ts", "msg_type", "it.checksum", *levels)
             .withColumn("stretch", F.count_if(F.col("msg_type") == "snapshot").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("first_second", F.ceil(micros / second))
             .withColumn("last_second", F.coalesce(F.ceil(following / second) - 1, F.floor(micros / second))))
    # The window has put each connection into one task; its stretches part here.
    shown = (timed.join(maybe_broadcast(formats), ["provider", "symbol"], "left").repartition(*BOOK, "stretch")
             .groupBy(*BOOK, "stretch").applyInPandas(_replay, SHOWN))
    seconds = F.explode(F.sequence("first_second", "last_second")).alias("second")
    return (shown.select("*", seconds)
            .select(*BOOK, F.timestamp_seconds("second").alias("ts"), "side", "level", "price", "qty", "verified"))
