"""Checking book messages against the order book that they maintain."""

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

CHECKED_LEVELS = 10
BOOK = ["conn_id", "provider", "symbol"]


class Side:
    """One side of a book, best price first, cut to its subscribed depth."""

    def __init__(self, sign: int):
        self.sign, self.order, self.quantity = sign, [], {}

    def apply(self, prices, quantities, price_decimals: int, qty_decimals: int, depth: int) -> None:
        for price, qty in zip(prices, quantities):
            rank = self.sign * int(Decimal(repr(float(price))).scaleb(price_decimals))
            at = bisect_left(self.order, rank)
            held = rank in self.quantity
            if qty:
                if not held:
                    self.order.insert(at, rank)
                self.quantity[rank] = int(Decimal(repr(float(qty))).scaleb(qty_decimals))
            elif held:
                del self.order[at], self.quantity[rank]
        # The exchange does not announce levels that are pushed out of the depth.
        for rank in self.order[depth:]:
            del self.quantity[rank]
        del self.order[depth:]

    def text(self) -> str:
        return "".join(f"{abs(rank)}{self.quantity[rank]}" for rank in self.order[:CHECKED_LEVELS])


def _replay(items: pd.DataFrame) -> pd.DataFrame:
    items, computed, asks, bids = items.sort_values(["seq", "item"]), [], None, None
    for it in items.itertuples():
        if it.msg_type == "snapshot":
            asks, bids = Side(1), Side(-1)
        if asks is None or pd.isna(it.price_decimals):
            computed.append(None)
            continue
        scale = int(it.price_decimals), int(it.qty_decimals), int(it.depth)
        asks.apply(it.ask_prices, it.ask_quantities, *scale)
        bids.apply(it.bid_prices, it.bid_quantities, *scale)
        computed.append(zlib.crc32((asks.text() + bids.text()).encode()))
    return items.assign(computed=pd.array(computed, dtype="Int64"))[["conn_id", "provider", "symbol", "seq", "item", "recv_ts", "checksum", "computed"]]


def verify_checksums(frames: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each book item of the connections in ``frames`` with its ``checksum``, the ``computed`` one, and whether they ``match``.

    A checksum is the CRC-32 of the ten best asks and then the ten best
    bids, each price and quantity written with the instrument's decimals but
    without the point and leading zeros.  Frames that were lost show as
    mismatches until the next snapshot.  ``computed`` is null before a
    connection's first snapshot and for symbols that are no instrument.
    A snapshot makes a book independent of what came before, so the
    stretches between snapshots replay in parallel, and the longest of them
    bounds a task's memory.
    """
    items = decode.accepted_items(decode.classify_book(frames.distinct(), snapshot=True), "conn_id", "depth")
    levels = [F.col(f"it.{side}s.{field}").alias(f"{side}_{name}")
              for side in ("ask", "bid") for field, name in (("price", "prices"), ("qty", "quantities"))]
    formats = instruments.select("provider", "symbol", "price_decimals", "qty_decimals")
    so_far = Window.partitionBy(*BOOK).orderBy("seq", "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replayed = (items.select("conn_id", "depth", "provider", "it.symbol", "seq", "item", "recv_ts", "msg_type", "it.checksum", *levels)
                .withColumn("stretch", F.count_if(F.col("msg_type") == "snapshot").over(so_far))
                .join(maybe_broadcast(formats), ["provider", "symbol"], "left")
                # The window has put each connection into one task; its stretches part here.
                .repartition(*BOOK, "stretch").groupBy(*BOOK, "stretch")
                .applyInPandas(_replay, "conn_id long, provider string, symbol string, seq long, item int, "
                                        "recv_ts timestamp, checksum long, computed long"))
    return replayed.withColumn("match", F.col("checksum") == F.col("computed"))
