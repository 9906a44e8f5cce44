"""Decoders from raw text frames to typed ticker, book-level, order-entry and trade rows.

Each decoder classifies every frame it is given with one status:

``ok``             a data message whose items all decode; it yields rows
``skip``           valid JSON that is not a data message of the channel (acks,
                   heartbeats, status messages, other channels), or a snapshot
                   when snapshots are not wanted
``invalid_json``   the payload is not strict JSON
``bad_item``       an item or entry misses a field, holds null, or has the wrong type
``bad_timestamp``  a required time is not ISO-8601 UTC with ``Z``

The typed parse runs once per frame with ``from_json``; Spark keeps partial
results, so a mistyped field becomes null inside its item and is caught by
the null checks.  Only rows that the typed parse marks corrupt are parsed a
second time to tell broken JSON from a type mismatch.  Everything stays in
JVM expressions: no Python runs per row and no shuffle is added.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions import extract_price, extract_quantity, is_decimal_numeral, is_iso_utc
from feedlake.functions import closes_twice, framed_object, iso_utc_timestamp, is_strict_json, json_object_has_key

REJECT_REASONS = ("invalid_json", "bad_item", "bad_timestamp", "bad_trade")

#: Somewhere in the payload, a field named like a text field of an item has a value that is neither text nor null.
MAYBE_MISTYPED = r'"(symbol|timestamp|order_id)"\s*:\s*[^"\sn]'

_MSG = "_msg"
_STATUS = "_status"


def _any_null(struct: Column, names) -> Column:
    cond = F.lit(False)
    for name in names:
        cond = cond | struct[name].isNull()
    return cond


def _not_text(values: Column, names: Sequence[str]) -> Column:
    """Whether any of the objects ``values`` holds a field of ``names`` that is neither text nor null."""
    def bad(value: Column) -> Column:
        kinds = [F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")) for name in names]
        return F.array_contains(F.array(*[F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID") for kind in kinds]), False)
    return F.coalesce(F.exists(values, bad), F.lit(False))


def _mistyped(raw: Column, entry_texts: Sequence[str]) -> Column:
    """Whether an item, or an entry of its ``bids`` or ``asks``, has a text field of another type.

    Fields of other objects may have any type.  Only payloads that the
    pattern finds are parsed once more.
    """
    items = F.try_variant_get(F.call_function("try_parse_json", raw), "$.data", "array<variant>")
    found = _not_text(items, ["symbol", "timestamp"])
    for side in ("bids", "asks") if entry_texts else ():
        entries = F.transform(items, lambda it: F.try_variant_get(it, f"$.{side}", "array<variant>"))
        found = found | F.coalesce(F.exists(entries, lambda e: _not_text(e, entry_texts)), F.lit(False))
    return F.when(raw.rlike(MAYBE_MISTYPED), found).otherwise(F.lit(False))


def _classify(frames: DataFrame, item_schema: T.StructType, channel: str, snapshot: bool, item_bad: Callable[[Column], Column],
              item_ts_ok: Callable[[Column], Column], entry_texts: Sequence[str] = ()) -> DataFrame:
    raw = F.col("raw")
    msg = F.from_json(framed_object(raw), schemas.envelope(item_schema), schemas.STRICT_JSON)
    frames = frames.withColumn(_MSG, msg)
    m = F.col(f"{_MSG}.v")
    corrupt = F.col(f"{_MSG}._corrupt").isNotNull()
    not_json = raw.isNull() | (F.trim(raw) == "") | ((corrupt | closes_twice(raw)) & ~is_strict_json(raw))
    # A corrupt parse of valid JSON is a type mismatch: data may still be an array.
    data_text = F.get_json_object(raw, "$.data")
    data_is_array = m["data"].isNotNull() | (corrupt & F.coalesce(F.ltrim(data_text).startswith("["), F.lit(False)))
    is_data_msg = F.coalesce(m["channel"] == channel, F.lit(False)) & data_is_array
    skipped = ~is_data_msg
    if not snapshot:
        skipped = skipped | F.coalesce(m["type"] == "snapshot", F.lit(False))
    # The typed parse turns any value of a text field into text.
    bad_item = m["data"].isNull() | _mistyped(raw, entry_texts) | F.exists(m["data"], lambda it: it.isNull() | item_bad(it))
    bad_ts = F.exists(m["data"], lambda it: ~item_ts_ok(it))
    status = (F.when(not_json, "invalid_json")
              .when(skipped, "skip")
              .when(bad_item, "bad_item")
              .when(bad_ts, "bad_timestamp")
              .otherwise("ok"))
    return frames.withColumn(_STATUS, status)


# Outputs are selected with a generator over ``when(status ...)`` rather than a Filter: a Filter
# on the status would be pushed below the projection that parses the payload, and the optimizer
# would then copy the parse into the filter once per reference to the parsed message.

def item_heads(classified: DataFrame) -> DataFrame:
    """One row per accepted item without its levels, so items with none are there too."""
    return accepted_items(classified).select(
        "provider", "feed_symbol", "seq", F.col("item").cast("int").alias("item"), F.col("it.symbol").alias("symbol"), "recv_ts", "msg_type")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected frames with their reason."""
    reason = F.when(F.col(_STATUS).isin(*REJECT_REASONS), F.array(F.col(_STATUS)))
    return classified.select(*schemas.FRAME_COLUMNS, F.explode(reason).alias("reason"))


def accepted_items(classified: DataFrame, *extra: str) -> DataFrame:
    """One row per item of accepted frames, with the frame id, message fields and ``extra`` columns of the frame."""
    data = F.when(F.col(_STATUS) == "ok", F.col(f"{_MSG}.v.data"))
    return classified.select(*extra, "provider", F.col("symbol").alias("feed_symbol"), "seq", "recv_ts",
                             F.col(f"{_MSG}.v.type").alias("msg_type"),
                             F.posexplode(data).alias("item", "it"))


# ---------------------------------------------------------------- ticker (L1)

def _ticker_bad(it: Column) -> Column:
    numbers = [n for n in schemas.TICKER_NUMBERS if n != "bid_qty"]
    return (_any_null(it, ["symbol", "timestamp"] + numbers)
            | (it["bid_qty"].isNull() & it["bid_qyt"].isNull()))


def classify_ticker(frames: DataFrame, snapshot: bool = False) -> DataFrame:
    return _classify(frames, schemas.TICKER_ITEM, "ticker", snapshot, _ticker_bad,
                     lambda it: is_iso_utc(it["timestamp"]))


def ticker_rows(classified: DataFrame) -> DataFrame:
    it = F.col("it")
    values = [it[n].alias(n) for n in schemas.TICKER_NUMBERS if n != "bid_qty"]
    return (accepted_items(classified)
            .select("provider", "feed_symbol", "seq", F.col("item").cast("int").alias("item"),
                    it["symbol"].alias("symbol"), "recv_ts", "msg_type",
                    iso_utc_timestamp(it["timestamp"]).alias("event_ts"),
                    *values, F.coalesce(it["bid_qty"], it["bid_qyt"]).alias("bid_qty"))
            .select("provider", "feed_symbol", "seq", "item", "symbol", "recv_ts", "msg_type",
                    "event_ts", "ask", "ask_qty", "bid", "bid_qty", "change", "change_pct",
                    "high", "last", "low", "volume", "vwap"))


def ticker_decode(frames: DataFrame, snapshot: bool = False) -> tuple[DataFrame, DataFrame]:
    """Ticker frames to ``(tickers, rejects)``: one row per item, ``bid_qyt`` read as ``bid_qty``."""
    c = classify_ticker(frames, snapshot)
    return ticker_rows(c), rejected_rows(c)


# ---------------------------------------------------------------- book (L2)

def _levels_bad(levels: Column, fields) -> Column:
    return levels.isNull() | F.exists(levels, lambda lv: lv.isNull() | _any_null(lv, fields))


def _book_bad(it: Column) -> Column:
    return (_any_null(it, ["symbol", "timestamp", "checksum"])
            | _levels_bad(it["bids"], ["price", "qty"]) | _levels_bad(it["asks"], ["price", "qty"]))


def classify_book(frames: DataFrame, snapshot: bool = False) -> DataFrame:
    return _classify(frames, schemas.BOOK_ITEM, "book", snapshot, _book_bad,
                     lambda it: is_iso_utc(it["timestamp"]))


def _sided(levels: Column, side: str, fields: dict[str, str]) -> Column:
    def one(lv, i):
        return F.struct(F.lit(side).alias("side"), i.alias("pos"),
                        *[lv[src].alias(dst) for dst, src in fields.items()])
    return F.transform(levels, one)


def _with_mark(levels: Column, fields: dict[str, str]) -> Column:
    """``levels``, and before those of a snapshot an entry at position -1 without any value."""
    nothing = [F.lit(None).alias(name) for name in fields]
    mark = F.array(F.struct(F.lit(None).alias("side"), F.lit(-1).alias("pos"), *nothing))
    return F.when(F.col("msg_type") == "snapshot", F.concat(mark, levels)).otherwise(levels)


def book_items(classified: DataFrame) -> DataFrame:
    """One row per accepted book item, levels kept as ``bids`` and ``asks`` arrays."""
    it = F.col("it")
    return (accepted_items(classified)
            .select("provider", "feed_symbol", "seq", F.col("item").cast("int").alias("item"),
                    it["symbol"].alias("symbol"), "recv_ts", "msg_type",
                    iso_utc_timestamp(it["timestamp"]).alias("event_ts"),
                    it["checksum"].alias("checksum"), it["bids"].alias("bids"), it["asks"].alias("asks")))


def book_rows(classified: DataFrame, with_marks: bool = False) -> DataFrame:
    """One row per price level and side; ``with_marks`` adds one without side and price for each snapshot item."""
    fields = {"price": "price", "qty": "qty"}
    levels = F.concat(_sided(F.col("bids"), "bid", fields), _sided(F.col("asks"), "ask", fields))
    if with_marks:
        levels = _with_mark(levels, fields)
    return (book_items(classified)
            .select("provider", "feed_symbol", "seq", "item", "symbol", "recv_ts", "msg_type",
                    "event_ts", "checksum", F.inline(levels))
            .select("provider", "feed_symbol", "seq", "item", "side", "pos", "symbol", "recv_ts",
                    "msg_type", "event_ts", "checksum", "price", "qty"))


def book_decode(frames: DataFrame, snapshot: bool = False) -> tuple[DataFrame, DataFrame]:
    """Book frames to ``(book_levels, rejects)``: one row per price level and side."""
    c = classify_book(frames, snapshot)
    return book_rows(c), rejected_rows(c)


# ---------------------------------------------------------------- orders (L3)

_ENTRY_FIELDS = ["order_id", "limit_price", "order_qty", "timestamp"]


def _orders_bad(it: Column) -> Column:
    return (_any_null(it, ["symbol", "timestamp", "checksum"])
            | _levels_bad(it["bids"], _ENTRY_FIELDS) | _levels_bad(it["asks"], _ENTRY_FIELDS))


def _orders_ts_ok(it: Column) -> Column:
    def entries_ok(entries):
        return ~F.exists(entries, lambda e: ~is_iso_utc(e["timestamp"]))
    return is_iso_utc(it["timestamp"]) & entries_ok(it["bids"]) & entries_ok(it["asks"])


def classify_orders(frames: DataFrame, snapshot: bool = False) -> DataFrame:
    return _classify(frames, schemas.ORDER_ITEM, "level3", snapshot, _orders_bad, _orders_ts_ok, ("order_id", "timestamp"))


def order_rows(classified: DataFrame, with_event: bool = False, with_marks: bool = False) -> DataFrame:
    """One row per order entry and side; ``with_marks`` adds one without side and order id for each snapshot item."""
    fields = {"order_id": "order_id", "order_ts_text": "timestamp", "price": "limit_price",
              "qty": "order_qty", "event": "event"}
    it = F.col("it")
    entries = F.concat(_sided(it["bids"], "bid", fields), _sided(it["asks"], "ask", fields))
    if with_marks:
        entries = _with_mark(entries, fields)
    out = (accepted_items(classified)
           .select("provider", "feed_symbol", "seq", F.col("item").cast("int").alias("item"),
                   it["symbol"].alias("symbol"), "recv_ts", "msg_type",
                   iso_utc_timestamp(it["timestamp"]).alias("event_ts"),
                   it["checksum"].alias("checksum"), F.inline(entries))
           .withColumn("order_ts", iso_utc_timestamp(F.col("order_ts_text"))))
    cols = ["provider", "feed_symbol", "seq", "item", "side", "pos", "symbol", "recv_ts",
            "msg_type", "event_ts", "checksum", "order_id", "order_ts", "price", "qty"]
    if with_event:
        cols.append("event")
    return out.select(*cols)


def orders_decode(frames: DataFrame, snapshot: bool = False) -> tuple[DataFrame, DataFrame]:
    """L3 frames to ``(order_entries, rejects)``: one row per order entry and side."""
    c = classify_orders(frames, snapshot)
    return order_rows(c), rejected_rows(c)


# ---------------------------------------------------------------- trades

def classify_trades(frames: DataFrame) -> DataFrame:
    """Trade frames: control messages are skipped, the rest need numeral ``p`` and ``q`` text.

    A control message is a strict JSON object with a top-level ``channel`` or
    ``method`` key.  Price and quantity come from the substring rule, so a
    cut payload whose ``p`` and ``q`` are complete is still a trade.
    """
    raw = F.col("raw")
    price_text = extract_price(raw)
    qty_text = extract_quantity(raw)
    good = (F.coalesce(is_decimal_numeral(price_text) & is_decimal_numeral(qty_text), F.lit(False))
            & price_text.try_cast(schemas.PRICE).isNotNull() & qty_text.try_cast(schemas.PRICE).isNotNull())
    status = (F.when(json_object_has_key(raw, "channel", "method"), "skip")
              .when(good, "ok").otherwise("bad_trade"))
    return (frames.withColumn("_price_text", price_text).withColumn("_qty_text", qty_text)
            .withColumn(_STATUS, status))


def trade_rows(classified: DataFrame) -> DataFrame:
    typed = F.struct(F.col("_price_text").try_cast(schemas.PRICE).alias("price"),
                     F.col("_qty_text").try_cast(schemas.PRICE).alias("qty"))
    accepted = F.when(F.col(_STATUS) == "ok", F.array(typed))
    return (classified.select("provider", "symbol", "seq", "recv_ts", F.col("recv_ts").alias("event_ts"),
                              F.explode(accepted).alias("_t"))
            .select("provider", "symbol", "seq", "recv_ts", "event_ts", "_t.price", "_t.qty"))


def trade_normalize(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trade frames to ``(trades, rejects)`` with exact ``DECIMAL(28,10)`` price and quantity."""
    c = classify_trades(frames)
    return trade_rows(c), rejected_rows(c)


def outcome() -> Column:
    """What became of a classified frame: ``normalized``, ``skipped`` or ``rejected``."""
    return F.when(F.col(_STATUS) == "ok", "normalized").when(F.col(_STATUS) == "skip", "skipped").otherwise("rejected")


CLASSIFIERS = {
    "trades": classify_trades,
    "ticks": classify_ticker,
    "book": classify_book,
    "orders": classify_orders,
}

#: For each feed type, its typed table and the rows that a classified frame gives.
TYPED_ROWS = {
    "trades": ("trades", trade_rows),
    "ticks": ("tickers", ticker_rows),
    "book": ("book_levels", book_rows),
    "orders": ("order_entries", order_rows),
}
