"""Plain-Python versions of the decoding and replay rules, used as test oracles."""

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$", re.ASCII)
TICKER_NUMBERS = ["ask", "ask_qty", "bid", "change", "change_pct", "high", "last", "low", "volume", "vwap"]


def ts_ok(s):
    if not isinstance(s, str) or not ISO.match(s):
        return False
    try:
        dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def strict_loads(raw):
    def refuse(c):
        raise ValueError(c)
    return json.loads(raw, parse_constant=refuse)


def classify(raw, channel, item_ok, item_ts_ok, snapshot=False):
    if raw is None:
        return "invalid_json", None
    try:
        m = strict_loads(raw)
    except ValueError:
        return "invalid_json", None
    if not isinstance(m, dict) or m.get("channel") != channel or not isinstance(m.get("data"), list):
        return "skip", None
    if not snapshot and m.get("type") == "snapshot":
        return "skip", None
    for it in m["data"]:
        if not isinstance(it, dict) or not item_ok(it):
            return "bad_item", None
    for it in m["data"]:
        if not item_ts_ok(it):
            return "bad_timestamp", None
    return "ok", m


def _levels_ok(levels, fields):
    return isinstance(levels, list) and all(
        isinstance(x, dict) and all(num(x.get(f)) for f in fields) for x in levels)


def book_ok(it):
    ck = it.get("checksum")
    return (isinstance(it.get("symbol"), str) and isinstance(it.get("timestamp"), str)
            and isinstance(ck, int) and not isinstance(ck, bool)
            and _levels_ok(it.get("bids"), ["price", "qty"]) and _levels_ok(it.get("asks"), ["price", "qty"]))


def book_ts_ok(it):
    return ts_ok(it["timestamp"])


def _entries_ok(entries):
    return isinstance(entries, list) and all(
        isinstance(x, dict) and isinstance(x.get("order_id"), str) and num(x.get("limit_price"))
        and num(x.get("order_qty")) and isinstance(x.get("timestamp"), str) for x in entries)


def order_ok(it):
    ck = it.get("checksum")
    return (isinstance(it.get("symbol"), str) and isinstance(it.get("timestamp"), str)
            and isinstance(ck, int) and not isinstance(ck, bool)
            and _entries_ok(it.get("bids")) and _entries_ok(it.get("asks")))


def order_ts_ok(it):
    return ts_ok(it["timestamp"]) and all(ts_ok(e["timestamp"]) for e in it["bids"] + it["asks"])


def ticker_ok(it):
    bq = it["bid_qty"] if "bid_qty" in it else it.get("bid_qyt")
    return (isinstance(it.get("symbol"), str) and isinstance(it.get("timestamp"), str)
            and all(num(it.get(f)) for f in TICKER_NUMBERS) and num(bq))


def ticker_ts_ok(it):
    return ts_ok(it["timestamp"])


RULES = {
    "book": ("book", book_ok, book_ts_ok),
    "orders": ("level3", order_ok, order_ts_ok),
    "ticks": ("ticker", ticker_ok, ticker_ts_ok),
}


def extract(raw, marker):
    if raw is None:
        return None
    i = raw.find(marker)
    if i < 0:
        return None
    j = raw.find('"', i + len(marker))
    if j < 0:
        return None
    return raw[i + len(marker):j]
