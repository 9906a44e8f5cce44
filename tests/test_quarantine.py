import json
import os
import re

from feedlake.plans import capture, quarantine, trades
from feedlake.plans.deliveries import Deliveries
from feedlake.plans.inputs import Capture
from tests import brute
from tests.test_decode import BOOK_OK, ORDERS_OK, TICKER_OK, frames_df
from feedlake.operators.requote import classify_requoted

NUMERAL = re.compile(r"-?[0-9]+(\.[0-9]+)?", re.ASCII)
NUMERIC = {*brute.TICKER_NUMBERS, "bid_qty", "bid_qyt", "price", "qty", "limit_price", "order_qty"}


def freed(value, key=None):
    if isinstance(value, dict):
        return {k: freed(v, k) for k, v in value.items()}
    if isinstance(value, list):
        return [freed(v) for v in value]
    if isinstance(value, str) and key in NUMERIC and NUMERAL.fullmatch(value):
        return float(value)
    return int(value) if isinstance(value, str) and key == "checksum" and re.fullmatch("-?[0-9]+", value) else value


def rows_now(frame):
    """Typed rows that a rejected frame gives under the corrected rules; None if it is still rejected."""
    try:
        message = brute.strict_loads(frame.raw)
    except (ValueError, TypeError):
        return None
    if frame.feed_type == "trades":
        texts = re.findall(r'"[pq]"\s*:\s*"?([^",}]*)', frame.raw) if isinstance(message, dict) else []
        own = [message.get(k) for k in "pq"] if isinstance(message, dict) else [None]
        return 1 if all(type(v) in (str, int, float) and (NUMERAL.fullmatch(v) if isinstance(v, str) else any(NUMERAL.fullmatch(t) and float(t) == v for t in texts)) for v in own) else None
    status, found = brute.classify(json.dumps(freed(message)), *brute.RULES[frame.feed_type])
    if status != "ok":
        return None
    return sum(1 if frame.feed_type == "ticks" else len(it["bids"]) + len(it["asks"]) for it in found["data"])


def test_quoted_numbers_are_recovered(spark, odd, scratch_dir):
    wanted = {tuple(r)[:4]: (r.reason, rows_now(r)) for r in capture.frame_rejects(spark, odd).collect()}
    for _ in range(2):
        found = {tuple(r)[:4]: r[4:] for r in quarantine.quarantine_replay(spark, odd, scratch_dir).collect()}
        assert found == {key: (reason, n is not None, n or 0) for key, (reason, n) in wanted.items()}
        assert {True, False} == {recovered for _, recovered, _ in found.values()}
        loads = Deliveries(Capture(spark, odd), scratch_dir)
        assert quarantine.replay_quarantine(loads) == 0
        recovered = sum(n for (*_, feed, _), (_, good, n) in found.items() if feed == "trades")
        assert loads.table("trades").count() == trades.normalized_trades(Capture(spark, odd)).count() + recovered
        # The candles hold the recovered trades, once.
        assert loads.table("candles").agg({"n": "sum"}).first()[0] == loads.table("trades").count()


def test_only_the_quotes_of_numbers_go(spark):
    # Payloads made up for the test.
    quoted = lambda text, *names: re.sub(rf'"({"|".join(names)})":(-?[0-9.]+)', r'"\1": "\2"', text)
    cases = {
        "ticks": [(quoted(TICKER_OK, "ask", "bid_qyt", "volume"), "ok"), (TICKER_OK.replace("101.5", '"1e3"'), "bad_item"), (TICKER_OK.replace("101.5", '"007.5"'), "ok"),
                  (TICKER_OK.replace("101.5", '"101.5 "'), "bad_item")],
        "book": [(quoted(BOOK_OK, "price", "qty", "checksum"), "ok"), (BOOK_OK.replace("4294967295", '"1.5"'), "bad_item"),
                 (BOOK_OK.replace('"type"', r'"note":"\"price\":\"5\"","type"'), "ok")],
        "orders": [(quoted(ORDERS_OK, "limit_price", "order_qty", "checksum"), "ok"), (ORDERS_OK.replace('"o1"', "17"), "bad_item")],
        "trades": [('{"p":"1.5","q":2}', "ok"), (' {"p": 1.50 , "q": "-2"}', "ok"), ('{"a":{"p":1},"q":2}', "bad_trade"), ('{"p":1e3,"q":2}', "bad_trade"),
                   ('{"p":1,"q":2', "bad_trade"), ('[{"p":1,"q":2}]', "bad_trade"), ('{"p":true,"q":2}', "bad_trade"), ('{"p":1,"q":null}', "bad_trade")],
    }
    for feed, payloads in cases.items():
        found = classify_requoted(frames_df(spark, feed, [payload for payload, _ in payloads]), feed).orderBy("seq").collect()
        assert [(r.raw, r._status) for r in found] == payloads
