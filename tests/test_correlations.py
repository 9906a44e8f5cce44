import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from feedlake.operators import correlations
from feedlake.plans import trades
from feedlake.plans.inputs import Capture


def plain(quotes):
    closes, hour = defaultdict(dict), lambda r: r.recv_ts.replace(minute=0, second=0, microsecond=0)
    for r in sorted(quotes, key=lambda r: (r.recv_ts, r.feed_symbol, r.seq, r.item)):
        closes[r.provider, r.symbol][hour(r)] = (r.bid + r.ask) / 2
    first, last = min(map(hour, quotes)), max(map(hour, quotes))
    hours = [first + dt.timedelta(hours=i) for i in range(int((last - first).total_seconds() // 3600) + 1)]
    returns = {}
    for key, known in closes.items():
        prices = list(itertools.accumulate((known.get(h) for h in hours), lambda old, new: old if new is None else new))
        returns[key] = [None] + [math.log(b / a) if a and b and a > 0 and b > 0 else None for a, b in itertools.pairwise(prices)]
    found = {}
    for a, b in itertools.combinations(sorted(returns), 2):
        both = [(x, y) for x, y in zip(returns[a], returns[b]) if x is not None and y is not None]
        x, y = zip(*both) if both else ((), ())
        varies = len(both) > 1 and len(set(x)) > 1 and len(set(y)) > 1
        found[a + b] = (len(both), float(np.corrcoef(x, y)[0, 1]) if varies else None)
    return found


def compare(rows, wanted):
    assert {tuple(r)[:4] for r in rows} == set(wanted) and len(rows) == len(wanted)
    for r in rows:
        hours, correlation = wanted[tuple(r)[:4]]
        assert r.hours == hours and (r.correlation is None if correlation is None else r.correlation == pytest.approx(correlation, abs=2e-6))


def test_correlations_of_all_quoted_instruments(spark, odd):
    compare(trades.return_correlations(spark, odd).collect(), plain(trades.all_tickers(Capture(spark, odd)).collect()))


def test_gaps_constant_prices_and_prices_of_zero(spark, monkeypatch):
    monkeypatch.setattr(correlations, "BLOCK", 2)
    # Quotes made up for the test: (symbol, hour, price).
    made = [("A", h, 10 + h % 3) for h in range(9)] + [("B", h, 20 - h % 3) for h in range(0, 9, 2)] + [("C", 0, 5), ("D", 1, 0), ("D", 4, 7), ("D", 5, 8), ("D", 8, 9)]
    rows = [("kraken", s, s, i, 0, dt.datetime(2025, 3, 1, h, 30), float(p), float(p)) for i, (s, h, p) in enumerate(made)]
    quotes = spark.createDataFrame(rows, "provider string, symbol string, feed_symbol string, seq int, item int, recv_ts timestamp, bid double, ask double")
    found = correlations.return_correlations(correlations.hourly_returns(quotes), 4).collect()
    compare(found, plain(quotes.collect()))
    assert sum(r.correlation is None for r in found) == 3
