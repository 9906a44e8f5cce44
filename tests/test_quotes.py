import datetime as dt
import random
from decimal import Decimal

from feedlake.operators.quotes import backtest_panel, trades_with_quotes
from feedlake.plans import capture


def test_trades_meet_the_newest_quote_of_any_age(spark):
    draw, start = random.Random(4), dt.datetime(2025, 3, 1)
    at = lambda: start + dt.timedelta(minutes=draw.randrange(0, 600, 5))
    trades = [("kraken", draw.choice("ABC"), seq, at(), Decimal(draw.randrange(8, 14)), Decimal(1)) for seq in range(150)]
    # No quote names symbol C.
    quotes = [("kraken", symbol, symbol, seq, draw.randrange(2), at(), float(draw.randrange(8, 11)), 11.0)
              for seq in range(40) for symbol in "AB"]
    found = trades_with_quotes(
        spark.createDataFrame(trades, "provider string, symbol string, seq long, recv_ts timestamp, price decimal(28,10), qty decimal(28,10)"),
        spark.createDataFrame(quotes, "provider string, symbol string, feed_symbol string, seq long, item int, recv_ts timestamp, bid double, ask double"))
    wanted = {}
    for _, symbol, seq, ts, price, _ in trades:
        known = [(q[5], q[2], q[3], q[4], q[6], q[7]) for q in quotes if q[1] == symbol and q[5] <= ts]
        when, *_, bid, ask = max(known) if known else (None,) * 6
        side = None if when is None else "buy" if price >= ask else "sell" if price <= bid else None
        wanted[seq] = (when, bid, ask, side)
    got = found.collect()
    assert len(got) == len(trades)
    assert {r.seq: (r.quote_ts, r.bid, r.ask, r.side) for r in got} == wanted


def test_panel_fills_gaps_without_later_knowledge(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 3, 1, hour, minute)
    candle = lambda symbol, hour, close: ("kraken", symbol, at(hour), at(hour + 1), Decimal(1), Decimal(9), Decimal(1), Decimal(close), Decimal(5), 2)
    candles = spark.createDataFrame([candle("A", 1, 3), candle("A", 4, 7), candle("B", 2, 4)], (
        "provider string, symbol string, start_ts timestamp, end_ts timestamp, open decimal(28,10), high decimal(28,10), "
        "low decimal(28,10), close decimal(28,10), volume decimal(38,10), n long"))
    # The second quote arrives just as a window ends, so only the next one may know it.
    quotes = spark.createDataFrame([("kraken", "A", "A", seq, 0, ts, float(seq), 9.0) for seq, ts in ((1, at(1, 30)), (2, at(3)))],
                                   "provider string, symbol string, feed_symbol string, seq long, item int, recv_ts timestamp, bid double, ask double")
    got = {(r.symbol, r.start_ts.hour): (r.open, r.close, r.n, r.bid) for r in backtest_panel(candles, quotes, "1 hour").collect()}
    assert got == {("A", 1): (1, 3, 2, 1), ("A", 2): (3, 3, 0, 1), ("A", 3): (3, 3, 0, 2), ("A", 4): (1, 7, 2, 2),
                   ("B", 1): (None, None, 0, None), ("B", 2): (1, 4, 2, None), ("B", 3): (4, 4, 0, None), ("B", 4): (4, 4, 0, None)}


def test_reject_counts_add_up(spark, odd):
    counts = capture.reject_reason_counts(spark, odd).collect()
    assert sum(r.rejects for r in counts) == capture.frame_rejects(spark, odd).count() > 0
    assert all(r.first_recv_ts <= r.last_recv_ts for r in counts)
