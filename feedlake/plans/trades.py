"""Trade jobs: candles, daily volume, hourly VWAP, size quantiles and the normalized union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import candles as cdl
from feedlake.operators import correlations, decode, quotes
from feedlake.plans.capture import all_text_frames, normalized_frames
from feedlake.plans.inputs import Capture
from feedlake.session import materialize


def normalized_trades(cap: Capture) -> DataFrame:
    return decode.trade_rows(decode.classify_trades(normalized_frames(cap, "trades")))


def all_tickers(cap: Capture) -> DataFrame:
    """Ticker items of all ticker frames, subscribed or not."""
    return decode.ticker_rows(decode.classify_ticker(all_text_frames(cap, "ticks")))


def candle_refresh(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """OHLCV candles per symbol and ``interval`` from normalized trades."""
    return cdl.candle_build(normalized_trades(Capture(spark, folder)), interval)


def candle_multi_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Candles at 1m, 5m, 15m, 1h and 1d in one table."""
    return cdl.candle_multi_interval(normalized_trades(Capture(spark, folder)))


def trade_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    return cdl.trade_volume_daily(normalized_trades(Capture(spark, folder)))


def trade_vwap_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return cdl.trade_vwap_hourly(normalized_trades(Capture(spark, folder)))


def trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cdl.trade_size_quantiles(normalized_trades(Capture(spark, folder)))


def trades_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalized trade with the quote in force when it arrived, and the side that took it."""
    cap = Capture(spark, folder)
    return quotes.trades_with_quotes(normalized_trades(cap), all_tickers(cap))


def backtest_panel(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """Candles and closing quotes of all symbols on one gap-free time grid, free of later knowledge."""
    cap = Capture(spark, folder)
    candles = materialize(cdl.candle_build(normalized_trades(cap), interval), "candles")
    return quotes.backtest_panel(candles, all_tickers(cap), interval)


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How the hourly returns of each two quoted instruments move together."""
    returns = materialize(correlations.hourly_returns(all_tickers(Capture(spark, folder))), "returns")
    return correlations.return_correlations(returns, returns.count())


def normalized_union(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized trades, book levels and hourly candles as one tagged table."""
    cap = Capture(spark, folder)
    trades = normalized_trades(cap)
    levels = decode.book_rows(decode.classify_book(normalized_frames(cap, "book")))
    return cdl.normalized_union(trades, levels, cdl.candle_build(trades, "1 hour"))


# Reference SQL (DuckDB, tables registered as views under their own names), used by the tests.

NORMALIZED_TRADES_SQL = r"""
usable AS (
  SELECT DISTINCT s.provider, s.symbol, s.feed_type FROM subscriptions s JOIN capabilities c USING (provider)
  WHERE s.mode = 'normalized' AND list_contains(c.feed_types, s.feed_type) AND s.feed_type = 'trades'),
f AS (
  SELECT DISTINCT ON (provider, symbol, feed_type, seq) f.* FROM feed_frames f SEMI JOIN usable USING (provider, symbol, feed_type)
  WHERE frame_kind = 'text'),
x AS (
  SELECT *, CASE WHEN strpos(raw, '"p":"') > 0 AND strpos(substr(raw, strpos(raw, '"p":"') + 5), '"') > 0
                 THEN substr(raw, strpos(raw, '"p":"') + 5, strpos(substr(raw, strpos(raw, '"p":"') + 5), '"') - 1) END AS pt,
            CASE WHEN strpos(raw, '"q":"') > 0 AND strpos(substr(raw, strpos(raw, '"q":"') + 5), '"') > 0
                 THEN substr(raw, strpos(raw, '"q":"') + 5, strpos(substr(raw, strpos(raw, '"q":"') + 5), '"') - 1) END AS qt,
            CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT'
                      AND (json_exists(raw, '$.channel') OR json_exists(raw, '$.method')) ELSE false END AS control
  FROM f),
trades AS (
  SELECT provider, symbol, seq, recv_ts, recv_ts AS event_ts, pt::DECIMAL(28,10) AS price, qt::DECIMAL(28,10) AS qty
  FROM x WHERE NOT control AND regexp_full_match(pt, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(qt, '-?[0-9]+(\.[0-9]+)?'))
"""

TRADE_NORMALIZED_CAPTURE_SQL = "WITH" + NORMALIZED_TRADES_SQL + "SELECT * FROM trades"

CANDLE_REFRESH_SQL = "WITH" + NORMALIZED_TRADES_SQL + """
SELECT provider, symbol, time_bucket(INTERVAL 1 HOUR, event_ts) AS start_ts,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS end_ts,
       arg_min(price, (event_ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_ts, seq)) AS close, sum(qty)::DECIMAL(38,10) AS volume, count(*)::BIGINT AS n
FROM trades GROUP BY ALL
"""

TRADE_VOLUME_DAILY_SQL = "WITH" + NORMALIZED_TRADES_SQL + """
SELECT provider, symbol, event_ts::DATE AS day, count(*)::BIGINT AS trades, sum(qty)::DECIMAL(38,10) AS volume,
       sum(price::DOUBLE * qty::DOUBLE) AS notional, min(price) AS min_price, max(price) AS max_price
FROM trades GROUP BY ALL
"""

TRADE_VWAP_HOURLY_SQL = "WITH" + NORMALIZED_TRADES_SQL + """
SELECT provider, symbol, date_trunc('hour', event_ts) AS hour, count(*)::BIGINT AS trades,
       sum(qty)::DECIMAL(38,10) AS qty_sum,
       CASE WHEN sum(qty) <> 0 THEN sum(price::DOUBLE * qty::DOUBLE) / sum(qty)::DOUBLE END AS vwap
FROM trades GROUP BY ALL
"""

CANDLE_MULTI_INTERVAL_SQL = "WITH" + NORMALIZED_TRADES_SQL + """,
iv AS (SELECT * FROM (VALUES ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE),
                             ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 1 DAY)) t(label, width))
SELECT label AS interval, provider, symbol, time_bucket(width, event_ts) AS start_ts,
       arg_min(price, (event_ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_ts, seq)) AS close, sum(qty)::DECIMAL(38,10) AS volume, count(*)::BIGINT AS n
FROM trades, iv GROUP BY ALL
"""
