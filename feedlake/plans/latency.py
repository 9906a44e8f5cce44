"""Feed delay jobs: exchange event time against collector arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import decode
from feedlake.operators import latency as lat
from feedlake.plans.capture import all_text_frames
from feedlake.plans.inputs import Capture
from feedlake.session import materialize

_ITEM_COLS = ["provider", "symbol", "feed_type", "seq", "item", "recv_ts", "event_ts"]


def data_items(cap: Capture) -> DataFrame:
    """Items of ticker, book and L3 frames (any subscription, snapshots included) with ``lag_ms``."""
    def items(feed_type, df):
        return df.select("provider", F.col("feed_symbol").alias("symbol"), F.lit(feed_type).alias("feed_type"),
                         "seq", "item", "recv_ts", "event_ts")
    ticks = decode.ticker_rows(decode.classify_ticker(all_text_frames(cap, "ticks"), snapshot=True))
    book = decode.book_items(decode.classify_book(all_text_frames(cap, "book"), snapshot=True))
    orders = decode.accepted_items(decode.classify_orders(all_text_frames(cap, "orders"), snapshot=True)).select(
        "provider", "feed_symbol", "seq", F.col("item").cast("int").alias("item"), "recv_ts",
        decode.iso_utc_timestamp(F.col("it.timestamp")).alias("event_ts"))
    out = items("ticks", ticks).unionByName(items("book", book)).unionByName(items("orders", orders))
    return out.withColumn("lag_ms", lat.lag_ms())


def feed_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lat.latency_stats(data_items(Capture(spark, folder)))


def feed_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return lat.latency_quantiles(data_items(Capture(spark, folder)))


def late_items(spark: SparkSession, folder: str) -> DataFrame:
    return lat.late_items(data_items(Capture(spark, folder)))


def symbol_day_latency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Items far above their key's median delay, per key and day.

    The decoded items are read three times (quantile bracket, counts in and
    below it, outliers), so they are materialised once.
    """
    return lat.latency_outliers(materialize(data_items(Capture(spark, folder))))
