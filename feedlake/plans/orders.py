"""Maintained-book jobs: L2 book state, L3 resting orders, order lifecycles and distinct order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import book_state as bs
from feedlake.operators import decode
from feedlake.plans.capture import all_text_frames
from feedlake.plans.inputs import Capture
from feedlake.session import materialize


def _classified_books(cap: Capture) -> DataFrame:
    return decode.classify_book(all_text_frames(cap, "book"), snapshot=True)


def _classified_orders(cap: Capture) -> DataFrame:
    return decode.classify_orders(all_text_frames(cap, "orders"), snapshot=True)


def order_entries_all(cap: Capture) -> DataFrame:
    """L3 entries of all order frames (any subscription, snapshots included), with their event text."""
    return decode.order_rows(_classified_orders(cap), with_event=True)


def book_state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return bs.book_state(decode.book_rows(_classified_books(Capture(spark, folder)), with_marks=True))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return bs.order_lifecycle(order_entries_all(Capture(spark, folder)))


def l3_book_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return bs.l3_book(decode.order_rows(_classified_orders(Capture(spark, folder)), with_event=True, with_marks=True))


def distinct_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    return bs.distinct_orders_daily(order_entries_all(Capture(spark, folder)))


def distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return bs.distinct_orders_approx(order_entries_all(Capture(spark, folder)))


def book_state_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Top of each maintained L2 book at the end of every hour in which it received an item."""
    classified = _classified_books(Capture(spark, folder))
    items = materialize(decode.item_heads(classified))
    return bs.book_state_hourly(decode.book_rows(classified), items)
