import os

from pyspark.sql import functions as F

from feedlake.operators import decode
from feedlake.operators.frames import feed_select
from feedlake.plans import capture, metrics


def plan_of(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_decoders_parse_once_without_python_or_extra_exchange(spark, sf001):
    frames = spark.read.parquet(os.path.join(sf001, "feed_frames.parquet")).where(F.col("feed_type") == "book")
    for df in (decode.book_decode(frames)[0], decode.book_decode(frames)[1], decode.orders_decode(frames)[0],
               decode.ticker_decode(frames)[0], decode.trade_normalize(frames)[0]):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert optimized(df).count("from_json") <= 1


def test_capture_dedupes_with_hash_aggregate_and_broadcasts_subscriptions(spark, sf001):
    plan = plan_of(capture.book_normalized_capture(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortAggregate" not in plan
    assert "Exchange" in plan and "HashAggregate" in plan


def test_router_broadcasts_subscriptions(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(capture.feed_router(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    frames = spark.read.parquet(os.path.join(sf001, "feed_frames.parquet"))
    plan = plan_of(feed_select(frames, "book", ["BTC/USD"]))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(frame_kind,text)" in line and "EqualTo(symbol,BTC/USD)" in line or "In(symbol" in line
               for line in pushed), pushed
    counts = plan_of(metrics.messages_total(spark, sf001))
    schemas = [line for line in counts.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("raw" not in line for line in schemas), schemas
