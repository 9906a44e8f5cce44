"""Segment archive jobs: integrity report and backfill into frame rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import segments as seg
from feedlake.plans.inputs import Capture


def segment_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_integrity(Capture(spark, folder).segments)


def segment_backfill(spark: SparkSession, folder: str, provider: str = "kraken") -> DataFrame:
    cap = Capture(spark, folder)
    return seg.segment_import(cap.segments, cap.aliases, provider)[0]


def segment_backfill_rejects(spark: SparkSession, folder: str, provider: str = "kraken") -> DataFrame:
    cap = Capture(spark, folder)
    return seg.segment_import(cap.segments, cap.aliases, provider)[1]
