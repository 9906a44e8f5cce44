"""Loading the capture tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import use_utc
from feedlake.sources import read_table


class Capture:
    """The tables of one capture folder, read lazily with the session zone set to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def frames(self) -> DataFrame:
        return self.table("feed_frames")

    @property
    def log_lines(self) -> DataFrame:
        return self.table("collector_log_lines")

    @property
    def segments(self) -> DataFrame:
        return self.table("segment_files")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def capabilities(self) -> DataFrame:
        return self.table("capabilities")

    @property
    def book_sessions(self) -> DataFrame:
        return self.table("book_session_frames")

    @property
    def instruments(self) -> DataFrame:
        return self.table("instruments")

    @property
    def aliases(self) -> DataFrame:
        return self.table("symbol_aliases")
