"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available_now(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, from ``checkpoint`` on, then stop; raise if the query failed.

    State such as the frame ids seen so far lies in RocksDB, on disk, so it
    may outgrow the executors' memory.  A checkpoint begun with another
    store keeps that one.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    conf = SparkSession.active().conf
    before = conf.get(PROVIDER)
    # A query copies the session's settings when it starts.
    conf.set(PROVIDER, ROCKSDB)
    try:
        query = writer.start(path) if path is not None else writer.start()
    finally:
        conf.set(PROVIDER, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
