"""feedlake: market-data feed capture analytics on Spark.

Captured exchange WebSocket frames, collector log lines and archived binary
segments are read as Spark tables or streams, filtered and routed by
subscription, decoded into typed tables, batched into count-based segments
and candles, and summarised into feed-health metrics.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions.
"""

__version__ = "0.1.0"
