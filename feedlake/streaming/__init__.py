"""Structured Streaming forms of the counters, gauges, batches, candles and archives."""
