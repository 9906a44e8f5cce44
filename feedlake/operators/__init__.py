"""DataFrame operators: frame filters, decoders, routing, batching, candles and health metrics."""
