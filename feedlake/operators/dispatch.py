"""Normalizer dispatch: one normalizer per (provider, feed type), built-in or supplied by the user.

A normalizer is any function ``frames -> (rows, rejects)`` where ``rejects``
has the frame columns plus ``reason``.  The built-in ones are the strict
decoders; a user replaces a feed's rule by passing its own function under
``(provider, feed_type)``, or under ``(None, feed_type)`` for every provider.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators import decode

Normalizer = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

BUILT_IN: dict[tuple[str | None, str], Normalizer] = {
    (None, "ticks"): decode.ticker_decode,
    (None, "book"): decode.book_decode,
    (None, "orders"): decode.orders_decode,
    (None, "trades"): decode.trade_normalize,
}


def normalizer_for(provider: str, feed_type: str,
                   normalizers: Mapping[tuple[str | None, str], Normalizer] | None = None) -> Normalizer | None:
    table = {**BUILT_IN, **(normalizers or {})}
    return table.get((provider, feed_type)) or table.get((None, feed_type))


def normalize_dispatch(frames: DataFrame, routes: list[tuple[str, str]],
                       normalizers: Mapping[tuple[str | None, str], Normalizer] | None = None
                       ) -> tuple[dict[tuple[str, str], DataFrame], DataFrame | None]:
    """Apply each route's normalizer to its frames.

    ``routes`` lists the ``(provider, feed_type)`` pairs to normalize, a
    short list from the subscription config.  Returns the typed rows per
    route and the union of all rejects.  Each route filters on its key
    columns, so each normalizer only scans its own frames.
    """
    rows, rejects = {}, None
    for provider, feed_type in routes:
        fn = normalizer_for(provider, feed_type, normalizers)
        if fn is None:
            continue
        part = frames.where((F.col("provider") == provider) & (F.col("feed_type") == feed_type))
        typed, bad = fn(part)
        rows[(provider, feed_type)] = typed
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return rows, rejects
