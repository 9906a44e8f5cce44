"""Exchange event times: ISO-8601 in UTC with a ``Z`` suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def is_iso_utc(text: Column) -> Column:
    """True when ``text`` is a valid ISO-8601 UTC time such as ``2025-03-01T12:00:00.123456Z``."""
    return F.coalesce(iso_utc_timestamp(text).isNotNull(), F.lit(False))


def iso_utc_timestamp(text: Column) -> Column:
    """Parse ``...Z`` text to a TIMESTAMP; null for other layouts or impossible dates.

    The ``Z`` makes the cast independent of the session time zone.  Digits
    beyond microseconds are cut.
    """
    return F.when(text.rlike(ISO_UTC), text.try_cast("timestamp"))
