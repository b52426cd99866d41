"""Timestamp helpers. Timestamps are ``timestamp_ntz`` in UTC, so no result depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC, whereas ``lit`` assumes local time."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; null outside the years 1 to 9999."""
    return F.when(
        seconds.between(*EPOCH_RANGE),
        timestamp_ntz_literal(_EPOCH) + seconds.cast("interval second"),
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole epoch seconds."""
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint")
