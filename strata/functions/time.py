"""Conversions between TIMESTAMP_NTZ wall-clock values and TIMESTAMP instants.

Structured Streaming watermarks need a TIMESTAMP (instant) event time, while the tables hold
TIMESTAMP_NTZ. Reading the wall-clock value as UTC through microseconds since the epoch makes
the conversion exact and independent of the session time zone (a plain cast would shift
values around daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), col))


def instant_to_ntz(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())
