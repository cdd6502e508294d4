"""Key-range slices of household ids.

A slice starting at ``start`` holds ``start < id <= start + width`` (open below, closed above).
``chunk_of`` names the slice that holds an id with exact integer arithmetic, so id 50000 falls
in chunk 0 and id 0 in chunk -50000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 50000


def chunk_of(key: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Start of the slice holding ``key``: floor((key - 1) / width) * width, NULL for NULL."""
    k = (F.col(key) if isinstance(key, str) else key).cast("long")
    shifted = k - F.lit(1)
    return shifted - F.pmod(shifted, F.lit(int(width)))


def in_key_range(key: Column | str, start: int, width: int = DEFAULT_WIDTH) -> Column:
    """Predicate ``start < key <= start + width``; a plain range the Parquet reader can push down."""
    k = F.col(key) if isinstance(key, str) else key
    return (k > F.lit(int(start))) & (k <= F.lit(int(start) + int(width)))
