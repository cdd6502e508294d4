"""Ordering keys with explicit NULL placement, shared by the "latest row" style operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_lowest_key(*cols: Column | str) -> Column:
    """Struct that orders rows by ``cols`` ascending with NULL below every value.

    Each column contributes ``(c IS NOT NULL, c)``, so the ordering does not depend on how
    struct comparison treats NULL fields. ``max_by(x, key)`` then picks the row with the
    greatest tuple, NULL counting lowest.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNotNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def null_lowest_sort(*cols: Column | str) -> list[Column]:
    """Sort expressions matching ``null_lowest_key`` (ascending, NULL first)."""
    return [_col(c).asc_nulls_first() for c in cols]
