"""Previous value and running total in a per-key sequence, spread over time buckets.

``lag`` over ``Window.partitionBy(key)`` sorts all rows of a key in one task. Here the lag runs
within (key, bucket); the first row of each bucket takes the last value of the key's nearest
earlier non-empty bucket, found from a one-row-per-bucket summary. Same answer, bounded tasks.
Running totals work alike: a total within the bucket plus that of all earlier buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__seq_b"
_FIRST = "__seq_first"
_LAST = "__seq_last"
_PREV_LAST = "__seq_prev_last"
_LAG = "__seq_lag"
_R = "__seq_r"


def previous_value(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket: Callable[[Column], Column] | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row in ``order`` within ``by`` (NULL for the first).

    ``order`` must be unique within a key. ``bucket`` maps the order column to a coarser
    bucket (for example the month of a timestamp) that splits hot keys across tasks;
    ``bucket_col`` names a column that already holds it, so a frame partitioned by
    (by, bucket) is not shuffled again.
    """
    by = list(by)
    if bucket is None and bucket_col is None:
        w = Window.partitionBy(*by).orderBy(F.col(order))
        return df.withColumn(out, F.lag(F.col(value)).over(w))
    b = bucket_col or _B
    d = df if bucket_col else df.withColumn(_B, bucket(F.col(order)))
    w = Window.partitionBy(*by, b).orderBy(F.col(order))
    d = d.withColumn(_LAG, F.lag(F.col(value)).over(w)).withColumn(_FIRST, F.row_number().over(w) == 1)
    last = d.groupBy(*by, b).agg(F.max_by(F.col(value), F.col(order)).alias(_LAST))
    wk = Window.partitionBy(*by).orderBy(F.col(b))
    right = [f"{_R}{i}" for i in range(len(by) + 1)]
    prev = last.withColumn(_PREV_LAST, F.lag(F.col(_LAST)).over(wk)).select(
        *[F.col(c).alias(r) for c, r in zip([*by, b], right)], _PREV_LAST
    )
    # NULL-safe keys: a NULL key is one partition of the lag, so it is one here too. A plain
    # equality would also add an inferred IS NOT NULL filter on this side only, and the two
    # sides would then no longer share the shuffle of their common input.
    on = None
    for c, r in zip([*by, b], right):
        cond = F.col(c).eqNullSafe(F.col(r))
        on = cond if on is None else on & cond
    d = d.join(prev, on=on, how="left")
    d = d.withColumn(out, F.when(F.col(_FIRST), F.col(_PREV_LAST)).otherwise(F.col(_LAG)))
    return d.drop(_FIRST, _LAG, _PREV_LAST, *right, *([] if bucket_col else [_B]))


def running_total(
    df: DataFrame, by: Sequence[str], order: str, value: str, out: str, bucket: Callable[[Column], Column]
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the earlier rows in ``order`` within ``by`` (0 for the first).

    ``order`` must be unique within a key, and keys must not be NULL. ``bucket`` maps the order column to a
    coarser bucket that splits hot keys across tasks.
    """
    by = list(by)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn(_B, bucket(F.col(order)))
    sums = rows.groupBy(*by, _B).agg(F.sum(value).alias(_LAST))
    before = F.coalesce(F.sum(_LAST).over(earlier(Window.partitionBy(*by).orderBy(_B))), F.lit(0))
    sums = sums.select(*by, _B, before.alias(_PREV_LAST))
    within = F.coalesce(F.sum(value).over(earlier(Window.partitionBy(*by, _B).orderBy(order))), F.lit(0))
    joined = rows.withColumn(_LAG, within).join(sums, [*by, _B])
    return joined.select(*df.columns, (F.col(_LAG) + F.col(_PREV_LAST)).alias(out))
