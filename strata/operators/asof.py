"""As-of left join: each left row gets the latest right row at or before its time, per key.

Spark has no public as-of join, and a plain ``Window.partitionBy(key)`` would sort every row of
a hot key in a single task. This operator splits time into buckets so the work is spread over
(key, bucket) pairs:

1. **Which right buckets matter.** The distinct (key, bucket) pairs of the right side (a hash
   aggregate, pre-aggregated map-side, so a hot key costs one row per bucket and task) and the
   left buckets go through a window per key (one row per bucket, bounded by the time range)
   that names, for each left bucket, the nearest strictly earlier bucket holding right rows.
2. **One window.** A small mapping sends the right rows of each left bucket, and of that
   bucket's nearest earlier non-empty bucket, to the left bucket (one join, broadcast when
   small; no other right row is read further). Unioned with the left rows, they are scanned
   once by a window over (key, target bucket) ordered by time: earlier-bucket rows sort before
   every row of the target bucket, so ``last(payload, ignorenulls)`` gives each left row the
   latest right row at or before it.

**Busy buckets.** A bucket with very many rows of one key, such as one symbol's busiest day, would still be one window. Its
time is cut at the quantiles of its own rows, so that each window gets a fixed share of them; rows of one key and time
are looked up once.

The right columns travel packed in one struct, so a matched row whose value is NULL stays
NULL rather than reaching further back. Right rows with a NULL key or time never match; left
rows with a NULL key or time get NULL right columns and never enter a window. Among right rows
at the same time the greatest ``tie_break`` tuple wins (NULL lowest), then the greatest
payload, so the result is deterministic. Each left row yields exactly one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ordering import null_lowest_key, null_lowest_sort

_K = "__aj_k"
_T = "__aj_t"
_B = "__aj_b"
_S = "__aj_side"
_P = "__aj_payload"
_O = "__aj_order"
_SRC = "__aj_source_bucket"
_TGT = "__aj_target_bucket"

# Rows of one key and bucket, on one side, from which on the bucket is cut; and into how many parts.
BUSY_ROWS = 1_000_000
BUSY_SLICES = 256
# Most busy buckets whose cuts (about 2 KB each) are broadcast.
BROADCAST_BUSY = 10_000


def day_bucket(t: Column) -> Column:
    """Default time bucket for timestamps: the calendar day, as a DATE.

    A cast to DATE is cheap for TIMESTAMP_NTZ (no time-zone rules per row), unlike date_trunc;
    any monotone bucket gives the same join result.
    """
    return t.cast("date")


@dataclass
class PreparedRight:
    """The right side of an as-of join in the operator's internal layout.

    ``buckets`` holds the distinct (key, bucket) pairs of the right rows. It depends only on the
    right side, so a caller joining many left batches against one right table (a stream) can
    compute it once, store it, and reuse it with ``with_buckets``.
    """

    rows: DataFrame
    buckets: DataFrame | None
    by: list[str]
    out_types: dict[str, T.DataType]
    order_names: list[str]
    bucket_of: Callable[[Column], Column]

    def with_buckets(self, buckets: DataFrame) -> "PreparedRight":
        return replace(self, buckets=buckets)


def prepare_right(
    right: DataFrame,
    by: Sequence[str],
    right_time: str,
    right_cols: Sequence[str] | Mapping[str, str],
    tie_break: Sequence[str] = (),
    bucket: Callable[[Column], Column] | None = day_bucket,
) -> PreparedRight:
    """Validate, key and bucket the right rows; list their (key, bucket) pairs when bucketed."""
    by = list(by)
    out_map = dict(right_cols) if isinstance(right_cols, Mapping) else {c: c for c in right_cols}
    keys = [f"{_K}{i}" for i in range(len(by))]
    bucket_of = bucket if bucket is not None else (lambda t: F.lit(0))
    right_types = {f.name: f.dataType for f in right.schema.fields}
    payload = F.struct(*[F.col(src).alias(out) for out, src in out_map.items()])
    order_cols = [F.col(right_time), *[F.col(c) for c in tie_break], *[F.col(src) for src in out_map.values()]]
    valid = F.col(right_time).isNotNull()
    for k in by:
        valid = valid & F.col(k).isNotNull()
    rows = right.where(valid).select(
        *[F.col(k).alias(kk) for k, kk in zip(by, keys)],
        F.col(right_time).alias(_T),
        bucket_of(F.col(right_time)).alias(_B),
        payload.alias(_P),
        *[c.alias(f"{_O}{i}") for i, c in enumerate(order_cols)],
    )
    order_names = [f"{_O}{i}" for i in range(len(order_cols))]
    buckets = rows.select(*keys, _B).distinct() if bucket is not None else None
    return PreparedRight(
        rows=rows,
        buckets=buckets,
        by=by,
        out_types={o: right_types[src] for o, src in out_map.items()},
        order_names=order_names,
        bucket_of=bucket_of,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str] | Mapping[str, str],
    tie_break: Sequence[str] = (),
    bucket: Callable[[Column], Column] | None = day_bucket,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Backward, inclusive as-of left join of ``right`` onto ``left`` within equal ``by`` keys.

    ``right_cols`` lists the right columns to add (or maps output name -> right column).
    ``bucket`` maps a time to a coarser bucket used only to spread the work; the result does
    not depend on it. ``bucket=None`` windows over the whole key instead. Buckets in which a key has over
    ``busy_rows`` rows on one side are cut into ``BUSY_SLICES`` parts.
    """
    prepared = prepare_right(right, by, right_time, right_cols, tie_break, bucket)
    if bucket is None:
        return asof_join_prepared(left, prepared, left_time)
    keys = [f"{_K}{i}" for i in range(len(by))]
    asked = left.select(*[F.col(k).alias(kk) for k, kk in zip(by, keys)], F.col(left_time).alias(_T)).dropna()
    asked = asked.withColumn(_B, bucket(F.col(_T)))
    counted = prepared.rows.groupBy(*keys, _B).agg(F.count("*").alias("n")).checkpoint(eager=True)
    busy = counted.unionByName(asked.groupBy(*keys, _B).agg(F.count("*").alias("n"))).where(F.col("n") > busy_rows)
    busy = busy.select(*keys, _B).distinct().checkpoint(eager=True)
    n_busy = busy.count()
    if not n_busy:
        return asof_join_prepared(left, prepared.with_buckets(counted.drop("n")), left_time)
    return _asof_join_busy(left, prepared, left_time, asked.distinct(), busy, n_busy <= BROADCAST_BUSY)


def _asof_join_busy(
    left: DataFrame, prepared: PreparedRight, left_time: str, asked: DataFrame, busy: DataFrame, broadcast: bool
) -> DataFrame:
    """``asof_join`` with the ``busy`` buckets cut at the quantiles of their times.

    Rows of one key and time can't be told apart by time. So only the best right row of each time takes part, and equal
    left times are ``asked`` once; the answers are joined back to the left rows.
    """
    keys = [f"{_K}{i}" for i in range(len(prepared.by))]
    small = F.broadcast if broadcast else (lambda df: df)
    best = F.max_by(F.struct(_P, *prepared.order_names), null_lowest_key(*prepared.order_names)).alias("__aj_best")
    rows = prepared.rows.groupBy(*keys, _B, _T).agg(best).select(*keys, _B, _T, "__aj_best.*").checkpoint(eager=True)

    rows, asked = _cut_buckets(rows, asked, keys, busy, small)
    questions = [f"__aj_q{i}" for i in range(len(keys))]
    asked = asked.select(*[F.col(k).alias(q) for k, q in zip(keys, questions)], F.col(_T).alias("__aj_asked"), F.col(_B).alias("__aj_slice"))
    cut = replace(
        prepared, rows=rows, buckets=rows.select(*keys, _B).distinct(), by=questions, bucket_of=lambda _: F.col("__aj_slice"),
        out_types={f"__aj_out_{o}": t for o, t in prepared.out_types.items()},
    )
    cut = replace(cut, rows=rows.withColumn(_P, F.struct(*[F.col(f"{_P}.`{o}`").alias(f"__aj_out_{o}") for o in prepared.out_types])))
    found = asof_join_prepared(asked, cut, "__aj_asked")
    match = F.col(left_time) == F.col("__aj_asked")
    for k, q in zip(prepared.by, questions):
        match = match & (F.col(k) == F.col(q))
    return left.join(found, match, "left").select(
        *[F.col(f"`{c}`") for c in left.columns], *[F.col(f"`__aj_out_{o}`").alias(o) for o in prepared.out_types]
    )


def _cut_buckets(
    rows: DataFrame, asked: DataFrame, keys: list[str], busy: DataFrame, small: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Both sides with (bucket, slice) for their bucket; slices follow the quantiles of a ``busy`` bucket's times."""
    times = rows.select(*keys, _B, _T).unionByName(asked.select(*keys, _B, _T)).join(small(busy), [*keys, _B])
    shares = [i / BUSY_SLICES for i in range(1, BUSY_SLICES)]
    cuts = times.groupBy(*keys, _B).agg(F.percentile_approx(_T, shares, 10_000).alias("__aj_cuts")).checkpoint(eager=True)

    def sliced(part: DataFrame) -> DataFrame:
        before = F.size(F.filter("__aj_cuts", lambda cut: cut < F.col(_T)))
        bucket = F.struct(F.col(_B).alias("bucket"), F.when(F.col("__aj_cuts").isNull(), 0).otherwise(before).alias("slice"))
        return part.join(small(cuts), [*keys, _B], "left").withColumn(_B, bucket).drop("__aj_cuts")

    return sliced(rows), sliced(asked)


def _carried_rows(
    prepared: PreparedRight, keys: list[str], earlier: DataFrame, small: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The last right row of each earlier bucket, once for every left bucket that it serves.

    A bucket is reduced to that row before it is copied, so a busy day before many left days costs one row for each.
    """
    sources = prepared.rows.join(small(earlier.select(*keys, _B).distinct()), on=[*keys, _B])
    last = F.max_by(F.struct(_T, _P, *prepared.order_names), null_lowest_key(*prepared.order_names)).alias("__aj_last")
    rows = sources.groupBy(*keys, _B).agg(last).select(*keys, _B, "__aj_last.*")
    return rows.join(small(earlier), on=[*keys, _B]).withColumn(_B, F.col(_TGT)).drop(_TGT)


# Largest bucket mapping (rows) that is broadcast to the right side's scan.
BROADCAST_MAPPING_ROWS = 2_000_000


def asof_join_prepared(
    left: DataFrame, prepared: PreparedRight, left_time: str, broadcast_rows: int = BROADCAST_MAPPING_ROWS
) -> DataFrame:
    """``asof_join`` against a right side already passed through ``prepare_right``.

    The bucket mapping (at most two rows per left bucket) is checkpointed and counted; when it
    has at most ``broadcast_rows`` rows it is broadcast, so the right rows are filtered where
    they are read instead of being shuffled to a join.
    """
    by = prepared.by
    keys = [f"{_K}{i}" for i in range(len(by))]
    clash = set(prepared.out_types) & set(left.columns)
    if clash:
        raise ValueError(f"right columns {sorted(clash)} clash with left columns; rename them")
    left_cols = left.columns
    l_valid = F.col(left_time).isNotNull()
    for k in by:
        l_valid = l_valid & F.col(k).isNotNull()
    l_ok = left.where(l_valid).select(
        *[F.col(f"`{c}`") for c in left_cols],
        *[F.col(k).alias(kk) for k, kk in zip(by, keys)],
        F.col(left_time).alias(_T),
        prepared.bucket_of(F.col(left_time)).alias(_B),
    )
    # Rows with a NULL key or time never match. Reading them apart keeps them out of the windows
    # (all of them would share one NULL partition); on Parquet the pushed IsNull filter skips
    # every row group whose null count is 0, so this second read is cheap when they are rare.
    l_bad = left.where(~l_valid)

    left_buckets = l_ok.select(*keys, _B).distinct()
    mapping = left_buckets.select(*keys, F.col(_B).alias(_SRC), F.col(_B).alias(_TGT))
    if prepared.buckets is not None:
        # 1. nearest strictly earlier bucket with right rows, for every left bucket
        frame = left_buckets.withColumn(_S, F.lit(0)).unionByName(
            prepared.buckets.withColumn(_S, F.lit(1)), allowMissingColumns=True
        )
        wc = (
            Window.partitionBy(*keys)
            .orderBy(F.col(_B), F.col(_S))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        previous = (
            frame.withColumn(_SRC, F.last(F.when(F.col(_S) == 1, F.col(_B)), ignorenulls=True).over(wc))
            .where((F.col(_S) == 0) & F.col(_SRC).isNotNull())
            .select(*keys, _SRC, F.col(_B).alias(_TGT))
        )
        mapping = mapping.unionByName(previous)

    # 2. right rows of the left buckets themselves, and one row carried in from the nearest earlier bucket
    mapping = mapping.withColumnRenamed(_SRC, _B).checkpoint(eager=True)
    small = F.broadcast if mapping.count() <= broadcast_rows else (lambda df: df)
    r_sel = prepared.rows.join(small(mapping.where(F.col(_B) == F.col(_TGT)).drop(_TGT)), on=[*keys, _B])
    if prepared.buckets is not None:
        r_sel = r_sel.unionByName(_carried_rows(prepared, keys, mapping.where(F.col(_B) != F.col(_TGT)), small))
    u = l_ok.withColumn(_S, F.lit(1)).unionByName(r_sel.withColumn(_S, F.lit(0)), allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys, _B)
        .orderBy(F.col(_T), F.col(_S), *null_lowest_sort(*prepared.order_names))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = u.withColumn(_P, F.last(F.col(_P), ignorenulls=True).over(w)).where(F.col(_S) == 1)

    out = matched.select(
        *[F.col(f"`{c}`") for c in left_cols],
        *[F.col(f"{_P}.`{o}`").alias(o) for o in prepared.out_types],
    )
    missing = l_bad.select(
        *[F.col(f"`{c}`") for c in left_cols],
        *[F.lit(None).cast(t).alias(o) for o, t in prepared.out_types.items()],
    )
    return out.unionByName(missing)


# ---------------------------------------------------------------------------------------
# What was known at the time
# ---------------------------------------------------------------------------------------


def asof_join_known(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    known_time: str,
    right_cols: Mapping[str, str],
    tie_break: Sequence[str] = (),
    bucket: Callable[[Column], Column] = day_bucket,
) -> DataFrame:
    """``asof_join`` among the right rows that were known at the left row's time.

    A right row holds from ``right_time`` on and is known from ``known_time`` on. A left row gets, of the rows for which both lie at
    or before its own time, the one with the latest ``right_time``, then the greatest ``tie_break`` tuple (NULL lowest).
    Each left row yields one output row, with NULL right columns without a match. Right rows with a NULL key or time never match.

    Rows come to count when the later of their two times is reached, and the best one so far is a running maximum in that order.
    Each (key, bucket) is first reduced to its best row. A window per key over these, one row for each bucket, gives what a
    bucket starts with; only buckets with left rows are then looked at row by row.
    """
    by = list(by)
    keys = [f"{_K}{i}" for i in range(len(by))]
    order = [right_time, *tie_break, *right_cols.values()]
    best = F.struct(null_lowest_key(*order).alias(_O), F.struct(*[F.col(src).alias(out) for out, src in right_cols.items()]).alias(_P))
    valid = F.col(right_time).isNotNull() & F.col(known_time).isNotNull()
    for k in by:
        valid = valid & F.col(k).isNotNull()
    counts_from = F.greatest(right_time, known_time)
    rows = right.where(valid).select(
        *[F.col(k).alias(kk) for k, kk in zip(by, keys)], counts_from.alias(_T), bucket(counts_from).alias(_B), best.alias(_P)
    )
    # Equal left rows ask the same question, so it is asked once for each key and time.
    asked = left.select(*[F.col(k).alias(kk) for k, kk in zip(by, keys)], F.col(left_time).alias(_T)).dropna().distinct()
    asked = asked.withColumn(_B, bucket(F.col(_T)))
    buckets = asked.select(*keys, _B).distinct()

    until = Window.partitionBy(*keys).orderBy(_B, _S).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = rows.groupBy(*keys, _B).agg(F.max(_P).alias(_P)).withColumn(_S, F.lit(1))
    # A bucket's own rows sort after its question, so the maximum covers earlier buckets only.
    before = summary.unionByName(buckets.withColumn(_S, F.lit(0)), allowMissingColumns=True)
    before = before.withColumn(_P, F.max(_P).over(until)).where((F.col(_S) == 0) & F.col(_P).isNotNull())

    within = Window.partitionBy(*keys, _B).orderBy(F.col(_T).asc_nulls_first(), _S).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = (
        before.select(*keys, _B, _P, F.lit(0).alias(_S))
        .unionByName(rows.join(buckets, [*keys, _B], "left_semi").withColumn(_S, F.lit(0)), allowMissingColumns=True)
        .unionByName(asked.withColumn(_S, F.lit(1)), allowMissingColumns=True)
    )
    found = every.withColumn(_P, F.max(_P).over(within)).where(F.col(_S) == 1).select(*keys, _T, F.col(f"{_P}.{_P}").alias(_P))
    match = F.col(left_time) == F.col(_T)
    for k, kk in zip(by, keys):
        match = match & (F.col(k) == F.col(kk))
    return left.join(found, match, "left").select(*left.columns, *[F.col(f"{_P}.`{out}`").alias(out) for out in right_cols])
