"""Equi-join counting and a hot-key-aware inner join.

``match_count`` never materialises the join: both sides are reduced to (key, rows) with a
map-side partial aggregate first, so a key carrying a third of the probe rows becomes one row
per map task, and the count is the sum of count products over matching keys.

``hot_key_join`` finds the few keys that carry a large share of the probe rows (at most
1 / hot_share of them, a proven bound), joins their probe rows against a broadcast of the
matching build rows when that side's measured row count is small enough, and salts it
otherwise; every other key goes through the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_N = "__jc_rows"
_SALT = "__jc_salt"


def key_counts(df: DataFrame, key: str, name: str = _N) -> DataFrame:
    """Rows per non-NULL key (pre-aggregated before the shuffle)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def match_count(probe: DataFrame, build: DataFrame, key: str, probe_key: str | None = None) -> DataFrame:
    """One row, ``match_count``: pairs (probe row, build row) with equal non-NULL keys."""
    pk = probe_key or key
    p = key_counts(probe, pk, "__jc_p").withColumnRenamed(pk, "__jc_key")
    b = key_counts(build, key, "__jc_b").withColumnRenamed(key, "__jc_key")
    joined = p.join(b, on="__jc_key", how="inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("__jc_p") * F.col("__jc_b")), F.lit(0)).cast("long").alias("match_count")
    )


def hot_keys(probe: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys holding at least ``hot_share`` of the probe rows (at most 1 / hot_share keys)."""
    total = probe.count()
    if total == 0:
        return []
    threshold = max(1, int(total * hot_share))
    rows = key_counts(probe, key).where(F.col(_N) >= threshold).select(key).collect()
    return [r[0] for r in rows]


def hot_key_join(
    probe: DataFrame,
    build: DataFrame,
    key: str,
    hot_share: float = 0.01,
    broadcast_rows: int = 1_000_000,
    salts: int = 32,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits probe keys with a large share of rows.

    The output has the probe's columns followed by the build's non-key columns.
    """
    hot = hot_keys(probe, key, hot_share)
    build_cols = [c for c in build.columns if c != key]
    if not hot:
        return probe.join(build, on=key, how="inner")
    is_hot = F.col(key).isin(hot)
    cold = probe.where(~is_hot | F.col(key).isNull()).join(build.where(~is_hot), on=key, how="inner")
    probe_hot = probe.where(is_hot)
    build_hot = build.where(is_hot)
    hot_rows = build_hot.count()
    if hot_rows <= broadcast_rows:
        hot_part = probe_hot.join(F.broadcast(build_hot), on=key, how="inner")
    else:
        salted_probe = probe_hot.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.lit(salts)))
        salted_build = build_hot.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        hot_part = salted_probe.join(salted_build, on=[key, _SALT], how="inner").drop(_SALT)
    cols = [*probe.columns, *build_cols]
    return cold.select(*cols).unionByName(hot_part.select(*cols))
