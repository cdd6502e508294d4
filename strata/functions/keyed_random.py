"""Random draws that depend only on a seed and a row key.

``F.rand(seed)`` changes with the partition layout. Hashing (seed, tag, key) with the
built-in 64-bit xxHash instead gives the same value for the same row on any cluster, stays
inside whole-stage code generation, and lets independent draws per row use different tags.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def keyed_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of xxhash64(seed, tag, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keyed_randint(lo: int, hi: int, u: Column) -> Column:
    """Uniform integer in the closed range [lo, hi] from a uniform draw ``u`` in [0, 1)."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.floor(u * F.lit(span))).cast("long")


def keyed_normal(mean: float, sd: float, u1: Column, u2: Column) -> Column:
    """Gaussian draw by Box-Muller on two independent uniforms (log of 1 - u, as u may be 0)."""
    radius = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1))
    return F.lit(float(mean)) + F.lit(float(sd)) * radius * F.cos(F.lit(2.0 * math.pi) * u2)


def permutation_multiplier(span: int, seed: int = 0) -> int:
    """An odd-looking multiplier coprime with ``span`` that keeps ``a * i`` inside 63 bits."""
    if span <= 1:
        return 1
    cap = max(1, (1 << 62) // span)
    a = int(span * 0.6180339887498949) + 1 + (seed % 97)
    a = max(1, min(a, cap))
    while math.gcd(a, span) != 1:
        a = a + 1 if a < cap else 1
        if a == 1:
            break
    return a


def permute(i: Column | str, lo: int, span: int, seed: int = 0) -> Column:
    """Bijection of 0..span-1 onto lo..lo+span-1: ``lo + pmod(a * i + b, span)``.

    Distinct ``i`` give distinct results without any retry loop, so generated ids are unique
    by construction at any scale.
    """
    if span <= 0:
        raise ValueError("span must be positive")
    a = permutation_multiplier(span, seed)
    b = (seed * 2654435761) % span
    idx = (F.col(i) if isinstance(i, str) else i).cast("long")
    return F.lit(int(lo)) + F.pmod(idx * F.lit(a) + F.lit(b), F.lit(int(span)))
