"""Column expressions: every function here takes and returns ``pyspark.sql.Column``."""

from strata.functions.chunks import chunk_of, in_key_range
from strata.functions.keyed_random import (
    keyed_normal,
    keyed_randint,
    keyed_uniform,
    permute,
    permutation_multiplier,
)
from strata.functions.numeric import clamp, half_even_div, trunc_div
from strata.functions.text import WHITESPACE, normalize_address, part, strip_ws

__all__ = [
    "WHITESPACE",
    "chunk_of",
    "clamp",
    "half_even_div",
    "in_key_range",
    "keyed_normal",
    "keyed_randint",
    "keyed_uniform",
    "normalize_address",
    "part",
    "permutation_multiplier",
    "permute",
    "strip_ws",
    "trunc_div",
]
