"""Finds out which types the columns of a comma-separated file have.

A column is a whole number, a number, a date or a time only if every value in it reads as one and nothing is lost by storing it so: a code
such as ``0042`` stays text, as does a value with outer white space. Each value gets a bit for every type that it
fits, and one aggregation keeps the bits that all values of a column share, so the order of rows doesn't matter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE = r"(0|-?[1-9][0-9]*)"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Types in the order in which they are tried, and how their values are written.
FORMS = {
    "BIGINT": _WHOLE,
    "DOUBLE": r"(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|[-+]?Inf(inity)?)",
    "DATE": _DAY,
    "TIMESTAMP_NTZ": _DAY + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?",
}


class CsvColumn(NamedTuple):
    position: int
    column_name: str
    data_type: str
    rows: int
    missing: int


def _fitting(value: Column) -> Column:
    """A bit for each type of ``FORMS`` that ``value`` fits."""
    bits = F.lit(0)
    for place, (name, form) in enumerate(FORMS.items()):
        fits = value.rlike(rf"\A{form}\z") & value.try_cast(name).isNotNull()
        bits = bits + F.when(fits, 1 << place).otherwise(0)
    return bits


def _counted(texts: DataFrame) -> DataFrame:
    """One row: the number of rows, then for each column the types that fit all its values and how many values it has.

    Values are judged before they are counted. Judged inside the aggregation, they would make it too long a function for the JVM to compile.
    """
    values = [F.col(f"`{name}`") for name in texts.columns]
    judged = texts.select(*[F.when(value != "", _fitting(value)).alias(f"c{i}") for i, value in enumerate(values)])
    return judged.agg(F.count(F.lit(1)), *[count(column) for column in judged.columns for count in (F.bit_and, F.count)])


def column_types(texts: DataFrame) -> list[CsvColumn]:
    """Type, rows and missing values (NULL or empty) of each column of ``texts``, which holds all values as text.

    Columns without any value are ``STRING``.
    """
    rows, *found = _counted(texts).first()
    return [
        CsvColumn(i + 1, name, next((kind for place, kind in enumerate(FORMS) if (bits or 0) >> place & 1), "STRING"), rows, rows - present)
        for i, (name, bits, present) in enumerate(zip(texts.columns, found[::2], found[1::2]))
    ]
