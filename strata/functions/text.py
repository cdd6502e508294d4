"""Text cleaning for delivered address rows.

Address parts arrive with NULLs, blanks, tabs, newlines, no-break and em spaces, odd case and
stray commas. ``normalize_address`` turns street, postal code and place into one lower-cased
``"street, zip place"`` string using only built-in, code-generated Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 code points, all below U+3001).
# F.trim only removes U+0020 and the (?U)\s regex class misses U+001C..U+001F, so the
# set is derived from Python's own rule and handed to btrim.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The same characters as a SQL string expression, for trim() in reference SQL.
SQL_WHITESPACE = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space (Python ``str.strip()`` semantics); NULL stays NULL."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def part(c: Column | str) -> Column:
    """An address part with outer white space removed; empty or NULL becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_missing(c: Column | str) -> Column:
    """True when a part is NULL or empty after removing outer white space."""
    return part(c).isNull()


def normalize_address(street: Column | str, zip_code: Column | str, place: Column | str) -> Column:
    """Cleaned full address: ``"<street>, <zip> <place>"`` with missing parts left out.

    Street and place are lower-cased, the postal code keeps its case, inner white space is
    kept, commas and spaces are stripped from both ends of the result, and an empty result
    is NULL.
    """
    tail = F.nullif(F.concat_ws(" ", part(zip_code), F.lower(part(place))), F.lit(""))
    joined = F.concat_ws(", ", F.lower(part(street)), tail)
    return F.nullif(F.btrim(joined, F.lit(", ")), F.lit(""))
