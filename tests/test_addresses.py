"""Address normalisation: which parts are present, padding, commas, case and non-ASCII text."""

from __future__ import annotations

import pytest

from strata.functions.text import WHITESPACE, normalize_address, strip_ws

CASES = [
    # all parts, then every pair and every single part
    ("Tangen 19C", "7301", "ORKANGER", "tangen 19c, 7301 orkanger"),
    ("Tangen 19C", None, "Orkanger", "tangen 19c, orkanger"),
    (None, "7301", "Orkanger", "7301 orkanger"),
    (None, "7301", None, "7301"),
    (None, None, "Orkanger", "orkanger"),
    # missing, blank and padded parts
    (None, None, None, None),
    (" ", "", "\t", None),
    ("Elvegata 2", None, None, "elvegata 2"),
    ("Elvegata 2", "0042", None, "elvegata 2, 0042"),
    (None, "9008", "TROMSØ", "9008 tromsø"),
    ("\tÅsveien  7 ", " 8006 ", "Bodø\n", "åsveien  7, 8006 bodø"),
    ("Kaia 1", "NO-0042", "Oslo", "kaia 1, NO-0042 oslo"),
    (",Kaia 1,", "0042", "Oslo,", "kaia 1,, 0042 oslo"),
    (",", None, None, None),
    (" Storvegen 4", "0155", "FJELLDAL", "storvegen 4, 0155 fjelldal"),
    (",Kaia 1,", "0042", "Vik,", "kaia 1,, 0042 vik"),
    (" Brugata 3 ", "　0150　", "\x1cOSLO\x1f", "brugata 3, 0150 oslo"),
    ("ÆRØVEIEN 1", "0042", "ÅSGÅRDSTRAND", "ærøveien 1, 0042 åsgårdstrand"),
]


@pytest.fixture(scope="module")
def normalized(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "street_address STRING, zip_code STRING, location STRING")
    return df.select("*", normalize_address("street_address", "zip_code", "location").alias("full_adress")).collect()


def test_cases(normalized):
    for row, case in zip(normalized, CASES):
        assert tuple(row) == case


def test_whitespace_set_matches_python():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)
    assert "\x1c" in WHITESPACE and "　" in WHITESPACE and " " in WHITESPACE


def test_strip_matches_python(spark):
    texts = [" a ", "\t\nb ", " c d　", "", None, "x\x1f"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t STRING").select(strip_ws("t")).collect()]
    assert got == [None if t is None else t.strip() for t in texts]


from hypothesis import given, settings
from hypothesis import strategies as st

_ALPHABET = "abcXYZæøåÆØÅ019 ,-" + WHITESPACE
_PART = st.one_of(st.none(), st.text(alphabet=_ALPHABET, max_size=12))


def _python_rule(street, zip_code, place):
    """The normalisation rule written directly in Python."""

    def part(x):
        x = None if x is None else x.strip()
        return x or None

    s, z, p = part(street), part(zip_code), part(place)
    tail = " ".join(v for v in (z, p.lower() if p else None) if v) or None
    full = ", ".join(v for v in (s.lower() if s else None, tail) if v).strip(", ")
    return full or None


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(_PART, _PART, _PART), min_size=50, max_size=200))
def test_matches_python_rule(spark, rows):
    df = spark.createDataFrame(rows, "street_address STRING, zip_code STRING, location STRING")
    got = [r[0] for r in df.select(normalize_address("street_address", "zip_code", "location")).collect()]
    assert got == [_python_rule(*r) for r in rows]
