"""Lenient typing: Spark expressions and their DuckDB spellings agree with
the expected values on dirty text."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_double, lenient_int
from reelsift.plans import duckdb_sql

# Made-up dirty number text and the value each must type to.
INT_CASES = [
    ("1994", 1994),
    (" 12 ", 12),
    ("\t12\r\n", 12),
    ("12\x7f", 12),
    ("+7", 7),
    ("007", 7),
    ("1994.0", 1994),
    ("1994.7", 1994),
    ("-3.9", -3),
    (".5", 0),
    (".", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("-2147483649", None),
    ("0000000000000000000001", 1),
    ("99999999999999999999999", None),
    ("-0", 0),
    ("+0.9", 0),
    ("1e3", None),
    ("1_000", None),
    ("0x1F", None),
    ("2147483648", None),
    ("3000000000", None),
    ("1,234", None),
    ("abc", None),
    ("NaN", None),
    ("-", None),
    ("", None),
    ("   ", None),
    ("1994年", None),
    ("123人", None),
    ("暂无评分", None),
    (None, None),
]

DOUBLE_CASES = [
    ("7.4", 7.4),
    (" 7.4 ", 7.4),
    ("\t7.4\n", 7.4),
    ("7.4\x7f", 7.4),
    ("7.4 ", 7.4),
    ("-3", -3.0),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("2.5E-1", 0.25),
    ("NaN", math.nan),
    ("Infinity", None),
    ("-Infinity", None),
    ("1.0E10", 1.0e10),
    ("8", 8.0),
    ("", None),
    ("暂无评分", None),
    ("abc", None),
    ("1,5", None),
    (None, None),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_lenient_int(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(INT_CASES)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_int("t").alias("v")).collect()}
    for i, (text, expected) in enumerate(INT_CASES):
        assert got[i] == expected, text


def test_lenient_double(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(DOUBLE_CASES)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_double("t").alias("v")).collect()}
    for i, (text, expected) in enumerate(DOUBLE_CASES):
        assert _same(got[i], expected), text


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_duckdb_int_spelling(text, expected):
    got = duckdb.connect().execute(f"SELECT {duckdb_sql.lenient_int('t')} FROM (SELECT ?::VARCHAR AS t)", [text]).fetchone()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", DOUBLE_CASES)
def test_duckdb_double_spelling(text, expected):
    got = duckdb.connect().execute(f"SELECT {duckdb_sql.lenient_double('t')} FROM (SELECT ?::VARCHAR AS t)", [text]).fetchone()[0]
    assert _same(got, expected)


def test_round_half_up_on_exact_halves(spark):
    from reelsift.functions.rounding import round_half_up

    df = spark.createDataFrame([(8.025,), (1.005,), (2.5,), (float("nan"),), (None,)], "x double")
    got = [r.v for r in df.select(round_half_up(F.col("x"), 2).alias("v")).collect()]
    assert got[:3] == [8.03, 1.01, 2.5]
    assert math.isnan(got[3]) and got[4] is None


# Made-up dirty number text: digits, signs, dots, exponents, blanks, line
# terminators Java's $ would treat specially, letters and CJK characters.
ALPHABET = "0123456789+-.eE x\t\n\r\x7f\u0085 　年NaIf"


def _python_int(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7f]*", text)
    if not m:
        return None
    v = int(m.group(1) + "0" + m.group(2))
    return v if -(2**31) <= v < 2**31 else None


def _python_double(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20\x7f]*", text)
    if m:
        return float(m.group(1))
    if re.fullmatch(r"[\x00-\x20\x7f]*NaN[\x00-\x20\x7f]*", text):
        return math.nan
    return None


def test_lenient_parsing_matches_the_rule_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=200, max_size=200)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        values = values + ["123 ", "7\u0085", " 12\n", "2147483648", "00000000000000000000042", "-.5e3"]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
        rows = df.select("i", lenient_int("t").alias("n"), lenient_double("t").alias("d")).collect()
        for r in rows:
            assert r.n == _python_int(values[r.i]), repr(values[r.i])
            assert _same(r.d, _python_double(values[r.i])), repr(values[r.i])

    check()


def test_means_are_rounded_once(spark):
    from reelsift.operators.grouping import group_stats

    rows = [("under", 8.0249999997), ("half", 8.02), ("half", 8.03), ("half", None), ("none", None), ("nan", float("nan"))]
    found = group_stats(spark.createDataFrame(rows, "k string, x double"), ["k"], {"mean": ("x", 2)}, "n")
    assert "partial_" in found._jdf.queryExecution().executedPlan().toString()
    means = {r.k: r["mean"] for r in found.collect()}
    assert means["under"] == 8.02 and means["half"] == 8.03 and means["none"] is None and means["nan"] != means["nan"]
