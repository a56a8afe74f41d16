"""Column expressions against plain-Python versions on generated values,
each batch checked in one Spark job."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.columns import is_finite, is_non_finite, parse_month, recode_cost_center, rounded_percent

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_month(text):
    if text is None or not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", text) or text[:4] == "0000":
        return None
    return dt.date(int(text[:4]), int(text[4:]), 1)


month_texts = st.one_of(
    st.none(),
    st.from_regex(r"20[0-9]{2}(0[0-9]|1[0-5])", fullmatch=True),
    st.text(alphabet="0123456789 -/\n", max_size=8),
    st.sampled_from(["000001", "000112", "999912", "202600", "202613"]),
)


@SETTINGS
@given(st.lists(month_texts, min_size=1, max_size=60))
def test_parse_month(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_month("t")).collect()]
    assert got == [expected_month(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(0, 10**6)), min_size=1, max_size=60))
def test_rounded_percent(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_percent("n", "d", 2)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            want = (Decimal(abs(n)) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == float(want if n >= 0 else -want)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["P1", "P2", "C1"])), st.one_of(st.none(), st.sampled_from(["P1", "P2"]))), min_size=1, max_size=40))
def test_recode_cost_center(spark, pairs):
    df = spark.createDataFrame(pairs, "e string, p string")
    got = [r[0] for r in df.select(recode_cost_center("e", "p")).collect()]
    assert got == [("NCC" if e is not None and e == p else e) for e, p in pairs]


amounts = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=60))
def test_finiteness(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r[0], r[1]) for r in df.select(is_finite("v"), is_non_finite("v")).collect()]
    for v, (fin, non) in zip(values, got):
        assert fin == (v is not None and math.isfinite(v))
        assert non == (v is not None and not math.isfinite(v))


def java_double(text):
    """What the file reader makes of an amount field, written out in Python
    for the test: the three special spellings, else a Java double literal
    with surrounding control characters and spaces trimmed."""
    if text in ("NaN",):
        return "nan"
    if text == "Inf":
        return math.inf
    if text == "-Inf":
        return -math.inf
    t = text.strip("".join(chr(i) for i in range(33)))
    m = re.fullmatch(r"([+-]?)(NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)", t)
    if not m:
        return None
    body = m.group(2)
    if body == "NaN":
        return "nan"
    if body == "Infinity":
        return -math.inf if m.group(1) == "-" else math.inf
    return float(m.group(1) + body.rstrip("fFdD"))


amount_texts = st.one_of(
    st.sampled_from(["NaN", "Inf", "-Inf", "inf", " Inf", "Infinity", "-Infinity", "1,5", " 4 ", "1e3", "2.5d", ".5", "5.", "+7", "-0"]),
    st.from_regex(r" ?-?[0-9]{1,6}(\.[0-9]{1,3})?(e[0-9])? ?", fullmatch=True),
)
