"""Lenient day-month-year reading agrees with a direct statement of the rule
on random texts, including roll-overs and one- to four-digit fields."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from orgyard.functions.dates import format_report_date, parse_report_date

AS_OF = dt.date(2016, 1, 1)


def _roll(year: int, month: int, day: int):
    months = year * 12 + (month - 1)
    y, m = divmod(months, 12)
    if not 1 <= y <= 9999:
        return None
    try:
        out = dt.date(y, m + 1, 1) + dt.timedelta(days=day - 1)
    except OverflowError:
        return None
    return out


def expected(d_txt: str, m_txt: str, y_txt: str):
    d, m, y = int(d_txt), int(m_txt), int(y_txt)
    if len(y_txt) != 2:
        return _roll(y, m, d)
    start, end = (AS_OF.replace(year=AS_OF.year + n) for n in (-80, 20))
    found = [_roll(century + y, m, d) for century in range(0, 2100, 100)]
    return next(x for x in found if x and start <= x < end)


def test_long_digit_runs_and_far_roll_overs(spark):
    """Expected dates worked out by hand."""
    cases = {"0000000002-04月-1981": dt.date(1981, 4, 2), "01-600月-90": dt.date(1939, 12, 1),
             "02-4月-81": dt.date(1981, 4, 2), "31-2月-81": dt.date(1981, 3, 3), "1-1月-35": dt.date(2035, 1, 1)}
    got = spark.createDataFrame([(c,) for c in cases], "s string").select("s", parse_report_date("s", AS_OF).alias("d"))
    assert {r.s: r.d for r in got.collect()} == cases


digits = st.integers(min_value=0, max_value=99)
texts = st.tuples(
    st.one_of(digits.map(str), digits.map(lambda x: f"{x:02d}"), st.just("400")),
    st.one_of(st.integers(0, 30).map(str), st.integers(0, 30).map(lambda x: f"{x:02d}")),
    st.one_of(digits.map(lambda x: f"{x:02d}"), st.integers(1000, 2100).map(str),
              st.integers(0, 9).map(str)))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_reading_matches_rule(spark, cases):
    rows = [(f"{d}-{m}月-{y}",) for d, m, y in cases]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_report_date("s", AS_OF)).collect()]
    assert got == [expected(d, m, y) for d, m, y in cases]


def test_round_trip_of_report_text(spark):
    days = [(dt.date(1936, 1, 1) + dt.timedelta(days=37 * i),) for i in range(900)]
    df = spark.createDataFrame(days, "d date")
    back = df.select("d", parse_report_date(format_report_date("d"), AS_OF).alias("r"))
    assert all(r.d == r.r for r in back.collect())
