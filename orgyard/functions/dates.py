"""Column expressions for the day-month-year hire-date text of the reports.

Report text looks like ``09-06月-81``: day, ``-``, month, ``月-``, year.
Reading is lenient: one- or two-digit day and month, out-of-range values roll
over into the next month or year (``31-2月-81`` is 1981-03-03), four-digit
years are literal and two-digit years take the century that puts the date in
the hundred years starting 80 years before a reference date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month and year digits around the separators '-' and '月-'.
DATE_TEXT_PATTERN = r"^([0-9]+)-([0-9]+)月-([0-9]+)$"

# Output layout of report dates: two-digit day, two-digit month, '月',
# two-digit year.
REPORT_DATE_FORMAT = "dd-MM月-yy"

# Two-digit years fall in [as_of - 80 years, as_of + 20 years).
CENTURY_LOOKBACK_YEARS = 80

DEFAULT_AS_OF = dt.date(2016, 1, 1)


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _rolled_date(year: Column, month: Column, day: Column) -> Column:
    """January 1 of ``year`` plus ``month - 1`` months plus ``day - 1`` days,
    or null when the result leaves years 1 to 9999."""
    months = year * 12 + (month - 1)
    y = F.floor(months / 12).cast("int")
    m = (months - y * 12 + 1).cast("int")
    first = F.when((y >= 1) & (y <= 9999), F.make_date(y, m, F.lit(1)))
    shifted = F.date_add(first, (day - 1).cast("int"))
    return F.when(F.year(shifted).between(1, 9999), shifted)


def parse_report_date(c, as_of=DEFAULT_AS_OF) -> Column:
    """Read day-month-year report text as a date; anything else gives null.

    The pattern is matched once per value; its three digit runs are bound as
    the variable of a ``transform`` lambda, so the date arithmetic below refers
    to them without repeating the regular expression.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    runs = F.when(text.rlike(DATE_TEXT_PATTERN),
                  F.array(*[F.regexp_extract(text, DATE_TEXT_PATTERN, i) for i in (1, 2, 3)]))
    ref = _as_date(as_of)
    return F.get(F.transform(F.array(runs), lambda r: _date_from_runs(r, ref)), 0)


def _date_from_runs(runs: Column, ref: Column) -> Column:
    d_txt, m_txt, y_txt = (F.get(runs, i) for i in range(3))
    # Numbers of over nine digits cannot give a date in range; refusing them
    # keeps the arithmetic inside 64 bits.
    small = F.lit(True)
    for run in (d_txt, m_txt, y_txt):
        small = small & (F.length(F.ltrim(run, F.lit("0"))) <= 9)
    day = d_txt.try_cast("bigint")
    month = m_txt.try_cast("bigint")
    year = y_txt.try_cast("bigint")
    window_start = F.add_months(ref, -12 * CENTURY_LOOKBACK_YEARS)
    # Days and months may roll over by many years, so the century depends on them.
    years = year + (month - 1) / 12 + (day - 1) / 365.2425
    century = (F.floor((F.year(window_start) - years) / 100) * 100).cast("bigint")
    tries = [_rolled_date(century + year + 100 * i, month, day) for i in range(3)]
    two_digit = F.coalesce(*[F.when(t >= window_start, t) for t in tries])
    literal = _rolled_date(year, month, day)
    parsed = F.when(F.length(y_txt) == 2, two_digit).otherwise(literal)
    return F.when(runs.isNotNull() & small, parsed)


def format_report_date(c) -> Column:
    """Render a date as report text, zero-padded: 1981-06-09 -> '09-06月-81'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, REPORT_DATE_FORMAT)
