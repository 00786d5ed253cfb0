"""Workforce jobs on the small hand-made tables: known answers, orders and one
case per edge-case rule."""

from __future__ import annotations

import datetime as dt

from orgyard.plans import workforce as W

from . import fixtures as fx
from .support import spark_rows

D = dt.date


def _ordered(df):
    return [tuple(r)[1:] for r in df.orderBy("pos").collect()]


def test_payroll_jobs(spark):
    emp, dept = fx.emp(spark), fx.dept(spark)
    assert spark_rows(W.dept_payroll(emp, dept)) == [
        (10, "FINANCE", 7450), (20, "LABS", 9775), (30, "RETAIL", 5700), (40, "LOGISTICS", 0)]
    assert spark_rows(W.dept_payroll_by_name(emp, dept)) == [
        ("FINANCE", 7450), ("LABS", 9775), ("RETAIL", 5700)]
    assert spark_rows(W.dept_headcount_avg(emp, dept)) == [
        ("FINANCE", 2, 3725), ("LABS", 4, 2443), ("RETAIL", 3, 1900)]
    assert spark_rows(W.city_payroll(emp, dept)) == [
        (10, "NORTHPORT", 7450), (20, "EASTVALE", 9775), (30, "NORTHPORT", 5700),
        (40, "WESTBAY", 0)]
    assert spark_rows(W.city_payroll_merged(emp, dept)) == [
        ("EASTVALE", 9775), ("NORTHPORT", 13150), ("WESTBAY", 0)]


def test_earliest_hire_ties_go_to_lowest_empno(spark):
    got = spark_rows(W.dept_earliest_hire(fx.emp(spark), fx.dept(spark)))
    assert got == [("FINANCE", "CLEO", D(1981, 6, 9)), ("LABS", "FAY", D(1980, 12, 17)),
                   ("RETAIL", "GUS", D(1981, 2, 20))]


def test_comparisons(spark):
    emp, dept = fx.emp(spark), fx.dept(spark)
    assert [r[1:] for r in spark_rows(W.earns_more_than_manager(emp))] == [
        ("DEV", 3000, 2, "JUNE", 2975), ("ELI", 3000, 2, "JUNE", 2975)]
    assert sorted(r[1] for r in spark_rows(W.above_average_salary(emp))) == [
        "ADA", "BORIS", "DEV", "ELI", "JUNE"]
    assert spark_rows(W.names_with_prefix(emp, dept)) == [("LABS", "JUNE"), ("RETAIL", "jade")]


def test_rankings_in_order(spark):
    emp = fx.emp(spark)
    assert _ordered(W.top_salaries(emp)) == [("ADA", 5000), ("DEV", 3000), ("ELI", 3000)]
    ten = [("ADA", 5000), ("DEV", 3000), ("ELI", 3000), ("JUNE", 2975), ("BORIS", 2850),
           ("jade", 2650), ("CLEO", 2450), ("GUS", 1900), ("FAY", 800)]
    assert _ordered(W.income_ranking_by_name(emp)) == ten
    assert _ordered(W.income_ranking(emp)) == [(i, n) for n, i in ten]


def test_duplicate_name_latest_empno_wins(spark):
    emp = fx.emp(spark, fx.EMP_ROWS + [(10, "ADA", "CLERK", 4, D(1990, 1, 1), 100, None, 10)])
    assert _ordered(W.top_salaries(emp)) == [("DEV", 3000), ("ELI", 3000), ("JUNE", 2975)]
    by_name = dict(_ordered(W.income_ranking_by_name(emp)))
    assert len(by_name) == 9 and by_name["ADA"] == 100
    assert W.income_ranking(emp).count() == 10


def test_department_without_valid_hire_keeps_a_row(spark):
    rows = fx.EMP_ROWS + [(10, "KAI", "CLERK", 4, None, 100, None, 40),
                          (11, "LEA", "CLERK", 4, D(2020, 1, 1), 100, None, 40)]
    got = spark_rows(W.dept_earliest_hire(fx.emp(spark, rows), fx.dept(spark)))
    assert ("LOGISTICS", None, None) in got


def test_unknown_and_repeated_departments(spark):
    emp = fx.emp(spark, fx.EMP_ROWS + [(10, "JO", "CLERK", 4, D(1990, 1, 1), 700, None, 77)])
    dept = fx.dept(spark, fx.DEPT_ROWS + [(10, "TREASURY", "NORTHPORT")])
    payroll = spark_rows(W.dept_payroll(emp, dept))
    assert (77, None, 700) in payroll and (10, "TREASURY", 7450) in payroll
    assert len(payroll) == 5
    assert (77, None, 700) in spark_rows(W.city_payroll(emp, dept))
    assert ("JO",) not in [(r[1],) for r in spark_rows(W.names_with_prefix(emp, dept))]


def test_sums_do_not_wrap_at_32_bits(spark):
    rows = [r if r[0] not in (1, 4) else r[:5] + (2_000_000_000,) + r[6:] for r in fx.EMP_ROWS]
    got = dict((r[1], r[2]) for r in spark_rows(W.dept_payroll(fx.emp(spark, rows), fx.dept(spark))))
    assert got["FINANCE"] == 4_000_000_000


def test_missing_salary(spark):
    rows = [r if r[0] != 8 else r[:5] + (None,) + r[6:] for r in fx.EMP_ROWS]
    emp = fx.emp(spark, rows)
    assert dict(_ordered(W.income_ranking_by_name(emp)))["GUS"] == 300
    assert ("RETAIL", 3, 2050) in spark_rows(W.dept_headcount_avg(emp, fx.dept(spark)))


def test_payroll_laws(spark, sf01):
    emp = spark.read.parquet(f"{sf01}/emp.parquet")
    dept = spark.read.parquet(f"{sf01}/dept.parquet")
    total = emp.agg({"sal": "sum"}).collect()[0][0]
    assert sum(r[2] for r in spark_rows(W.dept_payroll(emp, dept))) == total
    assert sum(r[1] for r in spark_rows(W.city_payroll_merged(emp, dept))) == total
    again = W.dept_payroll(emp.repartition(3), dept.repartition(5))
    assert spark_rows(again) == spark_rows(W.dept_payroll(emp, dept))
