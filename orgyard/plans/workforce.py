"""Payroll, headcount, hiring and salary-comparison jobs over emp and dept.

Shared rules:

* every employee row counts, repeated rows included, unless a job collapses
  rows on purpose;
* text is trimmed of leading and trailing white space and then compared
  exactly (case-sensitive, no Unicode normalisation);
* the department list is first reduced to one row per id
  (:func:`orgyard.operators.relational.dept_current`);
* sums are 64-bit and never wrap; a mean is the sum of non-null salaries
  divided by their count, truncated toward zero.

Plans aggregate employees per department id before touching the department
list, so joins see one row per id instead of one per employee, and the small
department list is broadcast only after its size has been checked.

Each job ``name(...)`` works on DataFrames; ``name_job(spark, folder)`` reads
the tables from a folder of Parquet files and runs it.  ``NAME_SQL`` constants
state the same result in plain SQL over tables named ``emp`` and ``dept``;
the test-suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgyard.functions.dates import DEFAULT_AS_OF, format_report_date
from orgyard.functions.text import blank_to_null, trimmed, upper_prefix_match
from orgyard.operators.ordering import with_group_rank, with_position
from orgyard.operators.relational import (dept_current,
                                          join_dept, tagged_union, total_income,
                                          truncated_div)
from orgyard.sources.tables import read_dept, read_emp

# Leading SQL shared by the reference statements: the department list reduced
# to one row per id, greatest trimmed (dname, loc) first, nulls lowest.
DEPT_CURRENT_SQL = """
SELECT deptno, dname, loc FROM (
  SELECT deptno, trim(dname) AS dname, trim(loc) AS loc,
         row_number() OVER (PARTITION BY deptno
                            ORDER BY trim(dname) DESC NULLS LAST,
                                     trim(loc) DESC NULLS LAST) AS rn
  FROM dept) WHERE rn = 1
"""


def _as_of(as_of) -> dt.date:
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def _per_dept_id(emp: DataFrame, as_of=None) -> DataFrame:
    """Employees aggregated per department id (partial aggregation happens
    map-side, so a hot department costs one row per task)."""
    aggs = [F.count(F.lit(1)).alias("headcount"),
            F.sum("sal").alias("total_sal"),
            F.count("sal").alias("sal_count")]
    if as_of is not None:
        aggs.append(F.min(F.when(F.col("hiredate") <= F.lit(_as_of(as_of)),
                                 F.col("hiredate"))).alias("earliest_hire"))
    return emp.groupBy("deptno").agg(*aggs)


# ---------------------------------------------------------------- dept_current

def dept_current_job(spark: SparkSession, folder: str) -> DataFrame:
    """One department row per id when the department list repeats an id."""
    return dept_current(read_dept(spark, folder))


DEPT_CURRENT_RESULT_SQL = DEPT_CURRENT_SQL


# ---------------------------------------------------------------- dept_payroll

def dept_payroll(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per department id.

    Keeps departments without employees (total 0) and ids that only occur in
    emp (name null), plus one row for a null id.  The full outer join runs on
    one aggregated row per id on each side.
    """
    per_id = _per_dept_id(emp).select("deptno", "total_sal")
    out = per_id.join(dept_current(dept), "deptno", "full")
    return out.select("deptno", "dname",
                      F.coalesce("total_sal", F.lit(0).cast("bigint")).alias("total_sal"))


def dept_payroll_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_payroll(read_emp(spark, folder), read_dept(spark, folder))


DEPT_PAYROLL_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
e AS (SELECT deptno, sum(sal) AS total_sal FROM emp GROUP BY deptno)
SELECT coalesce(e.deptno, d.deptno) AS deptno, d.dname,
       CAST(coalesce(e.total_sal, 0) AS BIGINT) AS total_sal
FROM e FULL OUTER JOIN d ON e.deptno = d.deptno
"""


# --------------------------------------------------------- dept_payroll_by_name

def _per_dept_joined(emp: DataFrame, dept: DataFrame, as_of=None) -> DataFrame:
    """Per-id aggregates joined to the reduced department list (inner)."""
    return join_dept(_per_dept_id(emp, as_of), dept, "inner")


def dept_payroll_by_name(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per department name over employees of known departments;
    ids sharing a name merge into one row."""
    j = _per_dept_joined(emp, dept)
    return j.groupBy("dname").agg(F.sum("total_sal").alias("total_sal"))


def dept_payroll_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_payroll_by_name(read_emp(spark, folder), read_dept(spark, folder))


DEPT_PAYROLL_BY_NAME_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT d.dname, CAST(sum(e.sal) AS BIGINT) AS total_sal
FROM emp e JOIN d ON e.deptno = d.deptno
GROUP BY d.dname
"""


# ----------------------------------------------------------- dept_headcount_avg

def dept_headcount_avg(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Headcount and truncated mean salary per department name."""
    j = _per_dept_joined(emp, dept)
    g = j.groupBy("dname").agg(F.sum("headcount").alias("headcount"),
                               F.sum("total_sal").alias("total_sal"),
                               F.sum("sal_count").alias("sal_count"))
    return g.select("dname", "headcount",
                    truncated_div("total_sal", "sal_count").alias("avg_sal"))


def dept_headcount_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_headcount_avg(read_emp(spark, folder), read_dept(spark, folder))


DEPT_HEADCOUNT_AVG_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT d.dname, count(*) AS headcount,
       CASE WHEN count(e.sal) > 0
            THEN CAST(trunc(CAST(sum(e.sal) AS HUGEINT) / count(e.sal)) AS BIGINT) END AS avg_sal
FROM emp e JOIN d ON e.deptno = d.deptno
GROUP BY d.dname
"""


def dept_headcount_avg_report(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """The headcount-and-mean result as report lines:
    ``<dname>\\temps:=<headcount>  avgSalary:=<avg_sal>.0``."""
    r = dept_headcount_avg(emp, dept)
    avg_text = F.coalesce(F.concat(F.col("avg_sal").cast("string"), F.lit(".0")),
                          F.lit("null"))
    line = F.concat(F.coalesce(F.col("dname"), F.lit("null")), F.lit("\temps:="),
                    F.col("headcount").cast("string"), F.lit("  avgSalary:="), avg_text)
    return r.select(line.alias("line"))


def dept_headcount_avg_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_headcount_avg_report(read_emp(spark, folder), read_dept(spark, folder))


DEPT_HEADCOUNT_AVG_REPORT_SQL = f"""
WITH r AS ({DEPT_HEADCOUNT_AVG_SQL})
SELECT coalesce(dname, 'null') || chr(9) || 'emps:=' || CAST(headcount AS VARCHAR)
       || '  avgSalary:=' || coalesce(CAST(avg_sal AS VARCHAR) || '.0', 'null') AS line
FROM r
"""


# ----------------------------------------------------------- dept_earliest_hire

def _earliest(rows: DataFrame, group: str, as_of) -> DataFrame:
    """Per ``group`` the least hire date on or before ``as_of``; ties go to the
    lowest empno, then the least trimmed name.  Groups without such a row keep
    a row with null name and date."""
    cand = F.when(F.col("hiredate") <= F.lit(_as_of(as_of)),
                  F.struct(F.col("hiredate"), F.col("empno"), trimmed("ename").alias("ename")))
    g = rows.groupBy(group).agg(F.min(cand).alias("_best"))
    return g.select(group, F.col("_best.ename").alias("ename"),
                    F.col("_best.hiredate").alias("hiredate"))


def dept_earliest_hire(emp: DataFrame, dept: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per department name, the earliest-hired employee up to ``as_of``."""
    return _earliest(join_dept(emp, dept), "dname", as_of)


def dept_earliest_hire_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_earliest_hire(read_emp(spark, folder), read_dept(spark, folder))


DEPT_EARLIEST_HIRE_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
j AS (SELECT d.dname, e.empno, trim(e.ename) AS ename, e.hiredate
      FROM emp e JOIN d ON e.deptno = d.deptno),
best AS (SELECT dname, ename, hiredate FROM (
           SELECT *, row_number() OVER (PARTITION BY dname
                                        ORDER BY hiredate, empno, ename) AS rn
           FROM j WHERE hiredate <= DATE '2016-01-01') WHERE rn = 1)
SELECT g.dname, b.ename, b.hiredate
FROM (SELECT DISTINCT dname FROM j) g LEFT JOIN best b ON g.dname IS NOT DISTINCT FROM b.dname
"""


def earliest_hire_per_city(emp: DataFrame, dept: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city, the earliest-hired employee up to ``as_of``."""
    return _earliest(join_dept(emp, dept), "loc", as_of)


def earliest_hire_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return earliest_hire_per_city(read_emp(spark, folder), read_dept(spark, folder))


EARLIEST_HIRE_PER_CITY_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
j AS (SELECT d.loc, e.empno, trim(e.ename) AS ename, e.hiredate
      FROM emp e JOIN d ON e.deptno = d.deptno),
best AS (SELECT loc, ename, hiredate FROM (
           SELECT *, row_number() OVER (PARTITION BY loc
                                        ORDER BY hiredate, empno, ename) AS rn
           FROM j WHERE hiredate <= DATE '2016-01-01') WHERE rn = 1)
SELECT g.loc, b.ename, b.hiredate
FROM (SELECT DISTINCT loc FROM j) g LEFT JOIN best b ON g.loc IS NOT DISTINCT FROM b.loc
"""


# ---------------------------------------------------------------- city payroll

def city_payroll(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per department id labelled with its city; two departments
    in one city stay separate rows."""
    per_id = _per_dept_id(emp).select("deptno", "total_sal")
    out = per_id.join(dept_current(dept), "deptno", "full")
    return out.select("deptno", "loc",
                      F.coalesce("total_sal", F.lit(0).cast("bigint")).alias("total_sal"))


def city_payroll_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_payroll(read_emp(spark, folder), read_dept(spark, folder))


CITY_PAYROLL_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
e AS (SELECT deptno, sum(sal) AS total_sal FROM emp GROUP BY deptno)
SELECT coalesce(e.deptno, d.deptno) AS deptno, d.loc,
       CAST(coalesce(e.total_sal, 0) AS BIGINT) AS total_sal
FROM e FULL OUTER JOIN d ON e.deptno = d.deptno
"""


def city_payroll_merged(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per city over all departments located there; ids without
    a city (unknown, null or city-less departments) form the null row."""
    return (city_payroll(emp, dept).groupBy("loc")
            .agg(F.sum("total_sal").alias("total_sal")))


def city_payroll_merged_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_payroll_merged(read_emp(spark, folder), read_dept(spark, folder))


CITY_PAYROLL_MERGED_SQL = f"""
WITH c AS ({CITY_PAYROLL_SQL})
SELECT loc, CAST(sum(total_sal) AS BIGINT) AS total_sal FROM c GROUP BY loc
"""


def city_headcount_avg(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Headcount, payroll and truncated mean salary per city (known
    departments only; city-less departments form the null row)."""
    j = _per_dept_joined(emp, dept)
    g = j.groupBy("loc").agg(F.sum("headcount").alias("headcount"),
                             F.sum("total_sal").alias("total_sal"),
                             F.sum("sal_count").alias("sal_count"))
    return g.select("loc", "headcount", "total_sal",
                    truncated_div("total_sal", "sal_count").alias("avg_sal"))


def city_headcount_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_headcount_avg(read_emp(spark, folder), read_dept(spark, folder))


CITY_HEADCOUNT_AVG_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT d.loc, count(*) AS headcount, CAST(sum(e.sal) AS BIGINT) AS total_sal,
       CASE WHEN count(e.sal) > 0
            THEN CAST(trunc(CAST(sum(e.sal) AS HUGEINT) / count(e.sal)) AS BIGINT) END AS avg_sal
FROM emp e JOIN d ON e.deptno = d.deptno
GROUP BY d.loc
"""


# ----------------------------------------------------------------- dept_summary

def dept_summary(emp: DataFrame, dept: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per department id (either table, plus null) with name, city,
    headcount, payroll, truncated mean and earliest hire up to ``as_of``."""
    per_id = _per_dept_id(emp, as_of)
    out = per_id.join(dept_current(dept), "deptno", "full")
    return out.select(
        "deptno", "dname", "loc",
        F.coalesce("headcount", F.lit(0).cast("bigint")).alias("headcount"),
        F.coalesce("total_sal", F.lit(0).cast("bigint")).alias("total_sal"),
        truncated_div("total_sal", "sal_count").alias("avg_sal"),
        "earliest_hire")


def dept_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_summary(read_emp(spark, folder), read_dept(spark, folder))


DEPT_SUMMARY_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
e AS (SELECT deptno, count(*) AS headcount, sum(sal) AS total_sal, count(sal) AS sal_count,
             min(CASE WHEN hiredate <= DATE '2016-01-01' THEN hiredate END) AS earliest_hire
      FROM emp GROUP BY deptno)
SELECT coalesce(e.deptno, d.deptno) AS deptno, d.dname, d.loc,
       coalesce(e.headcount, 0) AS headcount,
       CAST(coalesce(e.total_sal, 0) AS BIGINT) AS total_sal,
       CASE WHEN e.sal_count > 0 THEN CAST(trunc(e.total_sal / e.sal_count) AS BIGINT) END AS avg_sal,
       e.earliest_hire
FROM e FULL OUTER JOIN d ON e.deptno = d.deptno
"""


# ------------------------------------------------------------------ job_payroll

def job_payroll(emp: DataFrame) -> DataFrame:
    """Headcount, payroll and truncated mean salary per trimmed job title;
    null or blank titles form one null row."""
    g = (emp.groupBy(blank_to_null("job").alias("job"))
         .agg(F.count(F.lit(1)).alias("headcount"), F.sum("sal").alias("total_sal"),
              F.count("sal").alias("sal_count")))
    return g.select("job", "headcount", "total_sal",
                    truncated_div("total_sal", "sal_count").alias("avg_sal"))


def job_payroll_job(spark: SparkSession, folder: str) -> DataFrame:
    return job_payroll(read_emp(spark, folder))


JOB_PAYROLL_SQL = """
SELECT CASE WHEN trim(job) = '' THEN NULL ELSE trim(job) END AS job,
       count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal,
       CASE WHEN count(sal) > 0 THEN CAST(trunc(sum(sal) / count(sal)) AS BIGINT) END AS avg_sal
FROM emp GROUP BY 1
"""


# ------------------------------------------------------ salary-comparison jobs

def company_salary_stats(emp: DataFrame) -> DataFrame:
    """Company-wide salary total, salary count, headcount and truncated mean
    in exactly one row."""
    g = emp.agg(F.sum("sal").alias("total_sal"), F.count("sal").alias("sal_count"),
                F.count(F.lit(1)).alias("headcount"))
    return g.select("total_sal", "sal_count", "headcount",
                    truncated_div("total_sal", "sal_count").alias("avg_sal"))


def company_salary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_salary_stats(read_emp(spark, folder))


COMPANY_SALARY_STATS_SQL = """
SELECT CAST(sum(sal) AS BIGINT) AS total_sal, count(sal) AS sal_count, count(*) AS headcount,
       CASE WHEN count(sal) > 0 THEN CAST(trunc(sum(sal) / count(sal)) AS BIGINT) END AS avg_sal
FROM emp
"""


def above_average_salary(emp: DataFrame) -> DataFrame:
    """Employee rows paid strictly more than the company's truncated mean.

    The mean is an uncorrelated scalar subquery: Spark computes it once and
    filters every row against it, with no join or single-task step.
    """
    mean = company_salary_stats(emp).select("avg_sal").scalar()
    return (emp.where(F.col("sal") > mean)
            .select("empno", trimmed("ename").alias("ename"), "sal"))


def above_average_salary_job(spark: SparkSession, folder: str) -> DataFrame:
    return above_average_salary(read_emp(spark, folder))


ABOVE_AVERAGE_SALARY_SQL = """
SELECT empno, trim(ename) AS ename, sal FROM emp
WHERE sal > (SELECT trunc(sum(sal) / count(sal)) FROM emp)
"""


def above_dept_average_salary(emp: DataFrame) -> DataFrame:
    """Employee rows paid strictly more than the truncated mean of their own
    department id.  The per-id means (one row per id) are joined back."""
    means = (emp.where(F.col("deptno").isNotNull()).groupBy("deptno")
             .agg(F.sum("sal").alias("_t"), F.count("sal").alias("_n"))
             .select("deptno", truncated_div("_t", "_n").alias("dept_avg")))
    # One row per department id; adaptive execution broadcasts it from its
    # measured size.
    j = emp.join(means, "deptno", "inner")
    return (j.where(F.col("sal") > F.col("dept_avg"))
            .select("empno", trimmed("ename").alias("ename"), "deptno", "sal", "dept_avg"))


def above_dept_average_salary_job(spark: SparkSession, folder: str) -> DataFrame:
    return above_dept_average_salary(read_emp(spark, folder))


ABOVE_DEPT_AVERAGE_SALARY_SQL = """
WITH m AS (SELECT deptno, CAST(trunc(sum(sal) / count(sal)) AS BIGINT) AS dept_avg
           FROM emp WHERE deptno IS NOT NULL GROUP BY deptno HAVING count(sal) > 0)
SELECT e.empno, trim(e.ename) AS ename, e.deptno, e.sal, m.dept_avg
FROM emp e JOIN m ON e.deptno = m.deptno WHERE e.sal > m.dept_avg
"""


def earns_more_than_manager(emp: DataFrame) -> DataFrame:
    """Every pair of rows (employee, manager row) where the manager row's
    empno is the employee's mgr and the employee earns strictly more.

    A shuffle equi-join on the manager id with a residual ``>`` predicate;
    repeated rows on either side repeat the output.
    """
    e = emp.where(F.col("mgr").isNotNull() & F.col("sal").isNotNull()).alias("e")
    m = (emp.where(F.col("sal").isNotNull())
         .select(F.col("empno").alias("m_empno"), trimmed("ename").alias("mgr_name"),
                 F.col("sal").alias("mgr_sal")))
    j = e.join(m, (F.col("e.mgr") == F.col("m_empno")) & (F.col("e.sal") > F.col("mgr_sal")))
    return j.select("e.empno", trimmed("e.ename").alias("ename"), "e.sal", "e.mgr",
                    "mgr_name", "mgr_sal")


def earns_more_than_manager_job(spark: SparkSession, folder: str) -> DataFrame:
    return earns_more_than_manager(read_emp(spark, folder))


EARNS_MORE_THAN_MANAGER_SQL = """
SELECT e.empno, trim(e.ename) AS ename, e.sal, e.mgr, trim(m.ename) AS mgr_name, m.sal AS mgr_sal
FROM emp e JOIN emp m ON e.mgr = m.empno AND e.sal > m.sal
"""


def earns_more_than_manager_report(emp: DataFrame) -> DataFrame:
    """The out-earning-manager pairs as report lines."""
    r = earns_more_than_manager(emp)
    line = F.concat(F.lit("empName: "), F.coalesce(F.col("ename"), F.lit("null")),
                    F.lit(" empSalary: "), F.col("sal").cast("string"),
                    F.lit("\tmagrName: "), F.coalesce(F.col("mgr_name"), F.lit("null")),
                    F.lit(" magrSalary: "), F.col("mgr_sal").cast("string"))
    return r.select(line.alias("line"))


def earns_more_than_manager_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return earns_more_than_manager_report(read_emp(spark, folder))


EARNS_MORE_THAN_MANAGER_REPORT_SQL = f"""
WITH r AS ({EARNS_MORE_THAN_MANAGER_SQL})
SELECT 'empName: ' || coalesce(ename, 'null') || ' empSalary: ' || CAST(sal AS VARCHAR)
       || chr(9) || 'magrName: ' || coalesce(mgr_name, 'null') || ' magrSalary: '
       || CAST(mgr_sal AS VARCHAR) AS line
FROM r
"""


# --------------------------------------------------------------- name prefixes

def names_with_prefix(emp: DataFrame, dept: DataFrame, prefix: str = "J") -> DataFrame:
    """Employee rows whose trimmed name starts with ``prefix`` ignoring case
    (full Unicode upper-casing), with their department name.  The filter runs
    before the broadcast join."""
    hits = emp.where(upper_prefix_match("ename", prefix))
    j = join_dept(hits, dept)
    return j.select("dname", trimmed("ename").alias("ename"))


def names_with_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    return names_with_prefix(read_emp(spark, folder), read_dept(spark, folder))


# DuckDB's upper() keeps U+01F0 (j with caron) unchanged, while its full
# upper-case form is 'J' followed by a combining caron; the statement spells
# that one mapping out.
NAMES_WITH_PREFIX_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT d.dname, trim(e.ename) AS ename
FROM emp e JOIN d ON e.deptno = d.deptno
WHERE starts_with(upper(replace(trim(e.ename), 'ǰ', 'J̌')), 'J')
"""


def prefix_counts_per_dept(emp: DataFrame, dept: DataFrame, prefix: str = "J") -> DataFrame:
    """Per department name, rows whose name has ``prefix`` and all rows."""
    flagged = emp.select("deptno", upper_prefix_match("ename", prefix).cast("int").alias("_hit"))
    per_id = flagged.groupBy("deptno").agg(F.sum("_hit").alias("matches"),
                                           F.count(F.lit(1)).alias("headcount"))
    j = join_dept(per_id, dept)
    return j.groupBy("dname").agg(F.sum("matches").cast("bigint").alias("matches"),
                                  F.sum("headcount").alias("headcount"))


def prefix_counts_per_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_counts_per_dept(read_emp(spark, folder), read_dept(spark, folder))


PREFIX_COUNTS_PER_DEPT_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT d.dname,
       count(*) FILTER (WHERE starts_with(upper(replace(trim(e.ename), 'ǰ', 'J̌')), 'J')) AS matches,
       count(*) AS headcount
FROM emp e JOIN d ON e.deptno = d.deptno
GROUP BY d.dname
"""


# -------------------------------------------------------------------- rankings

def _collapse_by_name(emp: DataFrame, measure) -> DataFrame:
    """One row per trimmed name: the row with the highest empno, and among
    those the highest ``measure``.  Rows without a name are ignored."""
    named = emp.where(F.col("ename").isNotNull())
    best = F.max(F.struct(F.col("empno"), measure.alias("m")))
    g = named.groupBy(trimmed("ename").alias("ename")).agg(best.alias("_b"))
    return g.select("ename", F.col("_b.m").alias("m"))


def top_salaries(emp: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest salaries, one per distinct name, by salary descending
    then name.  Planned as a take-ordered top-k (each task keeps ``k`` rows)."""
    rows = emp.where(F.col("ename").isNotNull() & F.col("sal").isNotNull())
    named = _collapse_by_name(rows, F.col("sal")).withColumnRenamed("m", "sal")
    top = named.orderBy(F.desc("sal"), F.asc("ename")).limit(k)
    w = Window.orderBy(F.desc("sal"), F.asc("ename"))
    # The window only sees the k rows left after the limit.
    return top.select(F.row_number().over(w).alias("pos"), "ename", "sal")


def top_salaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_salaries(read_emp(spark, folder))


TOP_SALARIES_SQL = """
WITH r AS (SELECT trim(ename) AS ename, sal, empno FROM emp
           WHERE ename IS NOT NULL AND sal IS NOT NULL),
b AS (SELECT ename, sal FROM (
        SELECT *, row_number() OVER (PARTITION BY ename ORDER BY empno DESC, sal DESC) AS rn
        FROM r) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY sal DESC, ename) AS INTEGER) AS pos, ename, sal
FROM b ORDER BY sal DESC, ename LIMIT 3
"""


def income_ranking_by_name(emp: DataFrame) -> DataFrame:
    """Total income ranking with one row per distinct trimmed name."""
    named = _collapse_by_name(emp, total_income()).withColumnRenamed("m", "income")
    ranked = with_position(named, [F.desc("income"), F.asc("ename")])
    return ranked.select("pos", "ename", "income")


def income_ranking_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_ranking_by_name(read_emp(spark, folder))


INCOME_RANKING_BY_NAME_SQL = """
WITH r AS (SELECT trim(ename) AS ename, empno, coalesce(sal, 0) + coalesce(comm, 0) AS income
           FROM emp WHERE ename IS NOT NULL),
b AS (SELECT ename, income FROM (
        SELECT *, row_number() OVER (PARTITION BY ename ORDER BY empno DESC, income DESC) AS rn
        FROM r) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY income DESC, ename) AS pos, ename, income FROM b
"""


def income_ranking(emp: DataFrame) -> DataFrame:
    """Total income ranking of every employee row (income first, then name
    with a null name before all others)."""
    rows = emp.select(total_income().alias("income"), trimmed("ename").alias("ename"))
    ranked = with_position(rows, [F.desc("income"), F.asc_nulls_first("ename")])
    return ranked.select("pos", "income", "ename")


def income_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_ranking(read_emp(spark, folder))


INCOME_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(sal, 0) + coalesce(comm, 0) DESC,
                                   trim(ename) ASC NULLS FIRST) AS pos,
       coalesce(sal, 0) + coalesce(comm, 0) AS income, trim(ename) AS ename
FROM emp
"""


def top_salaries_per_dept(emp: DataFrame, dept: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employee rows per department name.

    A ``row_number() <= k`` window, which Spark plans with a partial
    per-task group limit before the shuffle, so a large department sends
    only ``k`` rows per task.
    """
    j = join_dept(emp.where(F.col("sal").isNotNull()), dept)
    rows = j.select("dname", "empno", trimmed("ename").alias("ename"), "sal")
    w = Window.partitionBy("dname").orderBy(F.desc("sal"), F.asc_nulls_last("ename"),
                                            F.asc("empno"))
    ranked = rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select("dname", "pos", "empno", "ename", "sal")


def top_salaries_per_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_salaries_per_dept(read_emp(spark, folder), read_dept(spark, folder))


TOP_SALARIES_PER_DEPT_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
r AS (SELECT d.dname, e.empno, trim(e.ename) AS ename, e.sal,
             CAST(row_number() OVER (PARTITION BY d.dname
                                ORDER BY e.sal DESC, trim(e.ename) ASC NULLS LAST, e.empno) AS INTEGER) AS pos
      FROM emp e JOIN d ON e.deptno = d.deptno WHERE e.sal IS NOT NULL)
SELECT dname, pos, empno, ename, sal FROM r WHERE pos <= 3
"""


def income_rank_within_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Each employee row's competition rank of income inside its department
    name (1 plus the number of rows with strictly greater income)."""
    j = join_dept(emp, dept)
    rows = j.select("empno", "dname", total_income().alias("income"))
    ranked = with_group_rank(rows, ["dname"], [F.desc("income")], ["income"], "income_rank")
    return ranked.select("empno", "dname", "income", "income_rank")


def income_rank_within_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_rank_within_dept(read_emp(spark, folder), read_dept(spark, folder))


INCOME_RANK_WITHIN_DEPT_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT e.empno, d.dname, coalesce(e.sal, 0) + coalesce(e.comm, 0) AS income,
       rank() OVER (PARTITION BY d.dname
                    ORDER BY coalesce(e.sal, 0) + coalesce(e.comm, 0) DESC) AS income_rank
FROM emp e JOIN d ON e.deptno = d.deptno
"""


# ---------------------------------------------------------- per-row transforms

def emp_total_income(emp: DataFrame) -> DataFrame:
    """Each row's salary plus commission, a missing part counting as zero."""
    return emp.select("empno", trimmed("ename").alias("ename"), total_income().alias("income"))


def emp_total_income_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_total_income(read_emp(spark, folder))


EMP_TOTAL_INCOME_SQL = """
SELECT empno, trim(ename) AS ename, coalesce(sal, 0) + coalesce(comm, 0) AS income FROM emp
"""


def emp_trimmed(emp: DataFrame) -> DataFrame:
    """Employee rows with name and job trimmed, blank text turned into null."""
    return emp.select("empno", blank_to_null("ename").alias("ename"),
                      blank_to_null("job").alias("job"), "mgr", "hiredate", "sal",
                      "comm", "deptno")


def emp_trimmed_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_trimmed(read_emp(spark, folder))


EMP_TRIMMED_SQL = """
SELECT empno, nullif(trim(ename), '') AS ename, nullif(trim(job), '') AS job,
       mgr, hiredate, sal, comm, deptno FROM emp
"""


def emp_dedup(emp: DataFrame) -> DataFrame:
    """Employee rows with exact repeats removed (all eight columns compared,
    nulls equal to nulls)."""
    return emp.dropDuplicates()


def emp_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_dedup(read_emp(spark, folder))


EMP_DEDUP_SQL = "SELECT DISTINCT * FROM emp"


def emp_by_name(emp: DataFrame) -> DataFrame:
    """One row per distinct trimmed name: highest empno, then highest salary,
    then highest commission (nulls lowest)."""
    best = F.max(F.struct("empno", "sal", "comm"))
    g = (emp.where(F.col("ename").isNotNull())
         .groupBy(trimmed("ename").alias("ename")).agg(best.alias("_b")))
    return g.select("ename", "_b.empno", "_b.sal", "_b.comm")


def emp_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_by_name(read_emp(spark, folder))


EMP_BY_NAME_SQL = """
SELECT ename, empno, sal, comm FROM (
  SELECT trim(ename) AS ename, empno, sal, comm,
         row_number() OVER (PARTITION BY trim(ename)
                            ORDER BY empno DESC, sal DESC NULLS LAST, comm DESC NULLS LAST) AS rn
  FROM emp WHERE ename IS NOT NULL) WHERE rn = 1
"""


def emp_unknown_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Employee rows whose department id is null or not in the list."""
    ids = dept.select("deptno").distinct()
    miss = emp.join(ids, "deptno", "left_anti")
    return miss.select("empno", trimmed("ename").alias("ename"), "deptno")


def emp_unknown_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_unknown_dept(read_emp(spark, folder), read_dept(spark, folder))


EMP_UNKNOWN_DEPT_SQL = """
SELECT empno, trim(ename) AS ename, deptno FROM emp e
WHERE e.deptno IS NULL OR NOT EXISTS (SELECT 1 FROM dept d WHERE d.deptno = e.deptno)
"""


# ------------------------------------------------------------- calendar, shares

def hires_per_year(emp: DataFrame) -> DataFrame:
    """Employee rows hired per calendar year (null dates left out)."""
    return (emp.where(F.col("hiredate").isNotNull())
            .groupBy(F.year("hiredate").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("hires")))


def hires_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return hires_per_year(read_emp(spark, folder))


HIRES_PER_YEAR_SQL = """
SELECT CAST(year(hiredate) AS INTEGER) AS hire_year, count(*) AS hires
FROM emp WHERE hiredate IS NOT NULL GROUP BY 1
"""


def dept_payroll_by_hire_year(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Headcount and payroll per department id and calendar hire year.

    One row per (deptno, hire_year) among employee rows, repeats included;
    rows without a hire date form the null year.  ``dname`` comes from the
    reduced department list (null for unknown ids); ``total_sal`` is the
    64-bit sum of non-null salaries (null when none).  Rows are aggregated
    first, then joined to the department list.
    """
    g = (emp.groupBy("deptno", F.year("hiredate").alias("hire_year"))
         .agg(F.count(F.lit(1)).alias("headcount"), F.sum("sal").alias("total_sal")))
    j = join_dept(g, dept, "left")
    return j.select("deptno", "dname", "hire_year", "headcount", "total_sal")


def dept_payroll_by_hire_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_payroll_by_hire_year(read_emp(spark, folder), read_dept(spark, folder))


DEPT_PAYROLL_BY_HIRE_YEAR_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL})
SELECT e.deptno, d.dname, CAST(year(e.hiredate) AS INTEGER) AS hire_year,
       count(*) AS headcount, CAST(sum(e.sal) AS BIGINT) AS total_sal
FROM emp e LEFT JOIN d ON e.deptno = d.deptno
GROUP BY e.deptno, d.dname, year(e.hiredate)
"""


def payroll_share_by_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Each department name's payroll and its share of the whole company's
    payroll (unknown departments included in the whole)."""
    company = emp.agg(F.sum("sal").alias("_all")).select("_all").scalar()
    by_name = dept_payroll_by_name(emp, dept)
    total = F.coalesce(F.col("total_sal"), F.lit(0).cast("bigint"))
    share = F.when(company != 0, total.cast("double") / company.cast("double"))
    return by_name.select("dname", total.alias("total_sal"), share.alias("share"))


def payroll_share_by_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return payroll_share_by_dept(read_emp(spark, folder), read_dept(spark, folder))


PAYROLL_SHARE_BY_DEPT_SQL = f"""
WITH d AS ({DEPT_CURRENT_SQL}),
t AS (SELECT sum(sal) AS all_sal FROM emp)
SELECT d.dname, CAST(coalesce(sum(e.sal), 0) AS BIGINT) AS total_sal,
       CASE WHEN max(t.all_sal) <> 0
            THEN CAST(coalesce(sum(e.sal), 0) AS DOUBLE) / CAST(max(t.all_sal) AS DOUBLE) END AS share
FROM emp e JOIN d ON e.deptno = d.deptno CROSS JOIN t
GROUP BY d.dname
"""


def hire_date_format(emp: DataFrame) -> DataFrame:
    """Each distinct hire date with its report text (``09-06月-81``)."""
    days = emp.where(F.col("hiredate").isNotNull()).select("hiredate").distinct()
    return days.select("hiredate", format_report_date("hiredate").alias("hire_text"))


def hire_date_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return hire_date_format(read_emp(spark, folder))


HIRE_DATE_FORMAT_SQL = """
SELECT DISTINCT hiredate,
       lpad(CAST(day(hiredate) AS VARCHAR), 2, '0') || '-' ||
       lpad(CAST(month(hiredate) AS VARCHAR), 2, '0') || '月-' ||
       lpad(CAST(year(hiredate) % 100 AS VARCHAR), 2, '0') AS hire_text
FROM emp WHERE hiredate IS NOT NULL
"""


def value_frequencies(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """How often each trimmed department name (over every department row)
    and each salary value (over every employee row) occurs."""
    names = (dept.select(trimmed("dname").alias("value")).where(F.col("value").isNotNull())
             .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    sals = (emp.where(F.col("sal").isNotNull()).groupBy("sal")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("sal").cast("string").alias("value"), "n"))
    return tagged_union({"dname": names, "sal": sals})


def value_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_frequencies(read_emp(spark, folder), read_dept(spark, folder))


VALUE_FREQUENCIES_SQL = """
SELECT 'dname' AS source, trim(dname) AS value, count(*) AS n
FROM dept WHERE dname IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sal' AS source, CAST(sal AS VARCHAR) AS value, count(*) AS n
FROM emp WHERE sal IS NOT NULL GROUP BY sal
"""


def manager_direct_reports(emp: DataFrame) -> DataFrame:
    """Per non-null manager id, the distinct employees naming it and whether
    the manager itself is an employee."""
    reports = (emp.where(F.col("mgr").isNotNull()).select("mgr", "empno").distinct()
               .groupBy("mgr").agg(F.count(F.lit(1)).alias("reports")))
    known = emp.select(F.col("empno").alias("mgr")).distinct().withColumn("known", F.lit(True))
    j = reports.join(known, "mgr", "left")
    return j.select("mgr", "reports", F.coalesce("known", F.lit(False)).alias("known"))


def manager_direct_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return manager_direct_reports(read_emp(spark, folder))


MANAGER_DIRECT_REPORTS_SQL = """
SELECT mgr, count(DISTINCT empno) AS reports,
       mgr IN (SELECT empno FROM emp) AS known
FROM emp WHERE mgr IS NOT NULL GROUP BY mgr
"""
