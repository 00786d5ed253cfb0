"""All workforce reports as text lines in their agreed layouts.

Fields are separated by tabs, numbers are plain and a missing value reads
``null``; but a department without a name leaves its field empty in
``dept_payroll``, and a missing city is left out with its tab in ``city_payroll``.
Rankings keep their order through ``pos``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.functions.dates import DEFAULT_AS_OF
from orgyard.plans import workforce as W
from orgyard.plans.landed import CLASSIFIED_SQL, DEPT_EARLIEST_HIRE_REPORT_SQL, earliest_hire_lines
from orgyard.session import checkpoint_root
from orgyard.sources import landed as L
from orgyard.sources.sinks import tsv_line, write_lines, write_table, write_tsv
from orgyard.sources.tables import read_dept, read_emp, read_landed_lines


def _fields(result: DataFrame, *columns: str) -> DataFrame:
    """``line`` from these columns, with ``pos`` if the result is a ranking."""
    kept = ["pos"] if "pos" in result.columns else []
    return result.select(*kept, tsv_line(result.select(*columns)).alias("line"))


def workforce_reports(emp: DataFrame, dept: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The lines of each report by its name; rankings have ``pos`` too."""
    payroll, city = W.dept_payroll(emp, dept), W.city_payroll(emp, dept)
    return {
        "dept_payroll": payroll.select(F.concat_ws("\t", F.coalesce("dname", F.lit("")), "total_sal").alias("line")),
        "dept_payroll_by_name": _fields(W.dept_payroll_by_name(emp, dept), "dname", "total_sal"),
        "dept_headcount_avg": W.dept_headcount_avg_report(emp, dept),
        "dept_earliest_hire": earliest_hire_lines(W.dept_earliest_hire(emp, dept, as_of)),
        "city_payroll": city.select(F.concat_ws("\t", "loc", "total_sal").alias("line")),
        "earns_more_than_manager": W.earns_more_than_manager_report(emp),
        "above_average_salary": _fields(W.above_average_salary(emp), "ename", "sal"),
        "names_with_prefix": _fields(W.names_with_prefix(emp, dept), "dname", "ename"),
        "top_salaries": _fields(W.top_salaries(emp), "ename", "sal"),
        "income_ranking_by_name": _fields(W.income_ranking_by_name(emp), "ename", "income"),
        "income_ranking": _fields(W.income_ranking(emp), "income", "ename"),
    }


def write_workforce_reports(emp: DataFrame, dept: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF) -> None:
    """Each report as text in its own new folder, rankings in order."""
    for name, lines in workforce_reports(emp, dept, as_of).items():
        ordered = lines.orderBy("pos") if "pos" in lines.columns else lines
        write_lines(ordered, os.path.join(out_dir, name))


def run_reports_from_landed(landed: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF, strict: bool = False) -> None:
    """From landed files to all reports: ``quarantine/`` has the rejected lines,
    ``rejects/`` their counts, and each report its own folder.  Lines are parsed
    once.  With ``strict``, a rejected line fails the run before anything is written."""
    checkpoint_root(landed.sparkSession)
    classified = L.classify(landed).checkpoint()
    if strict:
        L.require_no_rejects(classified)
    write_table(L.quarantine(classified), os.path.join(out_dir, "quarantine"))
    write_tsv(L.reject_counts(classified, as_of), os.path.join(out_dir, "rejects"))
    write_workforce_reports(L.emp_rows(classified, as_of), L.dept_rows(classified), out_dir, as_of)


def workforce_reports_from_landed(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``report, pos, line`` of all reports over the accepted lines of all drops."""
    checkpoint_root(landed.sparkSession)
    classified = L.classify(landed)
    emp, dept = L.emp_rows(classified, as_of).checkpoint(), L.dept_rows(classified).checkpoint()
    out = None
    for name, lines in workforce_reports(emp, dept, as_of).items():
        pos = F.col("pos") if "pos" in lines.columns else F.lit(None)
        part = lines.select(F.lit(name).alias("report"), pos.cast("bigint").alias("pos"), "line")
        out = part if out is None else out.unionByName(part)
    return out


def workforce_reports_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return workforce_reports_from_landed(read_landed_lines(spark, folder))


def write_reports_of_tables(spark: SparkSession, folder: str, out_dir: str) -> None:
    """All reports over the typed tables of ``folder``."""
    write_workforce_reports(read_emp(spark, folder), read_dept(spark, folder), out_dir)


def _line_sql(report: str, line: str, rows: str, pos: str = "NULL") -> str:
    return f"SELECT '{report}' AS report, CAST({pos} AS BIGINT) AS pos, {line} AS line FROM ({rows})"


def _tab_sql(*columns: str) -> str:
    return " || chr(9) || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in columns)


WORKFORCE_REPORTS_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
emp AS (SELECT * FROM emp_ok), dept AS (SELECT * FROM dept_ok)
""" + " UNION ALL ".join([
    _line_sql("dept_payroll", "coalesce(dname, '') || chr(9) || CAST(total_sal AS VARCHAR)", W.DEPT_PAYROLL_SQL),
    _line_sql("dept_payroll_by_name", _tab_sql("dname", "total_sal"), W.DEPT_PAYROLL_BY_NAME_SQL),
    _line_sql("dept_headcount_avg", "line", W.DEPT_HEADCOUNT_AVG_REPORT_SQL),
    _line_sql("dept_earliest_hire", "line", DEPT_EARLIEST_HIRE_REPORT_SQL),
    _line_sql("city_payroll", "concat_ws(chr(9), loc, CAST(total_sal AS VARCHAR))", W.CITY_PAYROLL_SQL),
    _line_sql("earns_more_than_manager", "line", W.EARNS_MORE_THAN_MANAGER_REPORT_SQL),
    _line_sql("above_average_salary", _tab_sql("ename", "sal"), W.ABOVE_AVERAGE_SALARY_SQL),
    _line_sql("names_with_prefix", _tab_sql("dname", "ename"), W.NAMES_WITH_PREFIX_SQL),
    _line_sql("top_salaries", _tab_sql("ename", "sal"), W.TOP_SALARIES_SQL, "pos"),
    _line_sql("income_ranking_by_name", _tab_sql("ename", "income"), W.INCOME_RANKING_BY_NAME_SQL, "pos"),
    _line_sql("income_ranking", _tab_sql("income", "ename"), W.INCOME_RANKING_SQL, "pos"),
])
