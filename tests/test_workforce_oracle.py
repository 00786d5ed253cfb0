"""Workforce jobs agree with their reference SQL on the sample tables,
including the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from orgyard.plans import landed
from orgyard.plans import workforce as W

from .support import assert_same_rows, duck

CASES = [
    (W.dept_current_job, W.DEPT_CURRENT_RESULT_SQL),
    (W.dept_payroll_job, W.DEPT_PAYROLL_SQL),
    (W.dept_payroll_by_name_job, W.DEPT_PAYROLL_BY_NAME_SQL),
    (W.dept_headcount_avg_job, W.DEPT_HEADCOUNT_AVG_SQL),
    (W.dept_headcount_avg_report_job, W.DEPT_HEADCOUNT_AVG_REPORT_SQL),
    (W.dept_earliest_hire_job, W.DEPT_EARLIEST_HIRE_SQL),
    (landed.dept_earliest_hire_report_job, landed.DEPT_EARLIEST_HIRE_REPORT_SQL),
    (W.earliest_hire_per_city_job, W.EARLIEST_HIRE_PER_CITY_SQL),
    (W.city_payroll_job, W.CITY_PAYROLL_SQL),
    (W.city_payroll_merged_job, W.CITY_PAYROLL_MERGED_SQL),
    (W.city_headcount_avg_job, W.CITY_HEADCOUNT_AVG_SQL),
    (W.dept_summary_job, W.DEPT_SUMMARY_SQL),
    (W.job_payroll_job, W.JOB_PAYROLL_SQL),
    (W.company_salary_stats_job, W.COMPANY_SALARY_STATS_SQL),
    (W.above_average_salary_job, W.ABOVE_AVERAGE_SALARY_SQL),
    (W.above_dept_average_salary_job, W.ABOVE_DEPT_AVERAGE_SALARY_SQL),
    (W.earns_more_than_manager_job, W.EARNS_MORE_THAN_MANAGER_SQL),
    (W.earns_more_than_manager_report_job, W.EARNS_MORE_THAN_MANAGER_REPORT_SQL),
    (W.names_with_prefix_job, W.NAMES_WITH_PREFIX_SQL),
    (W.prefix_counts_per_dept_job, W.PREFIX_COUNTS_PER_DEPT_SQL),
    (W.top_salaries_job, W.TOP_SALARIES_SQL),
    (W.income_ranking_by_name_job, W.INCOME_RANKING_BY_NAME_SQL),
    (W.income_ranking_job, W.INCOME_RANKING_SQL),
    (W.top_salaries_per_dept_job, W.TOP_SALARIES_PER_DEPT_SQL),
    (W.income_rank_within_dept_job, W.INCOME_RANK_WITHIN_DEPT_SQL),
    (W.emp_total_income_job, W.EMP_TOTAL_INCOME_SQL),
    (W.emp_trimmed_job, W.EMP_TRIMMED_SQL),
    (W.emp_dedup_job, W.EMP_DEDUP_SQL),
    (W.emp_by_name_job, W.EMP_BY_NAME_SQL),
    (W.emp_unknown_dept_job, W.EMP_UNKNOWN_DEPT_SQL),
    (W.hires_per_year_job, W.HIRES_PER_YEAR_SQL),
    (W.payroll_share_by_dept_job, W.PAYROLL_SHARE_BY_DEPT_SQL),
    (W.dept_payroll_by_hire_year_job, W.DEPT_PAYROLL_BY_HIRE_YEAR_SQL),
    (W.hire_date_format_job, W.HIRE_DATE_FORMAT_SQL),
    (W.value_frequencies_job, W.VALUE_FREQUENCIES_SQL),
    (W.manager_direct_reports_job, W.MANAGER_DIRECT_REPORTS_SQL),
]

# Ranking jobs whose ties among equal rows are interchangeable are compared on
# the columns that are fully determined.
TIE_FREE_COLUMNS = {
    W.income_ranking_job: ["pos", "income"],
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder_name):
    import os

    from .conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    con = duck(folder)
    df = job(spark, folder)
    cols = TIE_FREE_COLUMNS.get(job)
    if cols:
        df = df.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same_rows(df, con, sql)
