"""Jobs over landed text files: ingest, quarantine, validation and the
payroll, earliest-hire and related-threads jobs run end to end from text.

``NAME_SQL`` constants restate the line rules in SQL over a table named
``landed_lines`` (default ``as_of`` 2016-01-01); the test-suite runs them in
DuckDB.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.functions.dates import DEFAULT_AS_OF, format_report_date, parse_report_date
from orgyard.plans import threads, workforce
from orgyard.sources import landed as L
from orgyard.sources.sinks import write_lines, write_table, write_tsv
from orgyard.sources.tables import read_landed_lines


def ingest_emp_lines(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed employee rows of every accepted line of files named ``emp``."""
    return L.emp_rows(L.classify(landed), as_of)


def ingest_emp_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_emp_lines(read_landed_lines(spark, folder))


def ingest_dept_lines(landed: DataFrame) -> DataFrame:
    """Typed department rows of every accepted line of files named ``dept``."""
    return L.dept_rows(L.classify(landed))


def ingest_dept_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_dept_lines(read_landed_lines(spark, folder))


def ingest_post_lines(landed: DataFrame) -> DataFrame:
    """``(thread_id, user_id)`` rows of accepted lines of files named ``posts``."""
    return L.post_rows(L.classify(landed))


def ingest_post_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_post_lines(read_landed_lines(spark, folder))


def landed_file_routing(landed: DataFrame) -> DataFrame:
    """Per landed file: base name, the table it feeds (null when ignored) and
    its line count."""
    r = L.route(landed)
    return r.groupBy("path", "base_name", "table_name").agg(F.count(F.lit(1)).alias("lines"))


def landed_file_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed_file_routing(read_landed_lines(spark, folder))


def count_rejects(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unusable lines per (table, reason), plus accepted employee lines with
    unreadable hire dates under ``bad_date``."""
    return L.reject_counts(L.classify(landed), as_of)


def count_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_rejects(read_landed_lines(spark, folder))


def quarantined_lines(landed: DataFrame) -> DataFrame:
    """Every rejected line of a routed file with its reason, kept verbatim."""
    return L.quarantine(L.classify(landed))


def quarantined_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined_lines(read_landed_lines(spark, folder))


def validate_landed_files(landed: DataFrame) -> DataFrame:
    """Per routed file: accepted and rejected line counts and a pass flag."""
    return L.file_validation(L.classify(landed))


def validate_landed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_landed_files(read_landed_lines(spark, folder))


def hire_date_parse(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each distinct hire-date text of accepted employee lines and the date it
    reads as (null when unreadable)."""
    c = L.classify(landed)
    ok = c.where((F.col("table_name") == "emp") & F.col("reason").isNull())
    raw = ok.select(F.get(F.col("fields"), 4).alias("raw_date")).where("raw_date IS NOT NULL")
    return raw.distinct().select("raw_date", parse_report_date("raw_date", as_of).alias("hiredate"))


def hire_date_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return hire_date_parse(read_landed_lines(spark, folder))


def dept_payroll_from_landed(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The department payroll computed from landed emp and dept files."""
    c = L.classify(landed)
    return workforce.dept_payroll(L.emp_rows(c, as_of), L.dept_rows(c))


def dept_payroll_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_payroll_from_landed(read_landed_lines(spark, folder))


def dept_earliest_hire_from_landed(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The earliest hire per department name computed from landed files."""
    c = L.classify(landed)
    return workforce.dept_earliest_hire(L.emp_rows(c, as_of), L.dept_rows(c), as_of)


def dept_earliest_hire_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_earliest_hire_from_landed(read_landed_lines(spark, folder))


def related_threads_from_landed(landed: DataFrame, seed: str = threads.DEFAULT_SEED) -> DataFrame:
    """Related threads for ``seed`` computed from landed posts files."""
    return threads.related_threads(L.post_rows(L.classify(landed)), seed)


def related_threads_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads_from_landed(read_landed_lines(spark, folder))


def run_landed_ingest(landed: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF,
                      strict: bool = False) -> None:
    """Ingest every landed drop into ``out_dir``.

    Writes ``emp/``, ``dept/`` and ``posts/`` (typed Parquet tables),
    ``quarantine/`` (rejected lines with reasons) and ``rejects/`` (counts per
    table and reason, tab-separated).  With ``strict``, any rejected line
    fails the job before anything is written.  The classified lines are
    checkpointed once so the source is parsed a single time.
    """
    classified = L.classify(landed).checkpoint()
    if strict:
        L.require_no_rejects(classified)
    write_table(L.emp_rows(classified, as_of), os.path.join(out_dir, "emp"))
    write_table(L.dept_rows(classified), os.path.join(out_dir, "dept"))
    write_table(L.post_rows(classified), os.path.join(out_dir, "posts"))
    write_table(L.quarantine(classified), os.path.join(out_dir, "quarantine"))
    write_tsv(L.reject_counts(classified, as_of), os.path.join(out_dir, "rejects"))


def run_from_landed(landed: DataFrame, out_dir: str, job: str, as_of=DEFAULT_AS_OF,
                    seed: str = threads.DEFAULT_SEED, strict: bool = False) -> None:
    """Run a job end to end from landed files into ``out_dir``.

    ``job`` is ``dept_payroll``, ``dept_earliest_hire`` or ``related_threads``.
    Lines are routed and classified once (checkpointed); rejected lines go to
    ``quarantine/``, counts per reason to ``rejects/``, and the result to
    ``result/`` (tab-separated; earliest hires as report lines, related
    threads as the stages ``cohort/``, ``counts/`` and ``ranked/``).  With ``strict`` any rejected line fails the run first.
    """
    classified = L.classify(landed).checkpoint()
    if strict:
        L.require_no_rejects(classified)
    write_table(L.quarantine(classified), os.path.join(out_dir, "quarantine"))
    write_tsv(L.reject_counts(classified, as_of), os.path.join(out_dir, "rejects"))
    result_dir = os.path.join(out_dir, "result")
    if job == "dept_payroll":
        write_tsv(workforce.dept_payroll(L.emp_rows(classified, as_of), L.dept_rows(classified)),
                  result_dir)
    elif job == "dept_earliest_hire":
        r = workforce.dept_earliest_hire(L.emp_rows(classified, as_of), L.dept_rows(classified),
                                         as_of)
        write_lines(earliest_hire_lines(r), result_dir)
    elif job == "related_threads":
        threads.related_threads_staged(landed.sparkSession, L.post_rows(classified), result_dir, seed)
    else:
        raise ValueError(f"no end-to-end landed run for {job}")


def earliest_hire_lines(result: DataFrame) -> DataFrame:
    """Earliest-hire rows as report lines ``dname\\tename\\tdd-MM月-yy``."""
    return result.select(F.concat_ws("\t", F.coalesce("dname", F.lit("null")),
                                     F.coalesce("ename", F.lit("null")),
                                     F.coalesce(format_report_date("hiredate"), F.lit("null")))
                         .alias("line"))


def write_earliest_hire_report(result: DataFrame, path: str) -> None:
    write_lines(earliest_hire_lines(result), path)


def dept_earliest_hire_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest hire per department name from the typed tables, as report lines."""
    from orgyard.sources.tables import read_dept, read_emp
    return earliest_hire_lines(workforce.dept_earliest_hire(read_emp(spark, folder),
                                                            read_dept(spark, folder)))


# ------------------------------------------------------------ reference SQL

_INT = "[+-]?[0-9]+"

# White space removed around fields: space, tab, line feed, vertical tab,
# form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _is_int_sql(x: str) -> str:
    return f"(regexp_full_match({x}, '{_INT}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


def _bad_int_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT coalesce({_is_int_sql(x)}, false))"


def _date_sql(s: str) -> str:
    pat = "^([0-9]+)-([0-9]+)月-([0-9]+)$"
    d = f"regexp_extract({s}, '{pat}', 1)"
    m = f"regexp_extract({s}, '{pat}', 2)"
    y = f"regexp_extract({s}, '{pat}', 3)"

    def roll(year):
        return (f"CAST(make_date(CAST({year} AS BIGINT), 1, 1) + to_months(CAST({m} AS BIGINT) - 1)"
                f" + to_days(CAST({d} AS BIGINT) - 1) AS DATE)")

    two = (f"CASE WHEN {roll(f'1800 + CAST({y} AS BIGINT)')} >= DATE '1936-01-01' "
           f"THEN {roll(f'1800 + CAST({y} AS BIGINT)')} "
           f"WHEN {roll(f'1900 + CAST({y} AS BIGINT)')} >= DATE '1936-01-01' "
           f"THEN {roll(f'1900 + CAST({y} AS BIGINT)')} ELSE {roll(f'2000 + CAST({y} AS BIGINT)')} END")
    return (f"CASE WHEN regexp_matches({s}, '{pat}') THEN "
            f"CASE WHEN length({y}) = 2 THEN {two} ELSE {roll(y)} END END")


CLASSIFIED_SQL = f"""
WITH rt AS (
  SELECT path, line_no, line, regexp_extract(path, '[^/]*$') AS base_name
  FROM landed_lines),
pr AS (
  SELECT path, line_no, line, base_name,
         CASE WHEN base_name IN ('emp', 'dept', 'posts') THEN base_name END AS table_name,
         list_transform(string_split(regexp_replace(rtrim(
             CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
             chr(13)), ',+$', ''), ','), lambda x: nullif(trim(x, {_WS}), '')) AS f
  FROM rt),
cl AS (
  SELECT *,
    CASE WHEN len(list_filter(f, lambda x: x IS NOT NULL)) = 0 THEN 'blank'
         WHEN (table_name = 'emp' AND len(f) <> 8) OR (table_name = 'dept' AND len(f) <> 3)
              OR (table_name = 'posts' AND len(f) < 2) THEN 'field_count'
         WHEN (table_name IN ('emp', 'dept') AND (f[1] IS NULL OR {_bad_int_sql('f[1]')}))
              OR (table_name = 'posts' AND f[1] IS NULL) THEN 'bad_id'
         WHEN table_name = 'emp' AND ({_bad_int_sql('f[4]')} OR {_bad_int_sql('f[6]')}
              OR {_bad_int_sql('f[7]')} OR {_bad_int_sql('f[8]')}) THEN 'bad_number'
    END AS reason
  FROM pr WHERE table_name IS NOT NULL),
emp_ok AS (
  SELECT path, line_no, CAST(f[1] AS BIGINT) AS empno, f[2] AS ename, f[3] AS job,
         CAST(f[4] AS BIGINT) AS mgr, {_date_sql('f[5]')} AS hiredate,
         CAST(f[6] AS BIGINT) AS sal, CAST(f[7] AS BIGINT) AS comm, CAST(f[8] AS BIGINT) AS deptno,
         f[5] AS raw_date
  FROM cl WHERE table_name = 'emp' AND reason IS NULL),
dept_ok AS (
  SELECT path, line_no, CAST(f[1] AS BIGINT) AS deptno, f[2] AS dname, f[3] AS loc
  FROM cl WHERE table_name = 'dept' AND reason IS NULL),
posts_ok AS (
  SELECT path, line_no, f[1] AS thread_id, f[2] AS user_id
  FROM cl WHERE table_name = 'posts' AND reason IS NULL)
"""

INGEST_EMP_LINES_SQL = CLASSIFIED_SQL + """
SELECT path, line_no, empno, ename, job, mgr, hiredate, sal, comm, deptno FROM emp_ok
"""

INGEST_DEPT_LINES_SQL = CLASSIFIED_SQL + "SELECT * FROM dept_ok"

INGEST_POST_LINES_SQL = CLASSIFIED_SQL + "SELECT * FROM posts_ok"

LANDED_FILE_ROUTING_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS base_name,
       CASE WHEN regexp_extract(path, '[^/]*$') IN ('emp', 'dept', 'posts')
            THEN regexp_extract(path, '[^/]*$') END AS table_name,
       count(*) AS lines
FROM landed_lines GROUP BY path
"""

COUNT_REJECTS_SQL = CLASSIFIED_SQL + """
SELECT table_name, reason, count(*) AS lines FROM (
  SELECT table_name, reason FROM cl WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'emp', 'bad_date' FROM emp_ok WHERE raw_date IS NOT NULL AND hiredate IS NULL)
GROUP BY table_name, reason
"""

QUARANTINED_LINES_SQL = CLASSIFIED_SQL + """
SELECT path, line_no, table_name, reason, line FROM cl WHERE reason IS NOT NULL
"""

VALIDATE_LANDED_FILES_SQL = CLASSIFIED_SQL + """
SELECT path, table_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(reason) AS rejected, count(reason) = 0 AS passed
FROM cl GROUP BY path, table_name
"""

HIRE_DATE_PARSE_SQL = CLASSIFIED_SQL + """
SELECT DISTINCT raw_date, hiredate FROM emp_ok WHERE raw_date IS NOT NULL
"""

DEPT_PAYROLL_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
d AS (SELECT deptno, dname, loc FROM (
        SELECT deptno, trim(dname) AS dname, trim(loc) AS loc,
               row_number() OVER (PARTITION BY deptno ORDER BY trim(dname) DESC NULLS LAST,
                                  trim(loc) DESC NULLS LAST) AS rn
        FROM dept_ok) WHERE rn = 1),
e AS (SELECT deptno, sum(sal) AS total_sal FROM emp_ok GROUP BY deptno)
SELECT coalesce(e.deptno, d.deptno) AS deptno, d.dname,
       CAST(coalesce(e.total_sal, 0) AS BIGINT) AS total_sal
FROM e FULL OUTER JOIN d ON e.deptno = d.deptno
"""

DEPT_EARLIEST_HIRE_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
d AS (SELECT deptno, dname, loc FROM (
        SELECT deptno, trim(dname) AS dname, trim(loc) AS loc,
               row_number() OVER (PARTITION BY deptno ORDER BY trim(dname) DESC NULLS LAST,
                                  trim(loc) DESC NULLS LAST) AS rn
        FROM dept_ok) WHERE rn = 1),
j AS (SELECT d.dname, e.empno, trim(e.ename) AS ename, e.hiredate
      FROM emp_ok e JOIN d ON e.deptno = d.deptno),
best AS (SELECT dname, ename, hiredate FROM (
           SELECT *, row_number() OVER (PARTITION BY dname ORDER BY hiredate, empno, ename) AS rn
           FROM j WHERE hiredate <= DATE '2016-01-01') WHERE rn = 1)
SELECT g.dname, b.ename, b.hiredate
FROM (SELECT DISTINCT dname FROM j) g LEFT JOIN best b ON g.dname IS NOT DISTINCT FROM b.dname
"""

DEPT_EARLIEST_HIRE_REPORT_SQL = f"""
SELECT coalesce(dname, 'null') || chr(9) || coalesce(ename, 'null') || chr(9) ||
       coalesce(lpad(CAST(day(hiredate) AS VARCHAR), 2, '0') || '-' ||
                lpad(CAST(month(hiredate) AS VARCHAR), 2, '0') || '月-' ||
                lpad(CAST(year(hiredate) % 100 AS VARCHAR), 2, '0'), 'null') AS line
FROM ({workforce.DEPT_EARLIEST_HIRE_SQL})
"""

RELATED_THREADS_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
p AS (SELECT DISTINCT trim(thread_id) AS thread_id, trim(user_id) AS user_id
      FROM posts_ok WHERE user_id IS NOT NULL AND trim(user_id) <> ''),
cnt AS (SELECT thread_id, count(*) AS user_count FROM p
        WHERE user_id IN (SELECT user_id FROM p WHERE thread_id = 't1') GROUP BY thread_id)
SELECT row_number() OVER (ORDER BY user_count DESC, thread_id) AS pos, thread_id, user_count
FROM cnt
"""
