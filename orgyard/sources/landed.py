"""Ingest of raw landed text files (one row per line) into typed tables.

Landed lines arrive as ``(path, line_no, line)``.  A file feeds a table when
its base name (text after the last ``/``) is exactly ``emp``, ``dept`` or
``posts``; other files (``EMP``, ``emp.bak``, notes) are ignored.

Line preparation: drop one leading byte-order mark and trailing carriage
returns, split at every comma, drop trailing empty fields (``a,b,,`` has two
fields), trim each field and treat an empty field as missing.

A line of a routed file is either accepted into its table or rejected with the
first reason that applies:

* ``blank``       -- no non-missing field;
* ``field_count`` -- emp needs exactly 8 fields, dept exactly 3, posts at least 2;
* ``bad_id``      -- empno / deptno missing or not an integer, thread id missing;
* ``bad_number``  -- another integer field (mgr, sal, comm, deptno of emp) is
  not an integer.

Integers are an optional sign and base-10 digits within 64 bits.  An
unreadable hire date does not reject an employee line; the date becomes null
and the line is counted under ``bad_date``.

Everything here is a per-line projection (no shuffle) until a caller groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgyard.functions.dates import DEFAULT_AS_OF, parse_report_date
from orgyard.functions.text import INTEGER_PATTERN, trimmed

ROUTED_TABLES = ("emp", "dept", "posts")

BYTE_ORDER_MARK = "\ufeff"


class RejectedLinesError(RuntimeError):
    """Raised by strict ingest when a routed file has rejected lines."""


def route(landed: DataFrame) -> DataFrame:
    """Adds ``base_name`` and ``table_name`` (null for ignored files)."""
    base = F.substring_index(F.col("path"), "/", -1)
    table = F.when(base.isin(*ROUTED_TABLES), base)
    return landed.withColumn("base_name", base).withColumn("table_name", table)


def _fields(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    no_cr = F.regexp_replace(no_bom, r"\r+\z", "")
    no_trailing = F.regexp_replace(no_cr, r",+\z", "")
    parts = F.split(no_trailing, ",", -1)
    return F.transform(parts, lambda x: F.when(trimmed(x) != "", trimmed(x)))


def _field(i: int) -> Column:
    """The ``i``-th prepared field (0-based), null past the end."""
    return F.get(F.col("fields"), i)


def _is_int(field: Column) -> Column:
    return field.rlike(INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()


def _bad_int(field: Column) -> Column:
    """True when a present field is not a 64-bit integer."""
    return field.isNotNull() & ~F.coalesce(_is_int(field), F.lit(False))


def _reason(fields: Column, table: Column) -> Column:
    """The first reject reason that applies to prepared ``fields``, or null."""
    n = F.size(fields)
    present = F.exists(fields, lambda x: x.isNotNull())

    def get(i):
        return F.get(fields, i)

    count_bad = (F.when(table == "emp", n != 8)
                 .when(table == "dept", n != 3)
                 .otherwise(n < 2))
    id_bad = (F.when(table.isin("emp", "dept"), get(0).isNull() | _bad_int(get(0)))
              .otherwise(get(0).isNull()))
    # mgr, sal, comm and deptno of an employee line
    emp_numbers_bad = _bad_int(get(3)) | _bad_int(get(5)) | _bad_int(get(6)) | _bad_int(get(7))
    number_bad = F.when(table == "emp", emp_numbers_bad).otherwise(F.lit(False))
    return (F.when(~present, F.lit("blank"))
            .when(count_bad, F.lit("field_count"))
            .when(id_bad, F.lit("bad_id"))
            .when(number_bad, F.lit("bad_number")))


def classify(landed: DataFrame) -> DataFrame:
    """Routed lines with their prepared ``fields`` and reject ``reason``
    (null when accepted).  Lines of ignored files are dropped.

    The prepared array is bound once as the variable of a ``transform``
    lambda, so the reject rules refer to one computed value even after the
    optimizer moves a filter on ``reason`` below this projection.
    """
    routed = route(landed).where(F.col("table_name").isNotNull())
    table = F.col("table_name")
    bound = F.transform(F.array(_fields(F.col("line"))),
                        lambda f: F.struct(f.alias("fields"), _reason(f, table).alias("reason")))
    return (routed.withColumn("_prepared", F.get(bound, 0))
            .withColumn("fields", F.col("_prepared.fields"))
            .withColumn("reason", F.col("_prepared.reason"))
            .drop("_prepared"))


def emp_rows(classified: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed employee rows of accepted ``emp`` lines, keyed by path and line."""
    ok = classified.where((F.col("table_name") == "emp") & F.col("reason").isNull())
    return ok.select(
        "path", "line_no",
        _field(0).cast("bigint").alias("empno"), _field(1).alias("ename"),
        _field(2).alias("job"), _field(3).cast("bigint").alias("mgr"),
        parse_report_date(_field(4), as_of).alias("hiredate"),
        _field(5).cast("bigint").alias("sal"), _field(6).cast("bigint").alias("comm"),
        _field(7).cast("bigint").alias("deptno"))


def dept_rows(classified: DataFrame) -> DataFrame:
    """Typed department rows of accepted ``dept`` lines."""
    ok = classified.where((F.col("table_name") == "dept") & F.col("reason").isNull())
    return ok.select("path", "line_no", _field(0).cast("bigint").alias("deptno"),
                     _field(1).alias("dname"), _field(2).alias("loc"))


def post_rows(classified: DataFrame) -> DataFrame:
    """``(thread_id, user_id)`` rows of accepted ``posts`` lines."""
    ok = classified.where((F.col("table_name") == "posts") & F.col("reason").isNull())
    return ok.select("path", "line_no", _field(0).alias("thread_id"),
                     _field(1).alias("user_id"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected line with its reason and original text."""
    return (classified.where(F.col("reason").isNotNull())
            .select("path", "line_no", "table_name", "reason", "line"))


def reject_counts(classified: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(table_name, reason, lines)`` for rejected lines plus ``bad_date``."""
    raw = _field(4)
    bad_date = (F.col("table_name") == "emp") & raw.isNotNull() & parse_report_date(raw, as_of).isNull()
    reason = F.coalesce("reason", F.when(bad_date, F.lit("bad_date")))
    # Accepted lines count as 0 and go after grouping: a filter on the reason itself
    # would be moved to the lines and work out every reason twice.
    return (classified.select("table_name", reason.alias("reason")).groupBy("table_name", "reason")
            .agg(F.count("reason").alias("lines")).where("lines > 0"))


def file_validation(classified: DataFrame) -> DataFrame:
    """Per routed file: lines, accepted, rejected and whether it passes."""
    g = classified.groupBy("path", "table_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count("reason").alias("rejected"))
    return g.withColumn("passed", F.col("rejected") == 0)


def require_no_rejects(classified: DataFrame, table: str | None = None) -> None:
    """Strict ingest: raise when any routed line (of ``table``) is rejected."""
    bad = classified.where(F.col("reason").isNotNull())
    if table is not None:
        bad = bad.where(F.col("table_name") == table)
    sample = bad.select("path", "line_no", "reason").limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.path}:{r.line_no} ({r.reason})" for r in sample)
        raise RejectedLinesError(f"rejected landed lines, e.g. {shown}")
