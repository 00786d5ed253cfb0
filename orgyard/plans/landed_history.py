"""What successive drops of landed files say about departments and employees.

A drop is the folder of a file; drops follow each other in binary order of that
text.  :func:`load_drops` adds the lines of any drops to a store in which a line,
known by its path and number, is kept once.  So drops may be loaded in any order, and
loading one again after a failure changes nothing.  The department history and
the employee master are read from that store.

``NAME_SQL`` constants restate the results over a table named ``landed_lines``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgyard import schemas
from orgyard.functions.dates import DEFAULT_AS_OF
from orgyard.plans.landed import CLASSIFIED_SQL
from orgyard.session import checkpoint_root
from orgyard.sources import landed as L
from orgyard.sources.tables import read_landed_lines

DEPT_LINES = "path string, line_no bigint, deptno bigint, dname string, loc string"
REJECTED_LINES = "path string, line_no bigint, table_name string, reason string, line string"
LINE = ["path", "line_no"]


def drop_of(path: str) -> Column:
    """The folder of a landed file."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def dept_history(dept_lines: DataFrame) -> DataFrame:
    """One row for each department and unbroken span of the same name and city,
    from accepted department lines (``path, deptno, dname, loc``).

    Each drop is first reduced to one value per department by a plain aggregate,
    so the windows see as many rows of a department as there are drops.
    """
    values = (dept_lines.groupBy("deptno", drop_of("path").alias("from_drop"))
              .agg(F.max(F.struct("dname", "loc")).alias("value")))
    in_order = Window.partitionBy("deptno").orderBy("from_drop")
    changed = ~F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    spans = values.withColumn("changed", changed).where("changed")
    return spans.select("deptno", "value.dname", "value.loc", "from_drop",
                        F.lead("from_drop").over(in_order).alias("until_drop"))


def emp_master(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Each employee's current row, from accepted lines of all drops: that of the
    last drop, and in it of the last line, with the first and last drop that has
    the employee, and whether the manager and department are known."""
    fields = schemas.EMP.fieldNames()[1:]
    drop = drop_of("path")
    rows = (emp_lines.groupBy("empno").agg(
        F.max_by(F.struct(*fields), F.struct(drop, "line_no", "path")).alias("last"),
        F.min(drop).alias("first_drop"), F.max(drop).alias("last_drop"))
        .select("empno", "last.*", "first_drop", "last_drop"))
    managers = emp_lines.select(F.col("empno").alias("mgr")).distinct().withColumn("_mgr", F.lit(True))
    depts = dept_lines.select("deptno").distinct().withColumn("_dept", F.lit(True))
    known = lambda key, found: F.when(F.col(key).isNotNull(), F.coalesce(found, F.lit(False)))
    return (rows.join(managers, "mgr", "left").join(depts, "deptno", "left")
            .select("empno", *fields, "first_drop", "last_drop", known("mgr", "_mgr").alias("manager_known"),
                    known("deptno", "_dept").alias("dept_known")))


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows stored at ``path``; none before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_drops(landed: DataFrame, store: str, as_of=DEFAULT_AS_OF) -> None:
    """Add landed lines to the tables ``emp/``, ``dept/`` and ``quarantine/``
    (rejected lines with their reason) under ``store``.

    Only lines not stored yet are appended; a load that failed between two tables
    is made good by the next one.
    """
    spark = landed.sparkSession
    checkpoint_root(spark)
    classified = L.classify(landed).checkpoint()
    parts = {"emp": (L.emp_rows(classified, as_of), schemas.EMP_LINES), "dept": (L.dept_rows(classified), DEPT_LINES),
             "quarantine": (L.quarantine(classified), REJECTED_LINES)}
    for name, (rows, schema) in parts.items():
        path = os.path.join(store, name)
        known = _stored(spark, path, schema).select(*LINE)
        # Checkpointed, as a table can't be read and appended to in one job.
        new = rows.dropDuplicates(LINE).join(known, LINE, "left_anti").checkpoint()
        if not new.isEmpty():
            new.write.mode("append").parquet(path)


def stored_dept_history(spark: SparkSession, store: str) -> DataFrame:
    return dept_history(_stored(spark, os.path.join(store, "dept"), DEPT_LINES))


def stored_emp_master(spark: SparkSession, store: str) -> DataFrame:
    return emp_master(_stored(spark, os.path.join(store, "emp"), schemas.EMP_LINES),
                      _stored(spark, os.path.join(store, "dept"), DEPT_LINES))


def dept_history_from_landed(landed: DataFrame) -> DataFrame:
    """The department history over all landed drops."""
    return dept_history(L.dept_rows(L.classify(landed)))


def dept_history_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_history_from_landed(read_landed_lines(spark, folder))


DEPT_HISTORY_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
v AS (SELECT deptno, regexp_extract(path, '^(.*)/', 1) AS from_drop, dname, loc FROM dept_ok
      QUALIFY row_number() OVER (PARTITION BY deptno, regexp_extract(path, '^(.*)/', 1)
                                 ORDER BY dname DESC NULLS LAST, loc DESC NULLS LAST) = 1),
s AS (SELECT * FROM v WINDOW w AS (PARTITION BY deptno ORDER BY from_drop)
      QUALIFY row_number() OVER w = 1 OR lag(dname) OVER w IS DISTINCT FROM dname OR lag(loc) OVER w IS DISTINCT FROM loc)
SELECT deptno, dname, loc, from_drop, lead(from_drop) OVER (PARTITION BY deptno ORDER BY from_drop) AS until_drop FROM s
"""


def emp_master_from_landed(landed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The employee master over all landed drops."""
    classified = L.classify(landed)
    return emp_master(L.emp_rows(classified, as_of), L.dept_rows(classified))


def emp_master_from_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    return emp_master_from_landed(read_landed_lines(spark, folder))


EMP_MASTER_FROM_LANDED_SQL = CLASSIFIED_SQL + """,
e AS (SELECT *, regexp_extract(path, '^(.*)/', 1) AS in_drop FROM emp_ok),
f AS (SELECT *, min(in_drop) OVER (PARTITION BY empno) AS first_drop FROM e
      QUALIFY row_number() OVER (PARTITION BY empno ORDER BY in_drop DESC, line_no DESC) = 1)
SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, first_drop, in_drop AS last_drop,
       CASE WHEN mgr IS NOT NULL THEN mgr IN (SELECT empno FROM e) END AS manager_known,
       CASE WHEN deptno IS NOT NULL THEN deptno IN (SELECT deptno FROM dept_ok) END AS dept_known
FROM f
"""
