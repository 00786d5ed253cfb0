"""Table operators shared by the workforce jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgyard.functions.text import trimmed

def dept_current(dept: DataFrame) -> DataFrame:
    """One department row per ``deptno``.

    Names and cities are trimmed; among an id's rows the greatest
    ``(dname, loc)`` wins, a null ranking below any value.  Reading the greatest
    struct is a plain aggregate, so a repeated id never multiplies join rows.
    """
    best = F.max(F.struct(trimmed("dname").alias("dname"), trimmed("loc").alias("loc")))
    return (dept.groupBy("deptno").agg(best.alias("_best"))
            .select("deptno", F.col("_best.dname").alias("dname"),
                    F.col("_best.loc").alias("loc")))


def truncated_div(numerator: str, denominator: str) -> Column:
    """``numerator div denominator`` toward zero; null when the count is 0."""
    return F.when(F.col(denominator) > 0,
                  F.expr(f"`{numerator}` div `{denominator}`"))


def join_dept(emp: DataFrame, dept: DataFrame, how: str = "inner") -> DataFrame:
    """Employee rows (or per-id aggregates) with their reduced department,
    joined on ``deptno``.

    The department list is a dimension table: Spark broadcasts it while its
    size is under the session's threshold, and shuffles both sides beyond.
    """
    return emp.join(dept_current(dept), "deptno", how)


def total_income(sal="sal", comm="comm") -> Column:
    """Salary plus commission, a missing part counting as zero."""
    return F.coalesce(F.col(sal), F.lit(0)) + F.coalesce(F.col(comm), F.lit(0))


def tagged_union(tables: dict) -> DataFrame:
    """Bag union of several DataFrames with a ``source`` column naming each."""
    out = None
    for tag, df in tables.items():
        part = df.select(F.lit(tag).alias("source"), *df.columns)
        out = part if out is None else out.unionByName(part)
    return out
