"""Department history, employee master and reports over landed drops."""

from __future__ import annotations

import os
import random

import pytest

from orgyard import cli
from orgyard.plans import landed_history as Hl
from orgyard.plans import reports as R

from .conftest import data_root
from .support import assert_same_rows, duck, spark_rows

# Made-up drops: a department that is renamed and back, left out, and repeated.
DROPS = {
    "drop-1": ["10,SALES,BONN", "20,LABS, ", "10,AUDIT,BONN", "x,BAD,LINE"],
    "drop-2": ["10,SALES,BONN", "10,SALES,BONN"],
    "drop-3": ["10,SALES,KIEL", "20,LABS"],
    "drop-4": ["10,SALES,BONN", "20,,ULM"],
}
HISTORY = [(10, "SALES", "BONN", "/l/drop-1", "/l/drop-3"), (10, "SALES", "KIEL", "/l/drop-3", "/l/drop-4"),
           (10, "SALES", "BONN", "/l/drop-4", None), (20, "LABS", None, "/l/drop-1", "/l/drop-4"),
           (20, None, "ULM", "/l/drop-4", None)]


def _lines(spark, names):
    rows = [(f"/l/{d}/dept", i, line) for d in names for i, line in enumerate(DROPS[d], 1)]
    rows += [(f"/l/{d}/emp", 1, f"7,ADA,LEAD,{9 if d == 'drop-1' else 7},1-1月-90,{i},,10") for i, d in enumerate(names)
             if d in ("drop-1", "drop-3")]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0], r[3]))


def test_spans_of_equal_values(spark):
    got = _sorted(tuple(r) for r in Hl.dept_history_from_landed(_lines(spark, DROPS)).collect())
    assert got == _sorted(HISTORY)


def test_loads_in_any_order_and_again(spark, tmp_path):
    store = str(tmp_path / "store")
    assert Hl.stored_dept_history(spark, store).count() == 0
    order = [*DROPS, "drop-2", "drop-1"]
    random.Random(3).shuffle(order)
    for drop in order:
        Hl.load_drops(_lines(spark, [drop]), store)
    assert _sorted(tuple(r) for r in Hl.stored_dept_history(spark, store).collect()) == _sorted(HISTORY)
    bad = spark.read.parquet(os.path.join(store, "quarantine")).collect()
    assert [(r.path, r.line_no, r.reason) for r in bad if r.path == "/l/drop-1/dept"] == [("/l/drop-1/dept", 4, "bad_id")]
    before = spark_rows(Hl.stored_emp_master(spark, store))
    Hl.load_drops(_lines(spark, DROPS), store)
    assert spark_rows(Hl.stored_emp_master(spark, store)) == before
    (ada,) = Hl.stored_emp_master(spark, store).collect()
    assert (ada.mgr, ada.first_drop, ada.last_drop, ada.manager_known, ada.dept_known) == (
        7, "/l/drop-1", "/l/drop-3", True, True)


CASES = [(Hl.dept_history_from_landed_job, Hl.DEPT_HISTORY_FROM_LANDED_SQL),
         (Hl.emp_master_from_landed_job, Hl.EMP_MASTER_FROM_LANDED_SQL),
         (R.workforce_reports_from_landed_job, R.WORKFORCE_REPORTS_FROM_LANDED_SQL)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_reports_are_written_to_new_folders_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    cli.main(["workforce_reports_from_landed", "--tables", sf001, "--out", out])
    want = R.workforce_reports_from_landed_job(spark, sf001).collect()
    for name in {r.report for r in want}:
        lines = [r.value for r in spark.read.text(os.path.join(out, name)).collect()]
        rows = [r for r in want if r.report == name]
        if rows[0].pos is None:
            assert sorted(lines) == sorted(r.line for r in rows)
        else:
            assert lines == [r.line for r in sorted(rows, key=lambda r: r.pos)]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0
    with pytest.raises(Exception):
        cli.main(["workforce_reports_from_landed", "--tables", sf001, "--out", out])
    typed = str(tmp_path / "typed")
    cli.main(["workforce_reports", "--tables", sf001, "--out", typed])
    assert all(x.value.count("\t") == 1 for x in spark.read.text(os.path.join(typed, "dept_payroll")).collect())
