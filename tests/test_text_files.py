"""Reading landed text files: exact line numbers across blocks, and the same
ingest results as from the line table."""

from __future__ import annotations

import os
import tempfile

from orgyard import schemas
from orgyard.plans import landed as Lp
from orgyard.sources.text_files import read_text_lines

from .support import spark_rows


def _write(root, rel, lines, newline="\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return path


def test_line_numbers_across_blocks(spark):
    root = tempfile.mkdtemp(prefix="orgyard-text-")
    lines = [f"{i},NAME{i},CLERK,1,01-1月-90,{i},,10" for i in range(1, 3001)]
    big = _write(root, "drop-1/emp", lines)
    small = _write(root, "drop-2/dept", ["10,A,B", "", "20,C,D\r"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        got = spark_rows(read_text_lines(spark, root))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(big, i + 1, line) for i, line in enumerate(lines)]
    want += [(small, 1, "10,A,B"), (small, 2, ""), (small, 3, "20,C,D\r")]
    assert sorted(got) == sorted(want)


def test_ingest_from_files_matches_line_table(spark):
    # Made-up landed drop, written once as files and once as table rows.
    content = {
        "drop-1/emp": ["\ufeff1,ADA,CHIEF,,17-11月-81,5000,,10\r", "2,JUNE,LEAD,1,2-4月-81,2975,,20,,",
                       "x,BAD", ""],
        "drop-1/dept": ["10,FINANCE,NORTHPORT", "20,LABS"],
        "drop-1/notes.txt": ["not data"],
    }
    root = tempfile.mkdtemp(prefix="orgyard-text-")
    rows = []
    for rel, lines in content.items():
        path = _write(root, rel, lines)
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
    from_files = read_text_lines(spark, root)
    from_table = spark.createDataFrame(rows, schemas.LANDED_LINES)
    for job in (Lp.ingest_emp_lines, Lp.ingest_dept_lines, Lp.quarantined_lines,
                Lp.landed_file_routing):
        assert spark_rows(job(from_files)) == spark_rows(job(from_table))
