"""Line removal against a plain restatement on small made-up documents."""

import hashlib
import random

from orgyard.llm.line_dedup import drop_shared_lines, line_dedup_job

SCHEMA = "doc_id long, text string, keep string, line int"


def expected(rows):
    holders = {}

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (
            len(key(x)) >= 20 and len(holders[key(x)]) >= 3
            and doc != max(holders[key(x)], key=lambda d: (d is not None, d or 0)))]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_rows():
    rng = random.Random(5)
    lines = [f"made-up shared line number {i} é" for i in range(30)] + ["short", "", "ééééé ééééé ééééé éé"]
    rows = [(d, "\n".join(rng.choice([x, "  " + x.upper().replace("É", "é") + "\t"])
                          for x in rng.choices(lines, k=rng.randint(1, 12)))) for d in range(120)]
    hot = "a line that most of the documents hold"
    rows += [(d, f"{hot}\n{hot}\nown line of document number {d}") for d in range(200, 500)]
    return rows + [(900, None), (901, ""), (None, hot), (7, "made-up shared line number 1 é"), rows[3],
                   (902, "x" * 300_000)]


def test_matches_plain_restatement(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "k", 1) for d, t in rows], SCHEMA).repartition(7)
    got = drop_shared_lines(docs)
    assert got.columns == docs.columns
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.text or "") for r in got.collect()), key=key) == \
        sorted(((d, t) for d, _, _, t in expected(rows)), key=key)


def test_no_rows(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_of_a_table(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in line_dedup_job(spark, str(tmp_path)).collect()}
    assert got == {(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in expected(rows)}
