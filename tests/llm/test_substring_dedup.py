"""Repeated passages against a plain comparison of all windows."""

import random

from orgyard.llm.substring_dedup import drop_repeated_passages


def expected(rows, window):
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in split:
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            if d is not None:
                first[w] = min(d, first.get(w, d))
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if d is not None and first[tuple(words[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


def check(spark, rows, window, group):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, first string")
    got = [tuple(r) for r in drop_repeated_passages(docs.repartition(5), window, group).collect()]
    key = lambda x: (x[0] is None, x)
    assert sorted(got, key=key) == sorted(expected(rows, window), key=key)


def test_matches_plain_comparison(spark):
    rng = random.Random(8)
    passages = [[f"é{rng.randrange(60)}" for _ in range(rng.randint(5, 60))] for _ in range(25)]
    rows = []
    for d in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = list(rng.choice(passages))
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            words += part[rng.randint(0, 4):] + [f"own{rng.randrange(10**6)}"] * rng.randint(0, 3)
        rows.append((d, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(7, rows[9][1]), (9, rows[9][1]), (None, rows[9][1]), (300, None), (301, " "), (302, "a " * 40_000),
             (303, "a " * 500), rows[20]]
    check(spark, rows, 12, 4)


def test_default_window(spark):
    text = " ".join(f"w{i}" for i in range(200))
    check(spark, [(5, text), (3, "before " + text[:400] + " after"), (8, text[200:]), (9, text[:180])], 50, 12)


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
