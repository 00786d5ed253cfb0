"""Pattern spans against plain regular expressions, and what the tagger adds.

All addresses and numbers here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np

from orgyard.llm.personal_data import KINDS, Tagger, find_personal_data, luhn, pattern_spans, personal_data_job


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(digits(m[0])) <= 15]
    return sorted(out)


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    parts = ["a.b@c.d", "x@", "@y.z", "1.2.3.4", "300.1.1.1", "+1 (555) 010-9999", "4111111111111111", "4111 1111-1111 1111",
             "42", ".", "-", " ", "_", "é", "+", "@", "٣", "0.0.0.0007"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert pattern_spans(text) == plain(text), text
    assert pattern_spans("a" * 300_000 + "@") == [] and pattern_spans("1" * 300_000) == []


def test_gradients_match_differences():
    rng, tagger = np.random.default_rng(2), Tagger(hidden=3)
    codes, tags = rng.integers(0, 20, (4, 6)), rng.integers(0, 5, (4, 6))

    def loss():
        scores, step = tagger.scores(codes), tagger.p["step"]
        total = 0
        for s, y in zip(scores, tags):
            ahead = s[0]
            for t in range(1, len(s)):
                ahead = s[t] + np.log(np.exp(ahead[:, None] + step).sum(0))
            total += np.log(np.exp(ahead).sum()) - s[np.arange(6), y].sum() - step[y[:-1], y[1:]].sum()
        return total / len(codes)
    for name, grad in tagger.gradients(codes, tags).items():
        for at in [tuple(rng.integers(0, n) for n in grad.shape) for _ in range(5)] + [np.unravel_index(abs(grad).argmax(), grad.shape)]:
            value = tagger.p[name][at]
            tagger.p[name][at] = value + 1e-5
            more = loss()
            tagger.p[name][at] = value - 1e-5
            assert abs((more - loss()) / 2e-5 - grad[at]) < 1e-4
            tagger.p[name][at] = value


def test_tagger_adds_what_patterns_miss(spark, sf01):
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    call, card = "you can call (811) 555-3281 or", "this is 4111111111111112 then"  # no country code; wrong check digit
    added = [(-1, f"words and words {call} {card} so on"), (-2, "no data in version 3 of it."), (-3, None), (-4, ""),
             (-5, "12 " * 5000), (-5, "ad 10.1.2.3"), (None, "x@y.org")]
    rows = {(r.row.doc_id, r.row.text): r.found for r in find_personal_data(docs.union(
        spark.createDataFrame(added, docs.schema))).collect()}
    text = added[0][1]
    kinds = [s.split(":") for s in rows[-1, text].spans]
    assert rows[-1, text].base == []
    assert {k for k, _, _ in kinds} == {"phone", "card"}
    assert "555-3281" in "|".join(text[int(a):int(b)] for _, a, b in kinds)
    assert rows[-2, added[1][1]].spans == rows[-3, None].spans == rows[-4, ""].spans == []
    assert rows[-5, "ad 10.1.2.3"].base == ["ip:3:11"] and rows[None, "x@y.org"].base == ["email:0:7"]
    for (_, text), found in rows.items():
        assert set(found.base) <= set(found.spans)
        if not re.search("[0-9@]", text or ""):
            assert found.spans == []


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_counts_what_patterns_find(spark, tmp_path):
    rows = [(1, "x@y.org and a.b@c.de at 10.1.2.3, +1 (555) 010-9999"), (2, None), (3, "4111111111111111")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256, r.spans)
           for r in personal_data_job(spark, str(tmp_path)).collect()}
    told = lambda text: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in plain(text or ""))
    for doc, text in rows:
        assert got[doc][4] == hashlib.sha256(told(text).encode()).hexdigest()
        assert set(told(text).split(",")) - {""} <= set(got[doc][5].split(","))
    assert [got[i][:4] for i in (1, 2, 3)] == [(2, 1, 0, 1), (0, 0, 0, 0), (0, 0, 1, 0)]
