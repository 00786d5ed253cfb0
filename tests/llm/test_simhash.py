"""SimHash groups against all pairs compared one by one, on made-up texts."""

import random

import numpy as np
import xxhash

from orgyard.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups, one_of_each_group, tile_links


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, radius):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= radius and root[i] != root[j]:
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One two", "one  TWO", "É é"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(40, 300))
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = list(enumerate(texts, 10)) + [(None, texts[9]), (12, texts[20])]
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, fp int, root int")
    fps = [plain_fingerprint(t) for _, t in rows]
    assert [fingerprint(t and t.encode()) % 2**64 for _, t in rows] == fps
    root = components(fps, 4)
    want = [(d, f, min(x[0] for x, r in zip(rows, root) if r == root[i] and x[0] is not None))
            for i, ((d, _), f) in enumerate(zip(rows, fps))]
    got = [(r.doc_id, r.fp % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()]
    key = lambda x: (x[0] is None, x)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_tiles_lose_no_link(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 60)
    fps = np.unique(np.concatenate([base] + [base ^ (1 << rng.integers(0, 63, 60)) ^ (1 << rng.integers(0, 63, 60))
                                             for _ in range(6)]))
    df = spark.createDataFrame([(int(f),) for f in fps], "fp long").repartition(5)
    links = [(r.u, r.v) for r in fingerprint_links(df, 4, tile=16).collect()]
    assert all(bin((u ^ v) % 2**64).count("1") <= 4 for u, v in links)
    want = components([int(f) % 2**64 for f in fps], 4)
    at = {int(f): i for i, f in enumerate(fps)}
    got = list(range(len(fps)))
    for u, v in links:
        a, b = got[at[u]], got[at[v]]
        got = [b if r == a else r for r in got]
    same = lambda root: {frozenset(i for i, r in enumerate(root) if r == x) for x in root}
    assert same(got) == same(want)


def test_links_of_a_dense_tile_stay_few():
    fps = np.arange(256, dtype=np.int64)  # all within eight bits
    assert len(tile_links(fps, fps, 8)) < 512


def test_groups_that_share_an_id_keep_a_row_each(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("left", "right"))
    docs = spark.createDataFrame([(1, one), (1, other), (2, one), (3, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in one_of_each_group(docs).collect()) == [(1, one), (1, other)]


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
