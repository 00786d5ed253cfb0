"""Reply trees: made-up messages, formatted and read back."""

import random

from pyspark.sql import functions as F

from orgyard.llm.chat import format_trees, learned_text, turns

SCHEMA = "tree_id long, id long, parent_id long, score double, role string, text string, path string"
TEXTS = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|<\\\\||>\n\n", "", None, "é🙂\n", "plain $1 \\ text"]


def read_back(spark, rows, branches):
    out = format_trees(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3), branches)
    got = out.select("tree_id", "branch", turns(F.col("text")).alias("turns"),
                     learned_text(F.col("text"), F.col("loss_spans")).alias("learned")).collect()
    return {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in got}


def expected(rows, branches):
    out, trees = {}, {}
    for r in rows:
        trees.setdefault(r[0], {})[r[1]] = r
    for tree, nodes in trees.items():
        paths = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path.append(nodes[at])
                at = nodes[at][2]
            paths.append((-sum(r[3] or 0 for r in path), leaf, path[::-1]))
        for n, (_, _, path) in enumerate(sorted(paths)[:branches], 1):
            told = [(r[4] or "", r[5] or "") for r in path]
            out[tree, n] = told, "".join(t for role, t in told if role == "assistant")
    return out


def test_best_branches_of_random_trees(spark):
    rng = random.Random(6)
    roles = ["user", "assistant", "assistant", None, "a|b\n%7C"]
    rows = [(t, 10 * i, 10 * rng.randrange(i) if i else None, rng.choice([None, 1.0, 2.0, -1.0]), rng.choice(roles),
             rng.choice(TEXTS)) for t in range(12) for i in range(rng.randint(1, 40))]
    rows += [(99, i, i - 1 if i else None, None, "assistant", f"{i} ") for i in range(300)]  # one long branch
    for branches in (1, 3):
        assert read_back(spark, rows, branches) == expected(rows, branches)


def test_odd_trees(spark):
    circle = [(1, 1, 2, 0.0, "user", "a"), (1, 2, 1, 0.0, "user", "b"), (1, 3, 2, 0.0, "user", "c")]
    orphan = [(2, 5, 77, None, "user", "lost parent"), (2, 6, 5, None, "assistant", "<|x")]
    repeated = [(3, 1, None, 0.0, "user", "q"), (3, 1, None, 0.0, "user", "q"), (3, 2, 1, 0.0, "assistant", "long " * 50_000)]
    got = read_back(spark, circle + orphan + repeated + [(None, 1, None, 0.0, "user", "x")], 2)
    assert got == {(2, 1): ([("user", "lost parent"), ("assistant", "<|x")], "<|x"),
                   (3, 1): ([("user", "q"), ("assistant", "long " * 50_000)], "long " * 50_000)}


def test_branches_are_ranked_by_their_sums(spark):
    # Made up for this test: the leaf with the lower score ends the better branch.
    rows = [(1, 1, None, 0.0, "user", "a"), (1, 2, 1, 9.0, "assistant", "b"), (1, 3, 2, 1.0, "user", "c"),
            (1, 4, 1, 2.0, "assistant", "d")]
    assert read_back(spark, rows, 2) == expected(rows, 2)


def test_no_rows(spark):
    assert format_trees(spark.createDataFrame([], SCHEMA)).count() == 0
