"""Reply trees formatted as conversations for training.

Messages name the message that they answer.  Iterative self-joins, doubling the
distance each time, give every message its root, depth and score so far; the
leaves are the ends of the branches, ranked by their summed scores, and the
best branches of each tree are walked back to the root by the same distances.
Only ids and scores take part in these joins.  Texts are gathered once per
tree, and each chosen path becomes one conversation:

    <|im_start|>role
    text<|im_end|>
    ...

Inside texts, a backslash is put after the ``<`` of anything that could be read
as a control string (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so
:func:`turns` reads back exactly what was written.  ``loss_spans`` has the
start and length of every assistant text in the formatted string.

Defined results: a null text or role is empty; messages that repeat an id are
one message (the least); messages without a tree or an id are left out; a message whose parent is missing starts a tree part
of its own; members of a circle of replies have no root and are left out; a
null score is 0; equal scores go by the smaller leaf id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgyard.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """A role on one line, without control strings."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("|", "%7C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role(header: Column) -> Column:
    for plain, code in (("|", "%7C"), ("\n", "%0A"), ("%", "%25")):
        header = F.replace(header, F.lit(code), F.lit(plain))
    return header


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, branch, path``: the ``branches`` best root-to-leaf paths of
    each tree.  ``messages`` has ``tree_id, id, parent_id, score``.  A path is
    an array of (far, place): how far from the leaf, and the message's number
    in the order of the tree's ids."""
    in_order = Window.partitionBy("tree_id").orderBy("id")
    nodes = (messages.groupBy("tree_id", "id").agg(F.min(F.struct("parent_id", "score")).alias("m"))
             .select("tree_id", "m.parent_id", F.row_number().over(in_order).alias("place"), "id",
                     F.coalesce("m.score", F.lit(0)).cast("double").alias("score")))
    parents = nodes.select("tree_id", F.col("id").alias("parent_id"), F.col("place").alias("up"),
                           F.col("score").alias("gain"))
    nodes = stored(nodes.join(parents, ["tree_id", "parent_id"], "left")
                   .select("tree_id", "place", "up", "score", "gain"), "messages")
    # jumps[n] leads 2^n messages up and has their summed scores
    jumps, most = [nodes.where("up is not null").select("tree_id", "place", "up", "gain")], nodes.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) <= 2 * most:
        above = jumps[-1].select("tree_id", F.col("place").alias("up"), F.col("up").alias("next"), F.col("gain").alias("more"))
        jumps.append(stored(jumps[-1].join(above, ["tree_id", "up"]).select(
            "tree_id", "place", F.col("next").alias("up"), (F.col("gain") + F.col("more")).alias("gain")), "jumps"))
    circles = not jumps[-1].isEmpty()
    tree = Window.partitionBy("tree_id")
    leaves = (nodes.join(jumps[0].select("tree_id", F.col("up").alias("place")), ["tree_id", "place"], "left_anti")
              .select("tree_id", F.col("place").alias("leaf"), F.col("score").alias("total"), F.col("place").alias("at"),
                      F.count(F.lit(1)).over(tree).alias("leaves")))
    ranked = leaves
    if circles or not leaves.where("leaves > 1").isEmpty():
        for jump in reversed(jumps):  # every distance is one sum of powers of two
            ranked = (ranked.join(jump.withColumnRenamed("place", "at"), ["tree_id", "at"], "left")
                      .select("tree_id", "leaf", (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
                              F.coalesce("up", "at").alias("at")))
        if circles:
            ranked = ranked.join(jumps[0].select("tree_id", F.col("place").alias("at")), ["tree_id", "at"], "left_anti")
    rank = F.row_number().over(tree.orderBy(F.desc("total"), "leaf"))
    paths = (ranked.select("tree_id", rank.alias("branch"), F.col("leaf").alias("place"), F.lit(0).alias("far"))
             .where(F.col("branch") <= branches))
    for n in reversed(range(len(jumps))):
        both = F.array(F.struct("place", "far"), F.struct(F.col("up").alias("place"), (F.col("far") + (1 << n)).alias("far")))
        paths = (paths.join(jumps[n].drop("gain"), ["tree_id", "place"], "left")
                 .select("tree_id", "branch", F.explode(F.filter(both, lambda m: m["place"].isNotNull())).alias("m"))
                 .select("tree_id", "branch", "m.*"))
    return paths.groupBy("tree_id", "branch").agg(F.sort_array(
        F.collect_list(F.struct("far", "place")), asc=False).alias("path"))


def _formatted(path: Column) -> Column:
    """The string for an array of (role, text), and its learned spans."""
    heads = F.transform(path, lambda m: F.concat(F.lit(START), _header(m["role"]), F.lit("\n")))
    turns = F.transform(path, lambda m: F.concat(F.lit(START), _header(m["role"]), F.lit("\n"),
                                                 escaped(m["text"]), F.lit(END + "\n")))
    sizes = F.transform(F.arrays_zip(heads.alias("head"), turns.alias("turn"), path.alias("message")),
                        lambda t: F.struct(F.length(t["head"]).alias("head"), F.length(t["turn"]).alias("turn"),
                                           (t["message"]["role"] == LEARNED_ROLE).alias("learned")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(sizes, nothing, lambda s, t: F.struct(
        (s["at"] + t["turn"]).alias("at"),
        F.when(t["learned"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + t["head"]).alias("start"), (t["turn"] - t["head"] - len(END) - 1).alias("length")))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return F.struct(F.array_join(turns, "").alias("text"), spans.alias("loss_spans"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, branch, text, loss_spans``: one formatted conversation for
    each of the best ``branches`` of each tree.  ``messages`` has ``tree_id, id,
    parent_id, score, role, text``."""
    messages = messages.where("tree_id is not null and id is not null")
    paths = best_paths(messages.select("tree_id", "id", "parent_id", "score"), branches)
    texts = (messages.groupBy("tree_id").agg(F.array_sort(F.collect_list(F.struct(
        "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("all"))
        .select("tree_id", F.filter("all", lambda m, i: (i == 0) | (
            m["id"] != F.get("all", F.greatest(i - 1, F.lit(0)))["id"])).alias("all")))
    path = F.transform("path", lambda p: F.get("all", p["place"] - 1))
    return (texts.join(paths, "tree_id").select("tree_id", "branch", path.alias("path"))
            .select("tree_id", "branch", _formatted(F.col("path")).alias("f")).select("tree_id", "branch", "f.*"))


def turns(text: Column) -> Column:
    """The (role, text) pairs that a formatted conversation was made of."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        _role(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(_between(p)).alias("text")))


def _between(part: Column) -> Column:
    """A turn's text: after the role's line, before the end mark."""
    head = F.length(F.substring_index(part, "\n", 1)) + 1
    return F.substring(part, head + 1, F.length(part) - head - (len(END) + 1))


def learned_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(text, s["start"] + 1, s["length"]))), "")
