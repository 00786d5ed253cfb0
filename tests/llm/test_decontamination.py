"""Benchmark items in made-up documents: copied, re-parameterised and absent."""

import os
import re

from orgyard.llm import decontamination
from orgyard.llm.decontamination import contaminated, decontamination_job, without_contaminated

ITEM = ("A farmer called Anna sells 12 crates of ripe apples for 30 dollars each, and then buys 12 hens "
        "from a neighbour called Boris. How much money does Anna have left after she pays 5 dollars per hen?")
OTHER = ITEM.replace("Anna", "Carla").replace("12", "7").replace("30", "4.5").replace("Boris", "Emil")
MIXED = ITEM.replace("12 crates", "7 crates").replace("called Anna", "called Carla")
PLAIN = "the quick brown fox jumps over the lazy dog while the old grey cat sleeps near the warm stove"


def documents(spark):
    rows = [(1, f"Some text before. {ITEM} And after."), (2, f"x {OTHER}"), (3, f"intro {MIXED} end"), (4, PLAIN.upper()),
            (5, "A farmer called Anna sells crates. " * 40), (6, None), (7, ""), (None, PLAIN), (2, "clean"),
            (8, "12 13 14 15 16 17 18 19 20 " * 50), (9, "long " * 50_000 + PLAIN), (9, "long " * 50_000 + PLAIN)]
    return spark.createDataFrame([(d, t, 1, "k") for d, t in rows], "doc_id long, text string, item_id int, window string")


def items(spark):
    return spark.createDataFrame([(10, ITEM), (11, PLAIN), (12, None), (13, "too short"), (11, PLAIN)],
                                 "item_id long, text string")


def test_copies_and_changed_values_are_found(spark):
    got = {(r.doc_id, r.item_id, r.same_values) for r in contaminated(documents(spark), items(spark)).collect()}
    assert got == {(1, 10, True), (2, 10, False), (4, 11, True), (None, 11, True), (9, 11, True)}


def test_the_rest_is_kept(spark):
    docs = documents(spark)
    kept = without_contaminated(docs, items(spark))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8]


def test_large_benchmarks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert contaminated(documents(spark), items(spark)).count() == 5


def test_short_items_and_lower_case(spark):
    named = ("Then Anna Berg met Boris Lang near Ulm while old Carla Roth and young Emil Voss sat with Doris Kern in Bonn "
             "until they all went home by the last train")
    numbers = "Add 12 and 13 and 14 15 16 17 18 19 20 21 22 23"
    bench = [(1, "What is the capital of Peru?"), (2, numbers[4:]), (3, named), (4, "?"), (5, "Solve 7 x")]
    docs = [(1, "so: what is the Capital of Peru"), (2, f"x {numbers} y"), (3, f"and {named.lower()} too"),
            (4, numbers.replace("23", "24")), (5, "what is the capital of Chile"), (6, "solve 7 x"), (7, "x solve 7"),
            (8, f"so {named.lower().replace('doris', 'dora')}")]
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in got} == {
        (1, 1, True), (2, 2, True), (3, 3, True), (6, 5, True), (8, 3, False)}


def test_no_rows(spark):
    assert contaminated(documents(spark).limit(0), items(spark)).count() == 0
    assert contaminated(documents(spark), items(spark).limit(0)).count() == 0


def test_sample_tables(spark, sf01):
    """All documents that hold an item as it stands are found, and no others."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()
    bench = spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).collect()
    flat = lambda t: " ".join(re.findall(r"\w+", (t or "").lower()))
    want = {(d.doc_id, b.item_id) for b in bench for d in docs if flat(b.text) in flat(d.text)}
    assert {(r.doc_id, r.item_id) for r in decontamination_job(spark, sf01).collect()} == want
