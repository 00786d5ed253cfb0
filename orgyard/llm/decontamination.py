"""Documents that contain items of a benchmark, also with other numbers or names.

Texts are reduced to templates: words are lower-cased, and each number, name
(a capitalised word inside a sentence) and unit after a number becomes a typed
placeholder.  Every ``width`` consecutive words of a template are hashed and
joined with those of the benchmark items; so are the plain lower-cased words, as
a text in lower case shows no names.  Where a document and an item meet,
they are laid side by side, and their placeholders must be consistent: a value
that the item repeats is the same value everywhere in the document too.  An
item is contained if consistent places hold ``coverage`` of its windows.

Everything is built-in Spark functions.  The windows of the documents are never
shuffled while the benchmark's distinct windows are at most
``BROADCAST_WINDOWS`` (two numbers and a hash each, so tens of megabytes);
beyond that the join is an ordinary shuffle.  Only matches go on, as one row
for each document, item and distance between the two.

Defined results: null and short texts contain nothing; rows that repeat a
``doc_id`` are looked at one by one; templates of windows with under half of
their words literal are left out, as they fit anything; an item with no other
window, or with under ``width`` words, is found where all its words stand in a
row, however few they are; repeated items are found each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.llm.common import checkpointed, join_same, read

WIDTH = 8
COVERAGE = 0.5
BROADCAST_WINDOWS = 1_000_000
#: Units that count as such after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr ms kb mb gb tb hz khz mhz ghz w kw v a "
         "percent euro euros dollar dollars pound pounds cent cents second seconds minute minutes hour hours day "
         "days week weeks month months year years meter meters metre metres mile miles gram grams liter liters "
         "litre litres degree degrees").split()
_NAME = "\u0001"  # stands before a name's letters


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """A text's words in lower case, names marked."""
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[^\s.!?:]\s)", _NAME)
    return F.filter(F.split(F.lower(marked), r"(?:[^\p{L}\p{N}" + _NAME + r".,]|[.,](?!\p{N}))+"), lambda w: w != "")


def _kind(words: Column, word: Column, i: Column) -> Column:
    """The placeholder for a word, or null for one that stays."""
    after_number = (i > 0) & F.element_at(words, F.greatest(i, F.lit(1))).between("0", ":")
    return (F.when(word < "\u0002", "<name>").when(word.between("0", ":"), "<number>")
            .when(after_number & word.isin(UNITS), "<unit>"))


def _plain(word: Column) -> Column:
    """A word without the mark of a name."""
    return F.when(word < "\u0002", F.substring(word, 2, 1 << 30)).otherwise(word)


def _plain_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(_plain(w)))


def _runs(hashes: Column, length: int) -> Column:
    """A hash for each ``length`` neighbours, made of the hashes of its halves."""
    if length == 1:
        return hashes

    def joined(left: Column, right: Column, shift: int) -> Column:
        both = F.greatest(F.size(right) - shift, F.lit(0))
        return F.zip_with(F.slice(left, 1, both), F.slice(right, shift + 1, both), lambda a, b: F.xxhash64(a, b))
    even = _let(_runs(hashes, length // 2), lambda half: joined(half, half, length // 2))
    return joined(even, hashes, length - 1) if length % 2 else even


def _windows(text: Column, width: int, short: tuple[int, ...] = ()) -> Column:
    """Arrays of hashes by place in a text: of the template's windows, of the
    plain words' windows, and of as many plain words as each of ``short`` says."""
    template = lambda words: F.transform(words, lambda w, i: F.xxhash64(F.coalesce(_kind(words, w, i), w)))
    return _let(_words(text), lambda words: _let(_plain_hashes(words), lambda plain: F.array(
        _let(template(words), lambda t: _runs(t, width)), _runs(plain, width), *[_runs(plain, m) for m in short])))


def _wanted(items: DataFrame, width: int) -> DataFrame:
    """``item_id, item_key, item_at, length, cell, window, whole``: the hashes to
    look for.  Those with the same ``cell`` stand for the same window; a
    ``whole`` item has one only, of its first words."""
    literal = lambda i: F.size(F.filter(F.slice("literal", i + 1, width), lambda w: w))
    windows = F.transform(F.arrays_zip(F.col("hashes")[0].alias("cell"), F.col("hashes")[1].alias("plain")), lambda w, i: F.when(
        2 * literal(i) >= width, w))
    # Stored first, as the steps below look at every word many times.
    read = checkpointed(items.select("item_id", "item_key", _words(F.col("item")).alias("words"),
                                     _windows(F.col("item"), width).alias("hashes")))
    read = checkpointed(read.withColumn("literal", F.transform("words", lambda w, i: _kind(F.col("words"), w, i).isNull())))
    read = read.withColumn("windows", windows)
    some = F.coalesce(F.exists("windows", lambda w: w.isNotNull()), F.lit(False))
    parts = (read.where(some).select("item_id", "item_key", F.posexplode("windows").alias("item_at", "both"))
             .where("both is not null")
             .select("item_id", "item_key", "item_at", F.lit(width).alias("length"), "both.cell",
                     F.explode(F.array("both.cell", "both.plain")).alias("window"), F.lit(False).alias("whole")))
    plain = _plain_hashes(F.col("words"))
    first = F.coalesce(*[F.get(_runs(plain, m), F.lit(0)) for m in range(width, 0, -1)])
    whole = read.where(~some & (F.size("words") > 0)).select(
        "item_id", "item_key", F.lit(0).alias("item_at"), F.least(F.size("words"), F.lit(width)).alias("length"),
        first.alias("cell"), first.alias("window"), F.lit(True).alias("whole"))
    return parts.union(whole).distinct()


def _slots(left: Column, right: Column, shift: Column, low: Column, high: Column) -> Column:
    """Distinct pairs of an item's and a document's values for the same slot;
    ``alike`` if both are of one kind, not a name and a word in lower case."""
    pairs = F.transform(F.sequence(low, high), lambda i: _let(
        F.struct(F.get(left, i).alias("item"), F.get(right, i + shift).alias("doc")),
        lambda p: F.when(_kind(left, p["item"], i).isNotNull(), F.struct(
            _plain(p["item"]).alias("item"), _plain(p["doc"]).alias("doc"),
            _kind(left, p["item"], i).eqNullSafe(_kind(right, p["doc"], i + shift)).alias("alike")))))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, text_key, item_id, covered, same_values`` for every item
    (``item_id``, ``text``) that a document contains: the share of its windows
    found, and whether all its numbers, names and units are unchanged."""
    key = F.xxhash64("text").alias("text_key")
    items = items.select("item_id", key.alias("item_key"), F.col("text").alias("item"))
    wanted = checkpointed(_wanted(items, width))
    totals = wanted.groupBy("item_id", "item_key", "whole").agg(F.countDistinct("cell").alias("total"))
    short = tuple(sorted(r.length for r in wanted.where(F.col("length") < width).select("length").distinct().collect()))
    small = wanted.count() <= BROADCAST_WINDOWS
    found = (docs.select("doc_id", key, F.explode(_windows(F.col("text"), width, short)).alias("hashes"))
             .select("doc_id", "text_key", F.posexplode("hashes").alias("at", "window"))
             .join(F.broadcast(wanted.drop("whole")) if small else wanted.drop("whole"), "window")
             .groupBy("doc_id", "text_key", "item_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("cell").alias("windows"), F.min("item_at").alias("low"),
                  (F.max(F.col("item_at") + F.col("length")) - 1).alias("high")))
    # Only documents with a match that is long enough are read again.
    met = (found.groupBy("doc_id", "text_key", "item_id", "item_key")
           .agg(F.collect_list(F.struct("shift", "windows", "low", "high")).alias("places"))
           .join(totals, ["item_id", "item_key"])
           .where(F.size(F.array_distinct(F.flatten("places.windows"))) >= coverage * F.col("total")))
    met = checkpointed(met)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("k"), "text").join(
        met.select(F.col("doc_id").alias("id"), F.col("text_key").alias("k")).distinct(), ["id", "k"], "left_semi")
    if met.where("doc_id is null").limit(1).count():  # nulls equal nothing in a plain join
        texts = texts.union(docs.where("doc_id is null").select("doc_id", F.xxhash64("text"), "text"))
    texts = texts.dropDuplicates(["id", "k"]).select("id", "k", _words(F.col("text")).alias("doc_words"))
    sides = (met.join(texts, met["doc_id"].eqNullSafe(texts["id"]) & (met["text_key"] == texts["k"]))
             .join(items.dropDuplicates(["item_id", "item_key"])
                   .select("item_id", "item_key", _words(F.col("item")).alias("item_words")), ["item_id", "item_key"]))
    places = F.transform("places", lambda p: F.struct(p["windows"].alias("windows"), p["shift"].alias("shift"), _slots(
        F.col("item_words"), F.col("doc_words"), p["shift"], p["low"], p["high"]).alias("slots")))
    in_full = lambda p: F.transform("item_words", _plain) == F.transform(
        F.slice("doc_words", F.greatest(p["shift"] + 1, F.lit(1)), F.size("item_words")), _plain)
    alike = lambda p: F.filter(p["slots"], lambda s: s["alike"])
    consistent = F.filter("sides", lambda p: F.when(F.col("whole"), in_full(p)).otherwise(
        F.size(F.array_distinct(alike(p)["item"])) == F.size(alike(p))))
    unchanged = F.exists("good", lambda p: F.forall(p["slots"], lambda s: s["item"].eqNullSafe(s["doc"])))
    return (sides.withColumn("sides", places).withColumn("good", consistent)
            .withColumn("covered", F.size(F.array_distinct(F.flatten("good.windows"))) / F.col("total"))
            .where(F.col("covered") >= coverage)
            .select("doc_id", "text_key", "item_id", "covered", unchanged.alias("same_values")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain an item of the benchmark."""
    hits = contaminated(docs.select("doc_id", "text"), items).select("doc_id", "text_key").distinct()
    left = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return join_same(left, hits, ["doc_id", "text_key"], "left_anti").select("row.*")


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return (contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
            .select("doc_id", "item_id", F.round("covered", 6).alias("covered"), "same_values").distinct())
