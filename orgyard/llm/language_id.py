"""Language of whole texts, by string kernels.

Two texts are alike if they share many character n-grams of one to three
letters: the kernel is the number of n-grams present in both, over the
geometric mean of the numbers present in each.  Letters are lower-cased and
anything else counts as a blank.  The kernel is approximated with landmark
texts (Nystrom), and one ridge regression per language, against all others, is
fitted on a bounded sample of labelled texts.

Long texts are cut in windows, so that presence doesn't fill up; windows are
scored in batches, a 0/1 matrix of n-grams times the fitted weights, and a
text's scores are the means over its windows.  As the kernel is linear in the
n-grams, the landmarks are multiplied into the weights once, after fitting.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text when there is nothing to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import read

UNKNOWN = "und"
#: At most so many labelled texts of each language, and languages, are learned from.
SAMPLE_PER_LANGUAGE = 400
MOST_LANGUAGES = 50
SAMPLE_CHARS = 1500
LANDMARKS = 300
WINDOW = 2048
_FEATURES = 1 << 14
_BATCH = 256


def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a blank."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = point
    return table


def _presence(points: list[np.ndarray]) -> np.ndarray:
    """A 0/1 row of hashed n-grams for each array of code points."""
    out = np.zeros((len(points), _FEATURES), np.float32)
    for row, p in zip(out, points):
        gram = p.astype(np.uint32)
        for n in range(3):
            if n:
                gram = gram[:-1] * np.uint32(0x01000193) + p[n:]
            mixed = gram * np.uint32(0x9E3779B1)
            row[mixed >> np.uint32(18)] = 1
    return out


def _points(text: str, table: np.ndarray) -> np.ndarray:
    return table[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]


def fit(texts: list[str], labels: list[str], landmarks: int = LANDMARKS,
        penalty: float = 0.1) -> tuple[list[str], np.ndarray]:
    """The languages, and the weights of every n-gram for each of them."""
    names, table = sorted(set(labels)), _letters()
    x = _presence([_points(t, table) for t in texts])
    x /= np.sqrt(x.sum(1, keepdims=True)).clip(1)
    marks = x[np.random.default_rng(0).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    z = (x @ marks.T) @ root
    y = np.where(np.array(labels)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # every language weighs the same, however many texts it has
    weight = 1 / (y > 0).sum(0)[np.argmax(y, 1)][:, None]
    solved = np.linalg.solve(z.T @ (weight * z) + penalty / len(z) * np.eye(z.shape[1]), z.T @ (weight * y))
    return names, (marks.T @ (root @ solved)).astype(np.float32)


def predict(names: list[str], weights: np.ndarray) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for the column ``text``."""
    tables: list[np.ndarray] = []  # made once in each task

    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double"))
    def predicted(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(_letters())
        total, letters = np.zeros((len(texts), len(names))), np.zeros(len(texts))
        windows, owners = [], []

        def score():
            x = _presence(windows)
            size = np.array([np.count_nonzero(w != 32) for w in windows], float)
            scores = x @ weights / np.sqrt(x.sum(1, keepdims=True)).clip(1)
            np.add.at(total, owners, scores * size[:, None])
            np.add.at(letters, owners, size)
            windows.clear()
            owners.clear()

        for i, text in enumerate(texts):
            if text.is_valid:
                points = _points(text.as_py(), tables[0])
                for at in range(0, len(points), WINDOW):
                    windows.append(points[at:at + WINDOW])
                    owners.append(i)
                    if len(windows) == _BATCH:
                        score()
        if windows:
            score()
        known = letters > 0
        if not names:
            known[:] = False
        best = total.argmax(1) if names else letters.astype(int)
        top = total[np.arange(len(total)), best] / letters.clip(1) if names else letters
        return pa.StructArray.from_arrays(
            [pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
             pa.array(np.where(known, ((top + 1) / 2).clip(0, 1), 0.0))], ["lang", "score"])
    return predicted("text")


def is_held_out() -> Column:
    """A fixed quarter of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Fit on up to ``per_language`` texts of each language (pieces of up to
    SAMPLE_CHARS from anywhere in a text).  A hash of the id deals a language's
    texts into that many slots, and each slot keeps one, so that no task gets
    all texts of a common language."""
    start = 1 + F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("slot")
    order = Window.partitionBy("lang", "slot").orderBy(F.xxhash64("doc_id"), "doc_id", "piece")
    rows = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out()
                       & F.col("text").rlike(r"\p{L}"))
            .select("lang", "doc_id", slot, F.substring(F.col("text"), start.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"))
            .withColumn("n", F.row_number().over(order)).where("n = 1")
            .orderBy("slot", "lang").limit(per_language * MOST_LANGUAGES).collect())
    if not rows:
        return [], np.zeros((_FEATURES, 0), np.float32)
    return fit([r.piece for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame) -> DataFrame:
    """``row`` (the document as it came) and ``found`` (``lang``, ``score``)."""
    return docs.select(F.struct(*docs.columns).alias("row"), predict(*learn(docs)).alias("found"))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return (with_language(docs).select("row.doc_id", "found")
            .select("doc_id", is_held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"))
