"""From raw documents to token ids, in stages that are each stored.

1. ``language``: documents without a recognisable language go.
2. ``lines``: lines that many documents share stay in one of them.
3. ``near_duplicates``: one document of each group of near-copies stays.
4. ``decontamination``: documents that contain a benchmark item go.
5. ``tokens``: the texts left, as byte-level BPE token ids.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the tables; all but the last return the
columns of ``docs``.  Rows that a stage keeps are complete: null or clashing
extra columns pass through as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from orgyard.llm.common import read, stored


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is known."""
    return language_id.with_language(docs).where(F.col("found.lang") != language_id.UNKNOWN).select("row.*")


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take shared lines out of all texts but one."""
    return line_dedup.drop_shared_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without benchmark items."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, text``: token ids, and the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.encode(docs, ranks, with_text=True).select(
        "doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", language),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each stored for the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
