"""Held-out accuracy of the language classifier, and its odd rows."""

import os

from pyspark.sql import functions as F

from orgyard.llm.language_id import language_id_job, with_language


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang", "text")
    got = language_id_job(spark, sf01).join(docs, "doc_id").where(
        F.col("held_out") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    n, right, low, high = got.agg(F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                  F.min("score"), F.max("score")).first()
    assert n > 150 and right > 0.97 and 0 <= low <= high <= 1


def test_odd_rows(spark):
    english, french = "the house and the garden ", "la maison et le jardin "
    rows = [(i, "en", english * (i % 5 + 1)) for i in range(40)] + [(i, "fr", french * 3) for i in range(40, 80)]
    rows += [(90, "fr", None), (91, None, ""), (92, None, "123 !?"), (93, "en", french * 9000), (None, None, english),
             (5, "en", english)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, lang string, text string, score double")
    got = {(r.row.doc_id, r.row.text): r.found for r in with_language(docs).collect()}
    for doc, _, text in rows:
        want = "und" if doc in (90, 91, 92) else "fr" if "maison" in text else "en"
        assert got[doc, text].lang == want
    nothing = with_language(docs.withColumn("lang", F.lit(None).cast("string"))).select("found.*").distinct()
    assert [tuple(r) for r in nothing.collect()] == [("und", 0.0)]
    assert with_language(docs.limit(0)).count() == 0
