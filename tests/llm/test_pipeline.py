"""All stages over small made-up documents, with odd rows and clashing columns."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = [(i, f"{prose(80)}\nown line of text {prose(12)}") for i in range(30)]
    item, shared = prose(40), "this very line stands in many of the documents"
    rows = clean + [(100, clean[0][1]), (101, clean[1][1]), clean[2]]                   # copies and a repeated row
    rows += [(102, f"{prose(50)} {item} {prose(50)}")]                                  # holds a benchmark item
    rows += [(i, f"{prose(60)}\n{shared}") for i in range(110, 115)]
    rows += [(120, None), (121, ""), (122, "123 456"), (None, prose(70))]
    docs = spark.createDataFrame([(d, t, "en", 1, "k") for d, t in rows],
                                 "doc_id long, text string, lang string, fp int, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert len(texts) == kept.count()
    assert texts.keys() == {*range(30), *range(110, 115), None}
    assert [d for d in range(110, 115) if shared in texts[d]] == [114]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in final.collect()} == texts
    assert all(r.ids for r in final.collect())


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
