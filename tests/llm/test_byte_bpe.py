"""Token ids against the tokenizer library run text by text, and round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from orgyard.llm.byte_bpe import PATTERN, VOCABULARY, decoded, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_same_ids_as_the_library_and_exact_round_trip(spark, ranks):
    rng = random.Random(2)
    # made-up texts with every kind of white space, digits and symbols
    odd = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0     　﻿​'sdtx12é½٣漢字🙂́!#"
    texts = ["".join(rng.choices(odd, k=rng.randint(1, 60))) for _ in range(500)]
    texts += ["It's  they'll\n\n  go <|endoftext|> now", "", None, "a" * 20_000, "word " * 30_000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, texts[4]), (None, "no id")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, ids string")
    got = (encode(docs.repartition(5), ranks, block_bytes=2_000)
           .select("doc_id", "ids", decoded("ids", ranks).cast("string").alias("text")).collect())
    library = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.text, r.ids) for r in got), key=key) == \
        sorted(((d, t or "", library.encode_ordinary(t or "")) for d, t in rows), key=key)


def test_no_rows(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode(docs, ranks).select(F.size("ids")).count() == 0
