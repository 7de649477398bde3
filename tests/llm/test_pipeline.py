"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_one_row_of_each_group_of_similar_texts_stays(spark):
    # Made-up texts; ids repeat or are missing.
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [
        (1, text("a")), (1, text("a")), (2, text("a") + " end"), (2, text("b")),
        (None, text("c")), (None, text("c") + " end"), (None, text("b") + " end"), (3, None), (4, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()]
    assert len(left) == 5 and {(1, text("a")), (2, text("b")), (3, None), (4, "")} < set(left)
    assert [t.split()[0] for i, t in left if i is None] == ["c0"]


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (2, "other words " * 1500)], "doc_id long, text string")
    rows = corpus_pipeline.pack(spark, docs, "").toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [i for t in docs.collect() for i in [*tokenizer.encode(t.text, add_special_tokens=False).ids, 1]]
    assert sorted(np.frombuffer(b"".join(rows.ids), "<u4").tolist()) == sorted(want)


def test_stages_keep_columns_with_names_of_their_own(spark):
    text = lambda name: "\n".join(f"{name}{i} and more words" for i in range(9))
    docs = spark.createDataFrame([(1, text("a"), "x", 1), (2, text("a") + "\nrest", "y", 2), (3, None, None, 3)], "doc_id long, text string, removed string, _row long")
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text, r.removed) for r in left.collect()} == {(1, text("a"), "x"), (2, "rest", "y"), (3, None, None)}
    assert {(r.doc_id, r.removed, r._row) for r in corpus_pipeline.remove_near_duplicates(spark, left, "").collect()} == {(1, "x", 1), (2, "y", 2), (3, None, 3)}
