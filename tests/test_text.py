"""HTML cleaning, tokens, stop words and hashed term frequencies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qamatch.functions import text
from qamatch.operators import features, training_sql
from qamatch.plans import training
from tests.compare import assert_same_rows

SAMPLE = '<p>a</p><pre><code>x\ny</code></pre><a href="u">b</a> http://e.org/r &amp;'


def _one(spark, column):
    return spark.createDataFrame([(SAMPLE,)], "s string").select(column.alias("v")).first().v


def test_clean_full(spark):
    assert _one(spark, text.clean_text(F.col("s"))) == " a   b    &amp;"


def test_clean_markup_only(spark):
    assert _one(spark, text.clean_text(F.col("s"), "markup_only")) == "ax\nyb http://e.org/r &amp;"


def test_tokenize_drops_empty_tokens(spark):
    df = spark.createDataFrame([(" The  Cat,\n\nsat. ",), (None,), ("\t \u000b",)], "s string")
    got = [r.t for r in df.select(text.tokenize("s").alias("t")).collect()]
    assert got == [["the", "cat,", "sat."], [], []]


def test_tokenize_keep_empty(spark):
    df = spark.createDataFrame([(" The  Cat,\n\nsat. ",), ("",), ("  ",), (None,)], "s string")
    got = [r.t for r in df.select(text.tokenize("s", keep_empty=True).alias("t")).collect()]
    assert got == [["", "the", "", "cat,", "", "sat."], [""], [], [""]]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "Cat", "THE", "is", "cat", "the.", "own"],)], "t array<string>")
    assert df.select(text.remove_stop_words("t").alias("t")).first().t == ["Cat", "cat", "the."]
    assert len(text.english_stop_words()) == 181


@pytest.mark.parametrize("name", ["clean_text", "clean_text_markup_only", "tokenize"])
def test_text_queries_match_sql(spark, sf001, name):
    sql = getattr(training_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(training, name)(spark, sf001), sql, sf001)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_tf_matches_murmur3(spark, sf0001):
    num_terms = 300
    tokens = training.remove_stop_words(spark, sf0001).collect()
    want = {}
    for r in tokens:
        for t in r.tokens:
            b = murmur3_32(t.encode("utf-8")) % num_terms
            want[(r.id, b)] = want.get((r.id, b), 0.0) + 1.0
    got = {(r.id, r.bucket): r.tf for r in training.hashed_tf(spark, sf0001).collect()}
    assert got == want
    sums = {}
    for (i, _), v in got.items():
        sums[i] = sums.get(i, 0) + v
    assert all(sums.get(r.id, 0) == len(r.tokens) for r in tokens)


def test_empty_text_has_no_tf_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "<p>the</p>"), (3, "word")], "id bigint, text string")
    tf = features.with_tf(features.with_terms(df))
    long = features.explode_nonzero(tf, "tf", "v", ["id"]).collect()
    assert {r.id for r in long} == {3}


def test_cleaning_agrees_with_sql_on_unusual_white_space(spark):
    import duckdb

    # Made-up bodies with vertical tabs, form feeds and CRLF around code blocks and URLs.
    bodies = [
        "<pre>\x0b<code>a\r\nb</code>\x0c</pre>x http://u.org/p\x0bq",
        "<p>T\x0bo</p><pre class='x'><code>1</code>\t</pre> https://e.org<br/>z",
        "<pre><code>one line</code></pre>  <pre><code>two\nlines</code></pre>",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [
        (r.c, tuple(r.t))
        for r in df.select(
            text.clean_text("body").alias("c"), text.tokenize(text.clean_text("body")).alias("t")
        ).collect()
    ]
    con = duckdb.connect()
    con.execute("CREATE TABLE questions AS SELECT * FROM (VALUES (1, ?), (2, ?), (3, ?)) v(id, body)", bodies)
    clean = dict(con.execute(training_sql.CLEAN_TEXT_SQL).fetchall())
    tokens = dict(con.execute(training_sql.TOKENIZE_SQL).fetchall())
    assert got == [(clean[i + 1], tuple(tokens[i + 1])) for i in range(3)]
