"""Corpus operators against their SQL statements and small hand-built tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qamatch.operators import checks, corpus, corpus_sql, vocabulary
from qamatch.plans import corpus_jobs
from qamatch.sources.staged import read_staged
from tests.compare import assert_same_rows

CASES = [
    ("best_answer", corpus_sql.BEST_ANSWER_SQL),
    ("originals", corpus_sql.ORIGINALS_SQL),
    ("originals_all_answers", corpus_sql.ORIGINALS_ALL_ANSWERS_SQL),
    ("duplicates", corpus_sql.DUPLICATES_SQL),
    ("duplicates_as_written", corpus_sql.DUPLICATES_AS_WRITTEN_SQL),
    ("duplicate_links", corpus_sql.DUPLICATE_LINKS_SQL),
    ("class_sizes", corpus_sql.CLASS_SIZES_SQL),
    ("duplicate_histogram", corpus_sql.DUPLICATE_HISTOGRAM_SQL),
    ("top_canonical_questions", corpus_sql.TOP_CANONICAL_QUESTIONS_SQL),
    ("corpus_summary", corpus_sql.CORPUS_SUMMARY_SQL),
    ("parse_creation_dates", corpus_sql.PARSE_CREATION_DATES_SQL),
    ("staged_table_checks", corpus_sql.STAGED_TABLE_CHECKS_SQL),
    ("link_integrity_report", corpus_sql.LINK_INTEGRITY_REPORT_SQL),
    ("duplicates_original_text", corpus_sql.DUPLICATES_ORIGINAL_TEXT_SQL),
    ("sql_over_views", corpus_sql.SQL_OVER_VIEWS_SQL),
    ("duplicate_lag", corpus_sql.DUPLICATE_LAG_SQL),
    ("answer_drift", corpus_sql.ANSWER_DRIFT_SQL),
    ("accepted_answer_check", corpus_sql.ACCEPTED_ANSWER_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same_rows(getattr(corpus_jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(corpus_jobs, name)(spark, odd), sql, odd)


@pytest.fixture(scope="module")
def tiny(spark):
    """Four questions, five answers, tags and links built by hand."""
    questions = spark.createDataFrame(
        [
            (1, "<p>sort a list</p>", "2020-01-01 00:00:00"),
            (2, "<p>order list items</p>", "2020-01-02 00:00:00"),
            (3, "<p>null pointer</p>", "2020-01-03 00:00:00"),
            (4, "<p>generic types</p>", "2020-01-04 00:00:00"),
        ],
        "id bigint, body string, creation_date string",
    )
    answers = spark.createDataFrame(
        [(10, 1, 5), (11, 1, 5), (12, 1, 2), (13, 4, 1), (14, 99, 7)],
        "id bigint, parent_id bigint, score int",
    )
    tags = spark.createDataFrame(
        [(1, "python"), (1, "java"), (2, "python"), (3, "java"), (4, "c#")], "id bigint, tag string"
    )
    links = spark.createDataFrame(
        [(2, 1, 3), (2, 1, 3), (77, 1, 3), (3, 1, 1)],
        "post_id bigint, related_post_id bigint, link_type_id int",
    )
    return questions, answers, tags, links


def test_best_answers_tie_goes_to_lowest_id(tiny):
    _, answers, _, _ = tiny
    got = sorted((r.parent_id, r.answer_id) for r in corpus.best_answers(answers).collect())
    assert got == [(1, 10), (4, 13), (99, 14)]


def test_best_answer_null_scores_rank_last(spark):
    answers = spark.createDataFrame(
        [(1, 5, None), (2, 5, -3), (3, 6, None), (4, 6, None)], "id bigint, parent_id bigint, score int"
    )
    got = {r.parent_id: (r.answer_id, r.score) for r in corpus.best_answers(answers).collect()}
    assert got == {5: (2, -3), 6: (3, None)}


def test_originals_one_row_per_allowed_tag(tiny):
    q, a, t, _ = tiny
    rows = sorted((r.tag, r.id, r.answer_id) for r in corpus.originals(q, a, t).collect())
    assert rows == [("java", 1, 10), ("python", 1, 10)]
    assert corpus.originals(q, a, t, answers_mode="all").count() == 6


def test_duplicates_take_their_own_text(tiny):
    q, a, t, links = tiny
    rows = sorted((r.tag, r.id, r.answer_id, r.text) for r in corpus.duplicates(q, a, t, links).collect())
    assert rows == [
        ("java", 2, 10, "<p>order list items</p>"),
        ("python", 2, 10, "<p>order list items</p>"),
    ]


def test_duplicates_as_written_multiplies_repeats(tiny):
    q, a, t, links = tiny
    rows = corpus.duplicates_as_written(q, a, t, links).collect()
    assert len(rows) == 18
    assert {r.text for r in rows} == {"<p>sort a list</p>"}


def test_link_integrity_covers_every_status(spark, tiny):
    q, a, t, links = tiny
    got = {r.status: r.n_links for r in checks.link_integrity_report(q, a, t, links).collect()}
    assert got == {
        "source_missing": 1,
        "target_missing": 0,
        "target_unanswered": 0,
        "target_not_tagged": 0,
        "ok": 1,
    }


def test_staged_checks_write_offending_rows(spark, sf0001, tmp_out):
    counts = {
        (r.table_name, r.rule): r.n_rows
        for r in corpus_jobs.staged_table_checks(spark, sf0001, reject_dir=tmp_out).collect()
    }
    assert len(counts) == 13
    rows = spark.read.parquet(f"{tmp_out}/rows")
    written = rows.where("table_name = 'answers' AND rule = 'orphan'").count()
    assert written == counts[("answers", "orphan")]
    sample = rows.where("table_name = 'answers' AND rule = 'orphan'").select("row").first()
    assert sample is None or '"parent_id"' in sample.row
    repeated = spark.read.parquet(f"{tmp_out}/repeated").where("table_name = 'questions'")
    extra = repeated.groupBy().sum("n_extra").first()[0]
    assert (extra or 0) == counts[("questions", "repeated_row")]


def test_hot_originals_join_equals_plain_join(spark, sf001):
    s = read_staged(spark, sf001)
    pairs = corpus.duplicate_link_pairs(s.postlinks)
    plain = corpus.label_links(pairs, s.questions, s.answers, s.tags, hot_min_rows=10**12)
    split = corpus.label_links(pairs, s.questions, s.answers, s.tags, hot_min_rows=3)
    hot = corpus.duplicate_link_pairs(s.postlinks).groupBy("related_post_id").count().where("count >= 3")
    assert hot.count() > 0
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


def test_hot_originals_in_integrity_report(spark, odd):
    s = read_staged(spark, odd)
    plain = checks.link_integrity_report(s.questions, s.answers, s.tags, s.postlinks, hot_min_rows=10**12)
    split = checks.link_integrity_report(s.questions, s.answers, s.tags, s.postlinks, hot_min_rows=2)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


def test_hot_originals_change_no_rows(spark, sf0001):
    s = read_staged(spark, sf0001)
    pairs = corpus.duplicate_link_pairs(s.postlinks)
    for job in (
        lambda hot: corpus.duplicates_as_written(s.questions, s.answers, s.tags, s.postlinks, hot_min_rows=hot),
        lambda hot: corpus.label_links(pairs, s.questions, s.answers, s.tags, text_from="original", hot_min_rows=hot),
        lambda hot: corpus.duplicate_lag(s.questions, s.tags, s.postlinks, hot_min_rows=hot),
    ):
        plain, split = (Counter(map(tuple, job(hot).collect())) for hot in (10**12, 3))
        assert plain == split and plain


def test_vocabulary_grows_alike_month_by_month(spark, tmp_path):
    draw = random.Random(3)
    rows = [("t" if i % 3 else "u", datetime.datetime(2019, 1 + i % 4, 1), " ".join(f"w{draw.randrange(4000)}" for _ in range(40))) for i in range(600)]
    rows += [("t", datetime.datetime(2019, 1, 2), None), ("t", datetime.datetime(2019, 2, 2), "<p></p>"), ("t", None, "undated")]
    texts = spark.createDataFrame(rows, "tag string, date timestamp_ntz, text string")
    once, monthly = str(tmp_path / "once"), str(tmp_path / "monthly")
    vocabulary.add_texts(texts, once)
    for month in range(1, 5):
        vocabulary.add_texts(texts.where(F.month("date") == month), monthly)
    found = {(row.tag, row.month): (row.n_rows, row.n_terms) for row in vocabulary.growth(spark, once).collect()}
    assert found == {(row.tag, row.month): (row.n_rows, row.n_terms) for row in vocabulary.growth(spark, monthly).collect()}
    for tag in "tu":
        seen = set()
        for month in range(1, 5):
            held = [text for name, date, text in rows if name == tag and date and date.month == month]
            seen |= {word for text in held if text and text[0] == "w" for word in text.split()}
            n_rows, n_terms = found[tag, f"2019-{month:02}"]
            assert n_rows == len(held) and abs(n_terms - len(seen)) <= 0.05 * len(seen)
