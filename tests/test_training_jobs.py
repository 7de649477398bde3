"""Whole training jobs on a small made-up archive whose answers are easy to tell apart."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from qamatch.plans import training
from qamatch.schemas import STAGED

ANSWERS = {1: (101, "python", "socket timeout retry"), 2: (102, "python", "matrix plot axis"), 3: (103, "java", "thread lock wait")}
COPIES = 40


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two classes for python and one for java, 40 duplicates each, and one newly asked question."""
    folder = str(tmp_path_factory.mktemp("archive"))
    draw = random.Random(8)

    def body(words: str) -> str:
        own = draw.choices(words.split(), k=4)
        return "<p>" + " ".join(own + draw.choices(["help", "code", "error", "value", "list"], k=5)) + "</p>"

    def row(table: str, **values):
        return tuple(values.get(f.name) for f in STAGED[table].fields)

    tables = {name: [] for name in ("questions", "answers", "tags", "postlinks")}
    for question, (answer, tag, words) in ANSWERS.items():
        tables["answers"].append(row("answers", id=answer, parent_id=question, score=1))
        tables["tags"].append(row("tags", id=question, tag=tag))
        for i in range(COPIES + 1):
            post = question if i == 0 else 1000 * question + i
            tables["questions"].append(row("questions", id=post, body=body(words)))
            if i:
                tables["postlinks"].append(row("postlinks", id=post, post_id=post, related_post_id=question, link_type_id=3))
    dumps = {
        "Questions": "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n9001,NA,NA,NA,1,new,matrix plot axis plot\n",
        "Tags": "Id,Tag\n9001,python\n",
    }
    tables["csv_dumps"] = [(f"d/{k}-1.csv", dt.datetime(2019, 8, 1), len(v), bytearray(v.encode())) for k, v in dumps.items()]
    for name, rows in tables.items():
        spark.createDataFrame(rows, STAGED[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_class_gets_a_model(spark, root):
    models = {(r.tag, r.answer_id): r for r in training.ovr_train(spark, root).collect()}
    assert set(models) == {("python", 101), ("python", 102), ("java", 103)}
    only = models["java", 103]
    assert only.intercept > 0 and only.coef == [0.0] * 300


def test_rank_by_class(spark, root):
    rows = {(r.tag, r.answer_id): (r.n_test, r.average_rank) for r in training.rank_by_class(spark, root).collect()}
    assert rows == {("python", 101): (10, 1.0), ("python", 102): (10, 1.0), ("java", 103): (10, 1.0)}


def test_new_question_finds_its_answer(spark, root):
    ranked = [(r.id, r.position, r.answer_id) for r in training.rank_answers_new_questions(spark, root).orderBy("position").collect()]
    assert ranked == [(9001, 1, 102), (9001, 2, 101)]
    assert [r.answer_id for r in training.top_answers(spark, root, k=1).collect()] == [102]


def test_evaluations_agree(spark, root, tmp_out):
    want = {"python": (2, 1.0), "java": (1, None), "javascript": (0, None)}
    assert {r.tag: (r.num_classes, r.average_rank) for r in training.evaluate_by_tag(spark, root).collect()} == want
    stored = training.train_from_corpus(spark, root).collect()
    assert {r.tag: (r.num_classes, r.average_rank) for r in stored} == want
    assert {r.tag: (r.threshold, r.n_test) for r in stored} == {"python": (12, 20), "java": (12, 10), "javascript": (12, 0)}
    for job in (training.train_evaluate_tag, training.train_evaluate_unweighted):
        assert [tuple(r) for r in job(spark, root).collect()] == [("python", 20, 300, 2, 1.0)]
    lines = [r.line for r in training.run_report(spark, root, report_dir=tmp_out + "/report").orderBy("line_no").collect()]
    assert lines[2:] == ["Number of answer classes: 2", "Average rank: 1.0"]
    assert [r.value for r in spark.read.text(tmp_out + "/report").select("value").collect()] == lines


def test_backtest_ranks_later_duplicates(spark, root, tmp_out):
    # Made-up later links: a new duplicate for each python answer, a known one, one withdrawn again, and one of an answer without a class.
    more = {
        "questions": [(7000, "matrix plot axis"), (7001, "socket timeout retry"), (7002, "socket"), (7003, "rare"), (8000, "rare")],
        "answers": [(800, 8000, 1)],
        "tags": [(8000, "python")],
        "postlinks": [],
    }
    columns = {"questions": "id long, body string", "answers": "id long, parent_id long, score int", "tags": "id long, tag string", "postlinks": "id long"}
    for name, rows in more.items():
        staged = spark.read.parquet(f"{root}/{name}.parquet")
        staged.unionByName(spark.createDataFrame(rows, columns[name]), allowMissingColumns=True).write.parquet(f"{tmp_out}/{name}.parquet")
    element = '<row Id="{}" CreationDate="2019-07-01T00:00:00.000" PostId="{}" RelatedPostId="{}" LinkTypeId="{}" />'
    links = [(91, 7000, 2, 3), (92, 7001, 1, 3), (93, 1001, 1, 3), (94, 7002, 1, 3), (94, 7002, 1, 1), (95, 7003, 8000, 3)]
    lines = [("links/1.xml", i + 1, element.format(*link)) for i, link in enumerate(links)]
    spark.createDataFrame(lines, STAGED["postlink_xml"]).write.parquet(f"{tmp_out}/postlink_xml.parquet")
    rows = {r.tag: tuple(r)[1:] for r in training.backtest_later_duplicates(spark, tmp_out).collect()}
    assert rows == {"python": (2, 3, 2, 1.0), "java": (1, 0, 0, None), "javascript": (0, 0, 0, None)}


def test_model_summaries(spark, root):
    shares = {r.answer_id: (r.n_test, r.n_pos, r.observed_share) for r in training.model_calibration(spark, root).collect()}
    assert shares == {101: (20, 10, 0.5), 102: (20, 10, 0.5), 103: (10, 10, 1.0)}
    wide = training.class_scores_wide(spark, root).collect()
    assert len(wide) == 30 and all((r.prob_1 is None) == (r.tag == "java") for r in wide)
    terms = {r.tag: (r.n_rows, r.n_terms) for r in training.distinct_terms_by_tag(spark, root).collect()}
    assert terms == {"python": (82, 11), "java": (41, 8), "javascript": (0, 0)}
