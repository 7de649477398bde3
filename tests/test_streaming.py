"""Streaming ingest of dump files landing in a folder, with restarts."""

from __future__ import annotations

import datetime as dt
import os

from qamatch.streaming import dumps

HEADER = "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"


def _land_csv(folder: str, name: str, body: str, when: dt.datetime) -> None:
    path = os.path.join(folder, "dumps", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write((HEADER + body).encode("latin-1"))
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_question_stream_orders_versions_by_file_time(spark, tmp_path):
    # Made-up question dump files; the third arrives last but is the oldest.
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    staged = spark.createDataFrame(
        [(1, "old title", "<p>old</p>", 1, "2019-01-01 00:00:00", None, 7)],
        "id bigint, title string, body string, score int, creation_date string, "
        "closed_date string, owner_user_id bigint",
    )
    _land_csv(landing, "Questions-001.csv", '1,7,2019-07-01T00:00:00Z,NA,5,first,"<p>a</p>"\n'
              '2,8,2019-07-01T00:00:00Z,NA,1,new,"<p>b,\nc</p>"\n', dt.datetime(2019, 7, 2))
    dumps.ingest_question_stream(spark, landing, work)
    first = {r.id: r.title for r in dumps.current_questions(spark, staged, work).collect()}
    assert first == {1: "first", 2: "new"}

    _land_csv(landing, "Questions-002.csv", "1,7,2019-08-01T00:00:00Z,NA,6,second,x\nnot an id,1,2,3,4,5,6\n",
              dt.datetime(2019, 8, 2))
    _land_csv(landing, "Questions-000.csv", "1,7,2019-06-01T00:00:00Z,NA,2,stale,y\n3,9,NA,NA,NA,NA,NA\n",
              dt.datetime(2019, 6, 2))
    dumps.ingest_question_stream(spark, landing, work)
    final = {r.id: r for r in dumps.current_questions(spark, staged, work).collect()}
    assert {i: r.title for i, r in final.items()} == {1: "second", 2: "new", 3: None}
    assert final[2].body == "<p>b,\nc</p>"
    assert final[1].creation_date == dt.datetime(2019, 8, 1)

    # A restart with nothing new changes nothing and logs no batch twice.
    dumps.ingest_question_stream(spark, landing, work)
    again = {r.id: r.title for r in dumps.current_questions(spark, staged, work).collect()}
    assert again == {1: "second", 2: "new", 3: None}
    rejected = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [(r.record_no, r.reason) for r in rejected] == [(2, "bad_id")]


def _land_xml(folder: str, name: str, rows: list[str]) -> None:
    path = os.path.join(folder, "postlinks", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    lines = ['﻿<?xml version="1.0" encoding="utf-8"?>', "<postlinks>", *rows, "</postlinks>"]
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")


def test_link_stream_keeps_latest_state_and_labels_final_links(spark, tmp_path):
    # Made-up link dump files: link 10 turns from duplicate into merely linked.
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    questions = spark.createDataFrame(
        [(1, "<p>orig</p>", "2019-01-01 00:00:00"), (2, "<p>dup</p>", "2019-02-01 00:00:00"),
         (3, "<p>dup2</p>", "2019-03-01 00:00:00")],
        "id bigint, body string, creation_date string",
    )
    answers = spark.createDataFrame([(100, 1, 3)], "id bigint, parent_id bigint, score int")
    tags = spark.createDataFrame([(1, "python")], "id bigint, tag string")
    _land_xml(landing, "2019-07/PostLinks-000.xml", [
        '  <row Id="10" CreationDate="2019-07-01T00:00:00.000" PostId="2" RelatedPostId="1" LinkTypeId="3" />',
        '  <row Id="11" CreationDate="2019-07-01T00:00:00.000" PostId="3" RelatedPostId="1" LinkTypeId="3" />',
        '  <row Id="12" CreationDate="2019-07-0',
    ])
    dumps.ingest_link_stream(spark, landing, work, label_with=(questions, answers, tags))
    _land_xml(landing, "2019-08/PostLinks-000.xml", [
        '  <row Id="10" CreationDate="2019-08-01T00:00:00.000" PostId="2" RelatedPostId="1" LinkTypeId="1" />',
    ])
    dumps.ingest_link_stream(spark, landing, work, label_with=(questions, answers, tags))
    links = {r.id: r.link_type_id for r in dumps.current_links(spark, work).collect()}
    assert links == {10: 1, 11: 3}
    rows = [(r.tag, r.id, r.answer_id, r.text) for r in dumps.labelled_duplicates(spark, work).collect()]
    assert rows == [("python", 3, 100, "<p>dup2</p>")]


def test_a_link_batch_shuffles_only_its_own_questions(spark):
    questions = spark.createDataFrame(
        [(i, f"<p>{i}</p>", "2019-01-01 00:00:00") for i in (1, 1, 2, 3)], "id bigint, body string, creation_date string"
    )
    targets = spark.createDataFrame([(9, "python", 90), (9, "java", 90)], "related_post_id bigint, tag string, answer_id bigint")
    version = "struct<rank:int,time:timestamp,path:string,pos:bigint>"
    links = spark.createDataFrame(
        [(5, (1, None, "a", 1), 1, 9), (6, (1, None, "a", 2), 4, 9)], f"id bigint, _version {version}, post_id bigint, related_post_id bigint"
    )
    rows = dumps._label_link_rows(links, questions, targets)
    assert sorted((r.id, r.tag, r.answer_id, r.text) for r in rows.collect()) == [(1, "java", 90, "<p>1</p>"), (1, "python", 90, "<p>1</p>")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "strategy=broadcast" in plan
