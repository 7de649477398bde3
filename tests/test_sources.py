"""CSV and XML dump parsing, JDBC-free sinks and the corpus datasets."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from qamatch.operators import corpus, merge
from qamatch.plans import ingest
from qamatch.schemas import ANSWERS
from qamatch.sources import csv_dumps, sinks, xml_dumps
from qamatch.sources.staged import read_staged, read_table


def _files(spark, items):
    return spark.createDataFrame(
        [(p, dt.datetime(2019, 8, 1), len(c), bytearray(c)) for p, c in items],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_csv_records_match_python_csv(spark, sf001):
    files = read_table(spark, sf001, "csv_dumps")
    got = {(r.path, r.record_no): list(r.fields) for r in csv_dumps.parse_dumps(files).collect()}
    want = {}
    for r in files.collect():
        recs = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("latin-1"), newline="")) if x]
        for i, f in enumerate(recs[1:], 1):
            want[(r.path, i)] = f
    assert got == want


def test_csv_hand_made_file(spark):
    # Made-up dump file: Latin-1 text, quotes, a comma, a backslash, LF and CRLF
    # inside a quoted body, the NA marker, the text null and a bad id.
    body = 'caf\xe9 says ""hi"", a\\b\nline2\r\nline3'
    text = (
        "Id,OwnerUserId,CreationDate,ParentId,Score,Body\r\n"
        f'1,NA,2019-07-01T00:00:00Z,5,3,"{body}"\n'
        '2,7,not a date,5,x,null\n'
        'abc,7,2019-07-01T00:00:00Z,5,1,b\n'
        '3,7,2019-07-01T00:00:00Z,5,1,b,extra\n'
        "Id,OwnerUserId,CreationDate,ParentId,Score,Body\n"
    )
    files = _files(spark, [("dumps/2019-08/Answers-000-1.csv", text.encode("latin-1"))])
    rows = {r.id: r for r in csv_dumps.load_kind(files, "Answers").collect()}
    assert set(rows) == {1, 2}
    assert rows[1].body == 'caf\xe9 says "hi", a\\b\nline2\r\nline3'
    assert rows[1].owner_user_id is None
    assert rows[1].creation_date == dt.datetime(2019, 7, 1)
    assert rows[2].creation_date is None and rows[2].score is None and rows[2].body == "null"
    q = {(r.record_no, r.reason) for r in csv_dumps.quarantine(csv_dumps.parse_dumps(files)).collect()}
    assert q == {(3, "bad_id"), (4, "field_count"), (5, "header")}


def test_csv_broken_quotes_are_kept_aside(spark):
    # Made-up tag dump: text after a closing quote, then a quote that is never closed.
    text = 'Id,Tag\n1,java\n5,"abc"x\n,c\n2,"a ""b"""\n7,"open, \n8,python\n9,java\n'
    files = _files(spark, [("dumps/Tags-1.csv", text.encode("latin-1"))])
    assert {(r.id, r.tag) for r in csv_dumps.load_kind(files, "Tags").collect()} == {(1, "java"), (2, 'a "b"')}
    rejected = {r.record_no: (r.reason, r.raw) for r in csv_dumps.quarantine(csv_dumps.parse_dumps(files)).collect()}
    assert rejected == {
        2: ("field_count", '5,"abc"x'), 3: ("bad_id", ",c"), 5: ("field_count", '7,"open, \n8,python\n9,java\n'),
    }


def test_xml_lines(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, '﻿<?xml version="1.0" encoding="utf-8"?>'),
            ("f", 2, "<postlinks>"),
            ("f", 3, '  <row Id="1" PostId="5" RelatedPostId="a&amp;b" LinkTypeId="3" />'),
            ("f", 4, '  <row Id="2" PostId="6"></row>'),
            ("f", 5, '  <row Id="3" CreationDate="2019'),
            ("f", 6, "</postlinks>"),
        ],
        "file string, line_no bigint, line string",
    )
    recs = {r.line_no: r for r in xml_dumps.row_records(lines).collect()}
    assert set(recs) == {3, 4}
    assert recs[3].RelatedPostId == "a&b" and recs[4].RelatedPostId is None
    assert [r.line_no for r in xml_dumps.malformed_lines(lines).collect()] == [5]
    typed = {r.line_no: r for r in xml_dumps.typed_links(xml_dumps.row_records(lines)).collect()}
    assert typed[3].related_post_id is None and typed[3].link_type_id == 3


def test_link_store_follows_mended_files(spark, tmp_out):
    # Made-up dump lines, some of them cut off.
    load = lambda rows: ingest.ingest_xml_links(spark.createDataFrame(rows, "file string, line_no bigint, line string"), tmp_out)
    found = lambda: (
        sorted((row.file, row.id) for row in ingest.stored_links(spark, tmp_out).collect()),
        sorted((row.file, row.line) for row in ingest.quarantined_lines(spark, tmp_out).collect()),
    )
    cut, whole = '<row Id="2', '<row Id="2" />'
    assert load([("a.xml", 1, cut)]).collect() == []
    assert found() == ([], [("a.xml", cut)])
    load([("a.xml", 1, whole), ("b.xml", 1, whole), ("b.xml", 2, cut)])
    assert found() == ([("a.xml", 2), ("b.xml", 2)], [("b.xml", cut)])
    load([("b.xml", 1, cut)])
    assert found() == ([("a.xml", 2)], [("b.xml", cut)])


def test_links_loaded_twice_are_stored_once(spark, tmp_out):
    # Made-up dump lines, one of them cut off.
    lines = spark.createDataFrame(
        [("a.xml", 1, '<row Id="1" PostId="5" />'), ("a.xml", 2, '<row Id="2'), ("b.xml", 1, '<row Id="3" />')],
        "file string, line_no bigint, line string",
    )
    for _ in range(2):
        links = ingest.ingest_xml_links(lines, tmp_out)
    assert sorted(r.id for r in links.collect()) == [1, 3]
    assert [r.line_no for r in spark.read.parquet(f"{tmp_out}/_quarantine").collect()] == [2]


def test_corpus_round_trip_and_partition_pruning(spark, sf0001, tmp_out):
    s = read_staged(spark, sf0001)
    df = corpus.corpus(s.questions, s.answers, s.tags, s.postlinks)
    sinks.write_corpus(df, tmp_out)
    back = sinks.read_corpus(spark, tmp_out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        sinks.write_corpus(df, tmp_out)
    java = sinks.read_corpus(spark, tmp_out, ["java"])
    plan = java._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tag" in plan and "java" in plan


def test_replace_and_append(spark, tmp_out):
    path = f"{tmp_out}/t"
    sinks.replace_table(spark.range(5), path)
    sinks.replace_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    store = f"{tmp_out}/store"
    sinks.append_records(spark.range(7).coalesce(1), store, batch_size=3)
    assert spark.read.parquet(store).count() == 7
    assert len([f for f in spark.read.parquet(store).inputFiles()]) == 3


def test_text_report(spark, tmp_out):
    lines = ["a: 1", "b: 2", "c: 3", "d: 4"]
    sinks.write_text_lines(spark, lines, f"{tmp_out}/r")
    assert [r.value for r in spark.read.text(f"{tmp_out}/r").collect()] == lines


def test_reports_one_file_per_tag(spark, tmp_out):
    reports = {"java": ["a 1", "b 2", "c 3", "d 4"], "python": ["w", "x", "y", "z"]}
    sinks.write_reports(spark, reports, f"{tmp_out}/reports")
    for tag, lines in reports.items():
        back = spark.read.text(f"{tmp_out}/reports/tag={tag}")
        assert back.rdd.getNumPartitions() == 1
        assert [r.value for r in back.collect()] == lines


def _long_dump(kind: str, records: int) -> tuple[str, bytes]:
    """A made-up dump file of ``records`` records and one whose id is no number."""
    header = ",".join(name for name, _, _ in csv_dumps.DUMP_COLUMNS[kind])
    width = len(csv_dumps.DUMP_COLUMNS[kind])
    rest = ["NA"] * (width - 2) + ['"' + "made-up text\n" * 12 + '"']
    lines = [",".join([str(i), *rest]) for i in range(1, records + 1)] + [",".join(["x", *rest])]
    return f"dumps/{kind}-1.csv", "\n".join([header, *lines]).encode("latin-1")


def test_memory_follows_the_length_of_a_dump_file(spark):
    # 8 MB in one file: were all its records held once per record, they would take 400 GB.
    files = _files(spark, [_long_dump("Answers", 50_000)])
    loaded = csv_dumps.load_kind(files, "Answers").agg(F.count("*"), F.sum("id"), F.min(F.length("body"))).first()
    assert tuple(loaded) == (50_000, 50_000 * 50_001 // 2, 156)


def test_long_dump_merged_into_staged_answers(spark):
    dump = csv_dumps.typed_records(csv_dumps.parse_dumps(_files(spark, [_long_dump("Answers", 50_000)])), "Answers")
    staged = spark.createDataFrame([(7, 1, "old", 1, None, None), (60_000, 1, "kept", 1, None, None)], ANSWERS)
    merged = merge.answers_upsert(staged, dump)
    assert merged.count() == 50_001
    assert {row.id for row in merged.where("body in ('old', 'kept')").collect()} == {60_000}


def test_long_dump_ingested_in_one_pass(spark, tmp_out):
    summary = ingest.ingest_csv_dumps(_files(spark, [_long_dump("Tags", 100_000), _long_dump("Answers", 50_000)]), tmp_out)
    assert {(row.kind, row.n_loaded, row.n_rejected) for row in summary.collect()} == {("Tags", 100_000, 1), ("Answers", 50_000, 1)}


def test_rejected_record_at_the_end_of_a_long_dump(spark):
    rejected = csv_dumps.quarantine(csv_dumps.parse_dumps(_files(spark, [_long_dump("Answers", 50_000)])))
    assert [(row.record_no, row.reason) for row in rejected.collect()] == [(50_001, "bad_id")]


def test_long_question_dump(spark):
    loaded = csv_dumps.load_kind(_files(spark, [_long_dump("Questions", 50_000)]), "Questions")
    assert tuple(loaded.agg(F.count("*"), F.countDistinct("id"), F.count("title")).first()) == (50_000, 50_000, 0)
