"""Dump merges against a plain-Python replay of the versions in order."""

from __future__ import annotations

from qamatch.plans import ingest
from qamatch.sources import csv_dumps
from qamatch.sources.staged import read_table


def _replay(versions):
    state = {}
    for key, row in versions:
        state[key] = row
    return state


def test_postlinks_upsert(spark, odd, tmp_out):
    staged = read_table(spark, odd, "postlinks").collect()
    dumps = sorted(ingest.dump_links(spark, odd).collect(), key=lambda r: (r.file, r.line_no))
    cols = ["id", "creation_date", "post_id", "related_post_id", "link_type_id"]
    versions = [(r.id, tuple(r[c] for c in cols)) for r in staged if r.id is not None]
    versions += [(r.id, tuple(r[c] for c in cols)) for r in dumps if r.id is not None]
    want = _replay(versions)
    got = {r.id: tuple(r) for r in ingest.postlinks_upsert(spark, odd, f"{tmp_out}/pl").collect()}
    assert got == want


def test_answers_upsert(spark, sf001, tmp_out):
    merged = {r.id: r for r in ingest.answers_upsert(spark, sf001, f"{tmp_out}/a").collect()}
    dump = csv_dumps.typed_records(
        csv_dumps.parse_dumps(read_table(spark, sf001, "csv_dumps")), "Answers"
    ).collect()
    dump.sort(key=lambda r: (r.modification_time, r.path, r.record_no))
    staged_ids = {r.id for r in read_table(spark, sf001, "answers").select("id").collect()}
    want = _replay((r.id, r) for r in dump)
    assert set(merged) == staged_ids | set(want)
    for i, r in want.items():
        assert (merged[i].body, merged[i].score, merged[i].parent_id) == (r.body, r.score, r.parent_id)


def test_link_type_changes(spark, sf001, tmp_out):
    old = {r.id: r.link_type_id for r in read_table(spark, sf001, "postlinks").collect()}
    new = {r.id: r.link_type_id for r in ingest.postlinks_upsert(spark, sf001, f"{tmp_out}/p").collect()}
    want = {i: (old[i], new[i]) for i in old if i in new and old[i] != new[i]}
    got = {r.id: (r.old_type, r.new_type) for r in ingest.link_type_changes(spark, sf001).collect()}
    assert got == want


def test_corpus_refresh_drops_links_turned_off(spark, sf001, tmp_out):
    rows = ingest.corpus_refresh(spark, sf001, f"{tmp_out}/c")
    changes = ingest.link_type_changes(spark, sf001).where("new_type <> 3").collect()
    dup_ids = {r.id for r in rows.where("kind = 'duplicate'").select("id").collect()}
    for c in changes:
        still = ingest.dump_links(spark, sf001).where(f"post_id = {c.post_id} and link_type_id = 3").count()
        if still == 0:
            assert c.post_id not in dup_ids or c.post_id is None


def test_csv_ingest_counts(spark, sf001, tmp_out):
    summary = ingest.csv_dump_ingest(spark, sf001, f"{tmp_out}/in").collect()
    files = read_table(spark, sf001, "csv_dumps").collect()
    assert len(summary) == len(files)
    loaded = sum(r.n_loaded for r in summary if r.kind == "Tags")
    assert spark.read.parquet(f"{tmp_out}/in/tags").count() == loaded
    rejected = sum(r.n_rejected for r in summary)
    assert spark.read.parquet(f"{tmp_out}/in/quarantine").count() == rejected


def test_xml_ingest_rerun_appends_nothing_twice(spark, sf001, tmp_out):
    store = f"{tmp_out}/store"
    first = ingest.xml_postlinks_ingest(spark, sf001, store).count()
    second = ingest.xml_postlinks_ingest(spark, sf001, store).count()
    assert first == second == ingest.postlink_xml_scan(spark, sf001).count()


def test_publish_switches_pointer_to_complete_versions(spark, tmp_out):
    schema = "kind string, id bigint, answer_id bigint, date timestamp_ntz, text string, tag string"
    first = spark.createDataFrame([("original", 1, 10, None, "a", "java")], schema)
    second = spark.createDataFrame(
        [("original", 1, 10, None, "a", "java"), ("duplicate", 2, 10, None, "b", "java")], schema
    )
    v1 = ingest.publish_corpus(first, f"{tmp_out}/c")
    assert ingest.current_corpus(spark, f"{tmp_out}/c").count() == 1
    v2 = ingest.publish_corpus(second, f"{tmp_out}/c")
    assert v1 != v2
    assert sorted(r.id for r in ingest.current_corpus(spark, f"{tmp_out}/c").collect()) == [1, 2]
    # The earlier version stays readable for anyone still using it.
    assert spark.read.parquet(f"{v1}/originals").count() == 1
