"""Physical plans: pushed filters, pruned columns, no Python on the data path."""

from __future__ import annotations

from qamatch.plans import corpus_jobs, ingest, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tag_filter_reaches_the_scan(spark, sf001):
    plan = _plan(corpus_jobs.originals(spark, sf001))
    assert "PushedFilters: [In(tag, [java,javascript,python])" in plan or "In(tag" in plan


def test_link_type_filter_reaches_the_scan(spark, sf001):
    plan = _plan(corpus_jobs.duplicate_links(spark, sf001))
    assert "EqualTo(link_type_id,3)" in plan
    assert "ReadSchema: struct<creation_date:timestamp_ntz,post_id:bigint,related_post_id:bigint,link_type_id:int>" in plan


def test_corpus_prunes_unused_columns(spark, sf001):
    plan = _plan(corpus_jobs.duplicates(spark, sf001))
    assert "owner_user_id" not in plan and "title" not in plan


def test_no_python_udfs(spark, sf001):
    for df in (
        training.tfidf_features(spark, sf001),
        training.true_class_rank(spark, sf001),
        ingest.questions_csv_load(spark, sf001),
        ingest.postlink_xml_scan(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_group_limit(spark, sf001):
    df = corpus_jobs.top_canonical_questions(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in _plan(df)


def test_question_bodies_are_hash_joined_not_sorted(spark, sf001):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(corpus_jobs.duplicates(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    body_join = [line for line in plan.splitlines() if "ShuffledHashJoin" in line]
    assert body_join, plan
    # No sort node ever sees the body column.
    assert not any("Sort [" in line and "body" in line for line in plan.splitlines())


def test_count_jobs_never_read_bodies(spark, sf001):
    for job in (
        corpus_jobs.class_sizes, corpus_jobs.duplicate_histogram, corpus_jobs.corpus_summary,
        corpus_jobs.answer_drift, corpus_jobs.accepted_answer_check,
    ):
        scans = [line for line in _plan(job(spark, sf001)).splitlines() if "ReadSchema" in line]
        assert scans and not any("body:string" in line for line in scans), job.__name__


def test_split_sorts_no_text(spark, sf001):
    data = training.prepare(spark, sf001)
    sorts = [line for line in _plan(data.training).splitlines() if "Sort [" in line]
    assert not any("text" in line for line in sorts)
    window = data.split._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1:]
    assert window and "text" not in window[0].split("Join")[0]


def test_corpus_changes_turn_the_old_corpus_into_the_new_one(spark, sf001):
    key = lambda r: (r.kind, r.tag, r.id, r.answer_id)
    old, new = ({key(r): (r.date, r.text) for r in job(spark, sf001).collect()} for job in (ingest.build_corpus, ingest.corpus_refresh))
    changes = ingest.corpus_changes(spark, sf001).collect()
    assert {r.change for r in changes} <= {"added", "removed", "altered"} and changes
    for r in changes:
        assert (r.change == "added") == (key(r) not in old)
        assert (r.date, r.text) != old.pop(key(r), None) or r.change == "removed"
        if r.change != "removed":
            old[key(r)] = (r.date, r.text)
    assert old == new
