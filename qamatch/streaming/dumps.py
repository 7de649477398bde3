"""Stream dump files from a landing folder into up-to-date tables.

Each stream reads newly landed files with a file source (one file per
micro-batch by default), parses them with the batch parsers, and writes the
batch's records to ``<work_dir>/<log>/batch_id=<n>``.  The write of a batch
replaces that batch's folder, so a micro-batch replayed after a failure
produces the same folder again and nothing is applied twice; the checkpoint
in ``<work_dir>/_checkpoint`` records which files were consumed, so a restart
resumes with the next file.  The current state of a table is the newest
version of each key over the logged records (and the staged rows), computed
as one distributed aggregation.

Versions are ordered by data, not by arrival: a question record is ordered by
its file's modification time, then path, then position in the file; a link
record by file path, then line number.  A file that arrives late therefore
cannot overwrite a newer version.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.operators import corpus, merge
from qamatch.sources import csv_dumps, xml_dumps
from qamatch.sources.sinks import stored
from qamatch.session import join_path


def _batch_dir(base: str, batch_id: int) -> str:
    return join_path(base, f"batch_id={batch_id}")


def _run(stream_writer, checkpoint: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _relative_path(path_col, landing_dir: str):
    """The file path below the landing folder, whatever URI scheme the source reports."""
    base = re.escape(landing_dir.rstrip("/").rsplit("/", 1)[-1])
    return F.regexp_replace(path_col, rf"^.*?/{base}/", "")


# ------------------------------------------------------------------ question dumps


# File sources skip files much older than the newest file seen (7 days by
# default); dump deliveries of old months must still be read.
DEFAULT_MAX_FILE_AGE = "1000000d"


def question_dump_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = 1,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Question dump files (``Questions-*.csv``) as they land, oldest file first."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "Questions-*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .load(landing_dir)
        .select(
            _relative_path(F.col("path"), landing_dir).alias("path"),
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def ingest_question_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int = 1
) -> None:
    """Consume every landed question file not yet consumed; log records and rejects."""
    updates = join_path(work_dir, "question_updates")
    rejects = join_path(work_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_dumps.parse_dumps(batch).persist()
        csv_dumps.quarantine(parsed).write.mode("overwrite").parquet(_batch_dir(rejects, batch_id))
        typed = csv_dumps.typed_records(parsed, "Questions").select(
            *merge.QUESTION_COLUMNS,
            merge.version(1, F.col("modification_time"), F.col("path"), F.col("record_no")).alias(
                "_version"
            ),
        )
        typed.write.mode("overwrite").parquet(_batch_dir(updates, batch_id))
        parsed.unpersist()

    _run(
        question_dump_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch),
        join_path(work_dir, "_checkpoint", "questions"),
    )


def current_questions(spark: SparkSession, staged_questions: DataFrame, work_dir: str) -> DataFrame:
    """Staged questions with every logged dump record applied, newest version winning."""
    staged = merge.staged_versions(
        staged_questions, merge.QUESTION_COLUMNS, ("creation_date", "closed_date")
    )
    logged = _read_log(spark, join_path(work_dir, "question_updates"), staged.schema)
    return merge.latest_by_key(staged.unionByName(logged), "id", merge.QUESTION_COLUMNS)


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Logged batches at ``path`` (a StructType or DDL schema); empty before the first batch."""
    empty = spark.createDataFrame([], schema)
    try:
        # The batch folders add a ``batch_id`` column; keep the logged columns.
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    except Exception as err:  # no batch has been written yet
        if "PATH_NOT_FOUND" in str(err):
            return empty
        raise


# ------------------------------------------------------------------ XML link dumps


def link_dump_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = 1,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Lines of link dump files (``*.xml``) as they land, with file path and line number."""
    files = (
        spark.readStream.format("text")
        .schema("value string")
        .option("wholetext", "true")
        .option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .load(landing_dir)
        .select(_relative_path(F.col("_metadata.file_path"), landing_dir).alias("file"), "value")
    )
    return xml_dumps.split_lines(files)


def _link_versions(lines: DataFrame) -> DataFrame:
    return (
        xml_dumps.typed_links(xml_dumps.row_records(lines))
        .where(F.col("id").isNotNull())
        .select(
            *merge.LINK_COLUMNS,
            merge.version(1, path=F.col("file"), pos=F.col("line_no")).alias("_version"),
        )
    )


def ingest_link_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    files_per_batch: int = 1,
    label_with: tuple[DataFrame, DataFrame, DataFrame] | None = None,
    allowed: Sequence[str] = ALLOWED_TAGS,
) -> None:
    """Consume landed link dump files; log link versions and malformed lines.

    With ``label_with=(questions, answers, tags)`` each batch also labels its
    duplicate links (type 3) as duplicates-corpus rows, logged with the link id
    and version so that only rows of a link's final version are kept later.
    """
    updates = join_path(work_dir, "link_updates")
    rejects = join_path(work_dir, "quarantine")
    labelled = join_path(work_dir, "labelled")
    if label_with is not None:
        questions, answers, tags = label_with
        # The same for every batch, so it is built once.
        targets = stored(_link_targets(answers, tags, allowed), "link-targets")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        xml_dumps.malformed_lines(lines).write.mode("overwrite").parquet(_batch_dir(rejects, batch_id))
        versions = _link_versions(lines)
        versions.write.mode("overwrite").parquet(_batch_dir(updates, batch_id))
        if label_with is not None:
            logged = spark.read.parquet(_batch_dir(updates, batch_id))
            duplicate_links = logged.where(F.col("link_type_id") == corpus.DUPLICATE_LINK)
            rows = _label_link_rows(duplicate_links, questions, targets)
            rows.write.mode("overwrite").parquet(_batch_dir(labelled, batch_id))
        lines.unpersist()

    _run(
        link_dump_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch),
        join_path(work_dir, "_checkpoint", "links"),
    )


# Question ids of one batch that are broadcast to read only their texts.
MAX_BROADCAST_IDS = 1_000_000


def _link_targets(answers: DataFrame, tags: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """``(related_post_id, tag, answer_id)`` of every question that a duplicate link can take its label from."""
    best = corpus.best_answers(answers).select(F.col("parent_id").alias("id"), "answer_id")
    return corpus.allowed_tags(tags, allowed).join(best, "id").withColumnRenamed("id", "related_post_id")


def _label_link_rows(links: DataFrame, questions: DataFrame, targets: DataFrame) -> DataFrame:
    """Duplicate-corpus rows of a batch's links, with each link's id and version.

    A batch needs few of the questions, so the others are dropped where they are read.
    """
    pairs = links.select(
        F.col("id").alias("link_id"), "_version", "post_id", "related_post_id"
    )
    labels = pairs.join(targets, "related_post_id").select(
        "link_id", "_version", F.col("post_id").alias("id"), "answer_id", "tag"
    )
    labels = stored(labels.distinct(), "link-labels")
    ids = stored(labels.select("id").distinct(), "link-questions")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = corpus.question_rows(questions).join(ids, "id", "left_semi").distinct()
    return labels.join(texts, "id").select("link_id", "_version", "id", "answer_id", "date", "text", "tag")


_LINK_SCHEMA = (
    "id bigint, creation_date timestamp_ntz, post_id bigint, related_post_id bigint, "
    "link_type_id int, _version struct<rank:int,time:timestamp,path:string,pos:bigint>"
)


_LABELLED_SCHEMA = (
    "link_id bigint, _version struct<rank:int,time:timestamp,path:string,pos:bigint>, "
    "id bigint, answer_id bigint, date timestamp_ntz, text string, tag string"
)


def current_links(spark: SparkSession, work_dir: str) -> DataFrame:
    """Latest state of every link id seen in the stream."""
    logged = _read_log(spark, join_path(work_dir, "link_updates"), _LINK_SCHEMA)
    return latest_by_key_with_version(logged)


def latest_by_key_with_version(logged: DataFrame) -> DataFrame:
    return (
        logged.groupBy("id")
        .agg(F.max(F.struct("_version", F.struct(*merge.LINK_COLUMNS).alias("row"))).alias("_l"))
        .select("_l.row.*", F.col("_l._version").alias("_version"))
    )


def labelled_duplicates(spark: SparkSession, work_dir: str) -> DataFrame:
    """Duplicate-corpus rows of the links whose final state is a duplicate link.

    Rows were labelled per version as the stream ran; a row counts only when it
    came from its link's final version, and each (tag, id, answer_id) once.
    """
    final = current_links(spark, work_dir).where(F.col("link_type_id") == corpus.DUPLICATE_LINK)
    rows = _read_log(spark, join_path(work_dir, "labelled"), _LABELLED_SCHEMA)
    return (
        rows.join(
            final.select(F.col("id").alias("link_id"), "_version"), ["link_id", "_version"], "left_semi"
        )
        .select("id", "answer_id", "date", "text", "tag")
        .distinct()
    )
