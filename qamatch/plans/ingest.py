"""Ingest jobs: CSV and XML dumps, merges into the staged tables, corpus builds.

Jobs that write datasets take an output folder; when none is given they write
below the shared scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.operators import corpus, merge
from qamatch.sources import csv_dumps, xml_dumps
from qamatch.sources.jdbc import read_jdbc_table
from qamatch.sources.sinks import read_corpus, replace_table, stored, write_corpus
from qamatch.sources.staged import read_staged, read_table
from qamatch.session import join_path, scratch_path

# ------------------------------------------------------------------ CSV dumps


def _dump_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_dumps")


def questions_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed question rows of the question dump files; rejected records left out."""
    return csv_dumps.load_kind(_dump_files(spark, root), "Questions")


def answers_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed answer rows of the answer dump files."""
    return csv_dumps.load_kind(_dump_files(spark, root), "Answers")


def tags_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """(question id, tag) rows of the tag dump files, tag text exactly as written."""
    return csv_dumps.load_kind(_dump_files(spark, root), "Tags")


def csv_dump_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dump records that cannot be loaded, with file, record number and reason."""
    return csv_dumps.quarantine(csv_dumps.parse_dumps(_dump_files(spark, root)))


def ingest_csv_dumps(files: DataFrame, out_dir: str) -> DataFrame:
    """Load dump files into ``questions``, ``answers`` and ``tags`` tables under ``out_dir``.

    Each table replaces any earlier load; rejected records go to ``quarantine``.
    Returns the per-file loaded and rejected counts.  The parsed records are
    written once to ``out_dir/_records`` and every table is cut from there, so
    the files are decoded and split a single time.
    """
    spark = files.sparkSession
    parsed_path = join_path(out_dir, "_records")
    csv_dumps.parse_dumps(files).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    for kind, table in (("Questions", "questions"), ("Answers", "answers"), ("Tags", "tags")):
        cols = [name for _, name, _ in csv_dumps.DUMP_COLUMNS[kind]]
        replace_table(csv_dumps.typed_records(parsed, kind).select(*cols), join_path(out_dir, table))
    replace_table(csv_dumps.quarantine(parsed), join_path(out_dir, "quarantine"))
    kinds = files.select("path", csv_dumps.file_kind(F.col("path")).alias("kind"))
    return kinds.join(csv_dumps.file_summary(parsed).drop("kind"), "path", "left").select(
        "path",
        "kind",
        F.coalesce("n_loaded", F.lit(0)).cast("long").alias("n_loaded"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
    )


def csv_dump_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV dump files into typed tables and a quarantine; per-file counts."""
    return ingest_csv_dumps(_dump_files(spark, root), out_dir or scratch_path(spark, "csv-ingest"))


# ------------------------------------------------------------------ XML dumps


def _dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postlink_xml")


def postlink_xml_scan(spark: SparkSession, root: str) -> DataFrame:
    """Schemaless link records, one per well-formed row element."""
    return xml_dumps.row_records(_dump_lines(spark, root))


def postlink_xml_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines that are neither file frame nor well-formed row elements."""
    return xml_dumps.malformed_lines(_dump_lines(spark, root))


def dump_links(spark: SparkSession, root: str) -> DataFrame:
    """Typed link records of every row element of the XML dumps."""
    return xml_dumps.typed_links(xml_dumps.row_records(_dump_lines(spark, root)))


def ingest_xml_links(lines: DataFrame, store_dir: str, batch_size: int = 50_000) -> DataFrame:
    """Append the typed link records of dump lines to a link store, once per line.

    The store is partitioned by source file and each run overwrites only the
    partitions of the files it loads (dynamic partition overwrite), so a rerun
    after a stop, or a file sent again, never doubles a record.  Rows are
    range-partitioned on ``(source_file, line_no)``, so a large dump file is
    written by several tasks.  Malformed lines go to ``<store_dir>/_quarantine``
    in the same way.  Files hold at most ``batch_size`` rows.  If a file sent again has
    no lines left for one of the two, a row without a line number takes the place of
    the old ones; :func:`stored_links` and :func:`quarantined_lines` leave it out.
    """
    spark = lines.sparkSession
    links = xml_dumps.typed_links(xml_dumps.row_records(lines))
    for rows, name in ((links, "links"), (xml_dumps.malformed_lines(lines), "_quarantine")):
        emptied = _emptied_files(lines, rows, join_path(store_dir, name))
        (
            rows.unionByName(emptied, allowMissingColumns=True).withColumn("source_file", F.col("file"))
            .repartitionByRange("source_file", "line_no")
            .sortWithinPartitions("source_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", int(batch_size))
            .partitionBy("source_file")
            .parquet(join_path(store_dir, name))
        )
    return stored_links(spark, store_dir)


def _emptied_files(lines: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """``file`` of each loaded file that has rows in the store at ``path`` but none now."""
    spark = lines.sparkSession
    try:
        known = spark.read.schema("source_file string").parquet(path).select(F.col("source_file").alias("file")).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file string")
    loaded = known.join(lines.select("file").distinct(), "file", "left_semi")
    return stored(loaded.join(rows.select("file").distinct(), "file", "left_anti"), "emptied-files")


def stored_links(spark: SparkSession, store_dir: str) -> DataFrame:
    """All link records of a link store, none if no valid line was ever loaded."""
    columns = "file string, line_no long, id long, creation_date timestamp_ntz, post_id long, related_post_id long, link_type_id int"
    return spark.read.schema(columns).parquet(join_path(store_dir, "links")).where("line_no is not null").drop("source_file")


def quarantined_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Malformed lines of the newest version of each file in a link store."""
    path = join_path(store_dir, "_quarantine")
    return spark.read.schema("file string, line_no long, line string").parquet(path).where("line_no is not null").drop("source_file")


def xml_postlinks_ingest(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Typed link records appended to a link store; the stored records are returned."""
    return ingest_xml_links(_dump_lines(spark, root), store_dir or scratch_path(spark, "link-store"))


# ------------------------------------------------------------------ merges


def postlinks_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Staged links merged with the dump records by link id; the merged table is written."""
    merged = merge.postlinks_upsert(read_table(spark, root, "postlinks"), dump_links(spark, root))
    path = out_dir or scratch_path(spark, "postlinks")
    replace_table(merged, path)
    return spark.read.parquet(path)


def answers_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Staged answers merged with the answer dump records by id; the table is written."""
    files = _dump_files(spark, root)
    dump = csv_dumps.typed_records(csv_dumps.parse_dumps(files), "Answers")
    merged = merge.answers_upsert(read_table(spark, root, "answers"), dump)
    path = out_dir or scratch_path(spark, "answers")
    replace_table(merged, path)
    return spark.read.parquet(path)


def merged_questions(spark: SparkSession, root: str) -> DataFrame:
    """Staged questions with the question dump records applied (batch form)."""
    dump = csv_dumps.typed_records(csv_dumps.parse_dumps(_dump_files(spark, root)), "Questions")
    return merge.questions_upsert(read_table(spark, root, "questions"), dump)


def link_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Staged links whose type the dump updates changed."""
    staged = read_table(spark, root, "postlinks")
    return merge.link_type_changes(staged, merge.postlinks_upsert(staged, dump_links(spark, root)))


# ------------------------------------------------------------------ corpus datasets


def build_corpus(
    spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the originals and duplicates datasets partitioned by tag; return their rows.

    An existing output folder is refused unless ``overwrite`` is set.
    """
    s = read_staged(spark, root)
    path = out_dir or scratch_path(spark, "corpus")
    write_corpus(corpus.corpus(s.questions, s.answers, s.tags, s.postlinks), path, overwrite)
    return read_corpus(spark, path)


def build_corpus_from_database(
    spark: SparkSession, url: str, out_dir: str | None = None, properties: dict | None = None, num_partitions: int = 8
) -> DataFrame:
    """Write both corpus datasets from the staging database at a JDBC ``url``; return their rows.

    ``questions``, ``answers``, ``tags`` and ``postlinks`` are read in parallel
    id ranges, creation dates as the text that is stored.
    """
    questions, answers, tags, postlinks = (
        read_jdbc_table(spark, url, table, "id", num_partitions, text_columns=dates, properties=properties)
        for table, dates in (
            ("questions", ("creation_date",)), ("answers", ("creation_date",)), ("tags", ()), ("postlinks", ("creation_date",))
        )
    )
    path = out_dir or scratch_path(spark, "corpus")
    write_corpus(corpus.corpus(questions, answers, tags, postlinks), path)
    return read_corpus(spark, path)


def corpus_tag_scan(spark: SparkSession, root: str, tag: str = "java") -> DataFrame:
    """Build the corpus datasets, then read back one tag's directories only."""
    s = read_staged(spark, root)
    path = scratch_path(spark, "corpus")
    write_corpus(corpus.corpus(s.questions, s.answers, s.tags, s.postlinks), path)
    return read_corpus(spark, path, [tag])


def publish_corpus(corpus_df: DataFrame, out_dir: str) -> str:
    """Write a new corpus version and name it in ``out_dir/CURRENT`` once it is complete.

    Pointers are only added, each with its time, and readers follow the newest.
    So they see either the old corpus or the whole new one, also when a run
    stops half-way.
    """
    spark = corpus_df.sparkSession
    version_dir = join_path(out_dir, f"version-{uuid.uuid4().hex[:12]}")
    write_corpus(corpus_df, version_dir)
    pointer = f"{time.time_ns():020d} {version_dir}"
    spark.createDataFrame([(pointer,)], "value string").coalesce(1).write.mode("append").text(
        join_path(out_dir, "CURRENT")
    )
    return version_dir


def current_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """The corpus version that the newest pointer in ``out_dir/CURRENT`` names."""
    newest = spark.read.text(join_path(out_dir, "CURRENT")).agg(F.max("value").alias("value")).first()
    version_dir = newest["value"].split(" ", 1)[1]
    return read_corpus(spark, version_dir)


def refreshed_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Staged tables with the later dump increments merged in."""
    s = read_staged(spark, root)
    files = _dump_files(spark, root)
    parsed = csv_dumps.parse_dumps(files)
    questions = merge.questions_upsert(s.questions, csv_dumps.typed_records(parsed, "Questions"))
    answers = merge.answers_upsert(s.answers, csv_dumps.typed_records(parsed, "Answers"))
    tags = (
        s.tags.select("id", "tag")
        .unionByName(csv_dumps.typed_records(parsed, "Tags").select("id", "tag"))
        .distinct()
    )
    links = merge.postlinks_upsert(s.postlinks, dump_links(spark, root))
    return questions, answers, tags, links


def corpus_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the dump increments, rebuild both corpora and publish them atomically."""
    questions, answers, tags, links = refreshed_inputs(spark, root)
    path = out_dir or scratch_path(spark, "corpus-refresh")
    publish_corpus(corpus.corpus(questions, answers, tags, links, ALLOWED_TAGS), path)
    return current_corpus(spark, path)


def corpus_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the dump increments adds to, removes from and alters in the corpus."""
    return corpus.corpus_changes(build_corpus(spark, root), corpus_refresh(spark, root))
