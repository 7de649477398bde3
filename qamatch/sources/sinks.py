"""Writers and readers of the datasets the jobs produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch.schemas import CORPUS, CORPUS_COLUMNS
from qamatch.session import join_path, scratch_path

CORPUS_DATASETS = {"original": "originals", "duplicate": "duplicates"}


def write_corpus(corpus_df: DataFrame, out_dir: str, overwrite: bool = False) -> dict[str, str]:
    """Write the two corpus datasets, one directory per tag value.

    ``corpus_df`` carries a ``kind`` column ('original' or 'duplicate'); each kind
    becomes ``<out_dir>/originals`` or ``<out_dir>/duplicates`` without it.  An
    existing output is refused unless ``overwrite`` is set.  Rows are
    range-partitioned on ``(tag, id)`` before writing: each task holds a
    contiguous slice, so it writes into one or two tag directories, and a tag
    holding a large share of the rows is still spread over many tasks.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    paths = {}
    for kind, name in CORPUS_DATASETS.items():
        path = join_path(out_dir, name)
        (
            corpus_df.where(F.col("kind") == kind)
            .select(*CORPUS_COLUMNS)
            .repartitionByRange("tag", "id")
            .sortWithinPartitions("tag")
            .write.mode(mode)
            .partitionBy("tag")
            .parquet(path)
        )
        paths[kind] = path
    return paths


def read_corpus(spark: SparkSession, out_dir: str, tags: Sequence[str] | None = None) -> DataFrame:
    """Read both corpus datasets back with ``kind``; a tag filter prunes directories."""
    schema = CORPUS
    frames = []
    for kind, name in CORPUS_DATASETS.items():
        df = spark.read.schema(schema).parquet(join_path(out_dir, name))
        if tags is not None:
            df = df.where(F.col("tag").isin(list(tags)))
        frames.append(df.select(F.lit(kind).alias("kind"), *CORPUS_COLUMNS))
    return frames[0].unionByName(frames[1])


def write_text_lines(spark: SparkSession, lines: Sequence[str], path: str) -> DataFrame:
    """Write ``lines`` as one text file in folder ``path``; return them numbered."""
    df = spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string"
    )
    df.orderBy("line_no").select("line").coalesce(1).write.mode("errorifexists").text(path)
    return df


def write_reports(spark: SparkSession, reports: dict[str, Sequence[str]], path: str) -> None:
    """Write one text report per tag, ``<path>/tag=<tag>/part-*.txt``, in one job.

    The report lines are few (a handful per tag), so one task writes them all,
    in line order.
    """
    rows = [(tag, i + 1, line) for tag, lines in reports.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "tag string, line_no int, line string")
    (
        df.coalesce(1)
        .sortWithinPartitions("tag", "line_no")
        .select("tag", "line")
        .write.mode("errorifexists")
        .partitionBy("tag")
        .text(path)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (an earlier load is dropped)."""
    df.write.mode("overwrite").parquet(path)


def append_records(df: DataFrame, path: str, batch_size: int = 50_000) -> None:
    """Append ``df`` to the record store at ``path``, at most ``batch_size`` rows per file."""
    if int(batch_size) <= 0:
        raise ValueError("batch_size must be a positive integer")
    df.write.mode("append").option("maxRecordsPerFile", int(batch_size)).parquet(path)
