"""Read the staged Parquet tables of the archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from qamatch.schemas import STAGED
from qamatch.session import join_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one staged table ``<root>/<name>.parquet`` with its declared columns.

    Only the declared columns are selected, so later projections prune the
    Parquet scan to what a job needs.
    """
    df = spark.read.parquet(join_path(root, f"{name}.parquet"))
    schema = STAGED.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Staged:
    """The four staged tables the corpus is built from."""

    questions: DataFrame
    answers: DataFrame
    tags: DataFrame
    postlinks: DataFrame


def read_staged(spark: SparkSession, root: str) -> Staged:
    return Staged(
        questions=read_table(spark, root, "questions"),
        answers=read_table(spark, root, "answers"),
        tags=read_table(spark, root, "tags"),
        postlinks=read_table(spark, root, "postlinks"),
    )
