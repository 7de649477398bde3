"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qamatch.session import scratch_path

_made: dict[str, str] = {}
"""Folders that this process wrote and has not removed yet, by their unique last name."""


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs a read of the files,
    not the work that made them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    _made[path.rsplit("/", 1)[1]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Remove the files of a table that :func:`store` returned and nothing reads any more; leave any other table alone."""
    files = table.inputFiles()
    path = _made.pop(files[0].rsplit("/", 2)[1], None) if files else None
    if path:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
