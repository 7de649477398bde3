"""Read CSV files of any size from disk, several tasks per file.

A quoted field may span lines, so a task that starts in the middle of a file cannot
tell where a record begins.  Every task counts the quotes of its lines; added up in
file order, the counts tell which lines begin inside a quoted field.  The other
lines begin a record, and lines that follow are joined to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamatch.functions.dates import parse_creation_date
from qamatch.sources import csv_dumps
from qamatch.sources.sinks import stored

BIGINT = r"^-?[0-9]+\z"
DOUBLE = r"^-?[0-9]+(\.[0-9]+)?\z"


def csv_records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> tuple[list[str], DataFrame]:
    """Header names and records (``fields array<string>``) of the CSV file at ``path``.

    Quoting follows RFC 4180; records end with LF or CRLF, which fields may also hold.
    Blank lines hold no record.  ``path`` may be a folder of files that each begin with
    the same header.  ``encoding`` must write quotes and line feeds as ASCII does.  A
    file without a header is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("_metadata", F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"), "line", quotes.alias("quotes"),
    )
    # Stored once, so that all steps see the same blocks.
    lines = stored(lines, "csv-lines")
    in_order = Window.partitionBy("file").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))

    in_block = Window.partitionBy("file", "block").orderBy("line_no")
    so_far = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(blocks, ["file", "block"]).withColumn("starts", (F.col("before") + so_far) % 2 == 0)
    placed = placed.withColumn("record", F.sum(F.col("starts").cast("long")).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    placed = stored(placed.select("file", "block", "line_no", "record", "line"), "csv-placed")
    # Lines before a block's first record continue the last record of an earlier block.
    ends = placed.groupBy("file", "block").agg(F.max("record").alias("records"))
    last = F.last(F.when(F.col("records") > 0, F.struct(F.col("block").alias("block"), F.col("records").alias("record"))), ignorenulls=True)
    ends = ends.select("file", "block", last.over(earlier).alias("open"))
    whole = placed.join(ends, ["file", "block"]).withColumn("at", F.when(F.col("record") > 0, F.struct("block", "record")).otherwise(F.col("open")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line_no", "line"))), lambda row: row["line"]), "\n")
    records = whole.groupBy("file", "at").agg(text.alias("text")).select("file", "at", F.regexp_replace("text", r"\r\z", "").alias("text"))
    records = stored(records.where("text != ''").select("file", "at", csv_dumps.split_fields(F.col("text")).alias("fields")), "csv-records")
    first = records.groupBy("file").agg(F.min("at").alias("at"))
    header = records.join(first, ["file", "at"]).select("fields").first()
    if header is None:
        raise ValueError(f"no header line in {path}")
    return header["fields"], records.join(first, ["file", "at"], "left_anti").select("fields")


def load_archive_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of a complete question, answer or tag file; ``kind`` is a key of ``csv_dumps.DUMP_COLUMNS``.

    Columns are found by their header names.  Every record gives a row, repeats
    included; a field that a record lacks, ``NA`` and values that do not fit their type
    are null.
    """
    header, records = csv_records(spark, path)
    value = lambda name: F.get("fields", F.lit(header.index(name)))
    return records.select(*(csv_dumps.typed_value(value(name), kind_of).alias(column) for name, column, kind_of in csv_dumps.DUMP_COLUMNS[kind]))


def load_any_file(spark: SparkSession, path: str, date_column: str | None = None) -> DataFrame:
    """Rows of any CSV file, with column names from its header and types found from all of its values.

    A column is ``bigint`` if all present values are whole numbers of 64 bits,
    ``double`` if all are decimal numbers, else ``string``; so is one without values.
    ``date_column`` is parsed as a creation date.  ``NA`` is missing.
    """
    header, records = csv_records(spark, path)
    values = [F.when(F.get("fields", F.lit(i)) != csv_dumps.NULL_MARKER, F.get("fields", F.lit(i))) for i in range(len(header))]
    rows = records.select(*(value.alias(f"_{i}") for i, value in enumerate(values)))
    fits = lambda i: F.array(
        F.coalesce(F.bool_and(F.col(f"_{i}").rlike(BIGINT)) & (F.count(F.col(f"_{i}").try_cast("bigint")) == F.count(f"_{i}")), F.lit(False)),
        F.coalesce(F.bool_and(F.col(f"_{i}").rlike(DOUBLE)), F.lit(False)),
    )
    found = rows.agg(*(fits(i).alias(f"_{i}") for i in range(len(header)))).first()

    def typed(i: int, name: str) -> Column:
        whole, decimal = found[i]
        if name == date_column:
            return parse_creation_date(F.col(f"_{i}"))
        return F.col(f"_{i}").cast("bigint" if whole else "double" if decimal else "string")

    return rows.select(*(typed(i, name).alias(name) for i, name in enumerate(header)))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Type, row count, present and different values of every column of a table, in one pass."""
    kinds = dict(table.dtypes)
    cells = F.explode(F.array(*(
        F.struct(F.lit(i).alias("position"), F.lit(column).alias("column_name"), F.col(f"`{column}`").cast("string").alias("value"))
        for i, column in enumerate(table.columns, 1)
    )))
    counted = table.select(cells.alias("cell")).select("cell.*").groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.groupBy("position", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_filled"), F.count("value").alias("n_distinct")
    )
    every = table.sparkSession.createDataFrame(
        [(name, column, i, kinds[column].removesuffix("_ntz")) for i, column in enumerate(table.columns, 1)],
        "table_name string, column_name string, position int, column_type string",
    )
    counts = [F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in ("n_rows", "n_filled", "n_distinct")]
    return every.join(counted.drop("position"), "column_name", "left").select("table_name", "column_name", "position", "column_type", *counts)
