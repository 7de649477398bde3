"""Parse CSV dump files (one row per file, the layout of Spark's ``binaryFile``).

The dumps are RFC 4180 CSV in Latin-1: a header line, quoted fields that may
hold commas, doubled quotes and line breaks (LF or CRLF), and ``NA`` for a
missing value.  A file row is decoded and cut into records and fields with
JVM regular expressions, so parsing runs inside Spark tasks, one file per task
at most, with no Python on the data path.  The patterns use possessive
quantifiers so that long quoted bodies cannot exhaust the regex stack.

Records are numbered from 1 after the header.  A record is rejected when it
repeats the header ('header'), has a different number of fields
('field_count') or an Id that is not an integer ('bad_id').  A record with text
after a closing quote counts as one unparsed field, and so does everything from
the record with an unclosed quote to the end of its file: where it should have
ended is unknown, so none of it is loaded and all of it is kept as rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamatch.functions.dates import parse_creation_date

# A quoted field (doubled quotes inside), or an unquoted field that does not
# start with a quote and holds no comma or line break.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?:[^,"\r\n][^,\r\n]*+)?'
_RECORD = rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+"
# The same with text after closing quotes, to find where such a record ends.
_LOOSE_RECORD = _RECORD.replace('*+"|', '*+"[^,\r\n]*+|')
# Each match begins where the one before it ended, so no text is skipped.
RECORD_PATTERN = rf"\G({_LOOSE_RECORD}(?=[\r\n]|\z)|(?s:.++))(?:\r\n|\n|\r|\z)"
WHOLE_RECORD_PATTERN = rf"\A{_RECORD}\z"
FIELD_PATTERN = rf",({_FIELD})"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

NULL_MARKER = "NA"

# Declared columns of each dump kind: (header name, output name, Spark type).
DUMP_COLUMNS = {
    "Questions": [
        ("Id", "id", "bigint"),
        ("OwnerUserId", "owner_user_id", "bigint"),
        ("CreationDate", "creation_date", "date"),
        ("ClosedDate", "closed_date", "date"),
        ("Score", "score", "int"),
        ("Title", "title", "string"),
        ("Body", "body", "string"),
    ],
    "Answers": [
        ("Id", "id", "bigint"),
        ("OwnerUserId", "owner_user_id", "bigint"),
        ("CreationDate", "creation_date", "date"),
        ("ParentId", "parent_id", "bigint"),
        ("Score", "score", "int"),
        ("Body", "body", "string"),
    ],
    "Tags": [
        ("Id", "id", "bigint"),
        ("Tag", "tag", "string"),
    ],
}


def file_kind(path: Column) -> Column:
    """The word before the first '-' of the file name: Questions, Answers or Tags."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.substring_index(name, "-", 1)


def split_fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'))
        .otherwise(f),
    )
    return F.when(record.rlike(WHOLE_RECORD_PATTERN), unquoted).otherwise(F.array(record))


def records(files: DataFrame) -> DataFrame:
    """Every CSV record after the header, with the file's header fields.

    Returns ``(path, modification_time, kind, record_no, fields, header)`` with
    ``record_no`` counted from 1 after the header.  Blank lines hold no record.
    The header travels with each record, so no join back to the file is needed.
    """
    text = F.decode(F.col("content"), "ISO-8859-1")
    recs = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    per_file = files.select("path", "modification_time", file_kind(F.col("path")).alias("kind"), recs.alias("_recs"))
    # The header is split off first: a row that still needed the array of all
    # records would carry a copy of it, and memory would grow with the square of the file.
    # The outer form does not make Spark cut the file a second time to test for records.
    per_file = per_file.withColumn("header", split_fields(F.get("_recs", F.lit(0))))
    return per_file.select(
        "path", "modification_time", "kind", "header", F.posexplode_outer("_recs").alias("pos", "_rec")
    ).where("pos > 0").select(
        "path",
        "modification_time",
        "kind",
        F.col("pos").cast("long").alias("record_no"),
        split_fields(F.col("_rec")).alias("fields"),
        "header",
    )


def classify(recs: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` of each record (null when accepted)."""
    id_field = F.col("fields")[0]
    reason = (
        F.when(F.col("fields") == F.col("header"), "header")
        .when(F.size("fields") != F.size("header"), "field_count")
        .when(~id_field.rlike(INTEGER_PATTERN) | id_field.try_cast("bigint").isNull(), "bad_id")
    )
    return recs.withColumn("reason", reason)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected records: ``(path, record_no, reason, raw)``; raw joins the fields with ','."""
    return classified.where(F.col("reason").isNotNull()).select(
        "path", "record_no", "reason", F.array_join("fields", ",").alias("raw")
    )


def typed_value(value: Column, spark_type: str) -> Column:
    v = F.when(value != NULL_MARKER, value)
    if spark_type == "date":
        return parse_creation_date(v)
    if spark_type == "string":
        return v
    return v.try_cast(spark_type)


def typed_records(classified: DataFrame, kind: str) -> DataFrame:
    """Accepted records of one dump kind as typed rows, plus their ordering columns.

    Values are looked up by header name, so the column order of a file does not
    matter.  Returns the declared columns and ``path``, ``modification_time``
    and ``record_no`` (for ordering versions of the same id).
    """
    cols = DUMP_COLUMNS[kind]
    accepted = classified.where((F.col("kind") == kind) & F.col("reason").isNull()).withColumn(
        "_m", F.map_from_arrays("header", "fields")
    )
    return accepted.select(
        *[typed_value(F.col("_m")[h], t).alias(name) for h, name, t in cols],
        "path",
        "modification_time",
        "record_no",
    )


def parse_dumps(files: DataFrame) -> DataFrame:
    """``classify(records(files))``: every record with its header and rejection reason."""
    return classify(records(files))


def load_kind(files: DataFrame, kind: str) -> DataFrame:
    """The accepted records of one kind with only the declared columns."""
    cols = [name for _, name, _ in DUMP_COLUMNS[kind]]
    return typed_records(parse_dumps(files.where(file_kind(F.col("path")) == kind)), kind).select(*cols)


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: kind, loaded and rejected record counts."""
    return classified.groupBy("path", "kind").agg(
        F.sum(F.col("reason").isNull().cast("long")).alias("n_loaded"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("n_rejected"),
    )


__all__ = [
    "DUMP_COLUMNS",
    "classify",
    "file_kind",
    "file_summary",
    "load_kind",
    "parse_dumps",
    "quarantine",
    "records",
    "typed_records",
]
