"""Parse the lines of XML link dump files into link records.

Each dump file is an XML declaration (often after a byte-order mark), a
``<postlinks>`` root and one ``<row .../>`` element per line.  Lines are
independent, so the table of lines splits across any number of tasks: a line
is a row element when it holds one complete ``<row .../>`` or
``<row ...></row>`` element, checked by a pattern for the element's shape and
by Spark's XML parser (``from_xml``) for well-formedness and entity decoding.
Other lines are frame markup (declaration, root tags) or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamatch.functions.dates import parse_creation_date

ATTRIBUTES = ("Id", "CreationDate", "PostId", "RelatedPostId", "LinkTypeId")

_ATTR = r"""[^\s=/<>"']+\s*=\s*(?:"[^"<]*"|'[^'<]*')"""
# One complete row element, alone on its line apart from surrounding white space.
ROW_LINE_PATTERN = rf"^\s*<row(?:\s+{_ATTR})*\s*(?:/>|>[^<]*</row\s*>)\s*\z"
# The file frame: declaration (optionally after a byte-order mark) and root tags.
FRAME_LINE_PATTERN = r"^\s*(?:\x{FEFF}\s*)?(?:<\?xml\s[^>]*\?>|<postlinks\s*>|</postlinks\s*>)\s*\z"

_XML_SCHEMA = ", ".join(f"{a} string" for a in ATTRIBUTES) + ", _corrupt string"
_XML_OPTIONS = {
    "attributePrefix": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
}


def _parsed(line: Column) -> Column:
    return F.from_xml(F.trim(line), _XML_SCHEMA, _XML_OPTIONS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: 'row', 'frame' or 'malformed', and the parsed attributes."""
    shaped = F.col("line").rlike(ROW_LINE_PATTERN)
    with_xml = lines.withColumn("_x", F.when(shaped, _parsed(F.col("line"))))
    kind = (
        F.when(shaped & F.col("_x._corrupt").isNull() & F.col("_x").isNotNull(), "row")
        .when(F.col("line").rlike(FRAME_LINE_PATTERN), "frame")
        .otherwise("malformed")
    )
    return with_xml.withColumn("line_kind", kind)


def row_records(lines: DataFrame) -> DataFrame:
    """Schemaless records: ``(file, line_no, Id, CreationDate, PostId, RelatedPostId, LinkTypeId)``.

    Every attribute is text with entities decoded; a missing attribute is null.
    """
    return (
        classify_lines(lines)
        .where(F.col("line_kind") == "row")
        .select("file", "line_no", *[F.col(f"_x.{a}").alias(a) for a in ATTRIBUTES])
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither frame markup nor well-formed row elements."""
    return (
        classify_lines(lines)
        .where(F.col("line_kind") == "malformed")
        .select("file", "line_no", "line")
    )


def typed_links(records: DataFrame) -> DataFrame:
    """Typed link records; values that do not parse as their type become null."""
    return records.select(
        "file",
        "line_no",
        F.col("Id").try_cast("bigint").alias("id"),
        parse_creation_date("CreationDate").alias("creation_date"),
        F.col("PostId").try_cast("bigint").alias("post_id"),
        F.col("RelatedPostId").try_cast("bigint").alias("related_post_id"),
        F.col("LinkTypeId").try_cast("int").alias("link_type_id"),
    )


def split_lines(files: DataFrame, path_col: str = "file", text_col: str = "value") -> DataFrame:
    """``(file, line_no, line)`` from whole-file text rows, line numbers from 1."""
    return files.select(
        F.col(path_col).alias("file"),
        F.posexplode(F.split(F.col(text_col), r"\r?\n")).alias("pos", "line"),
    ).select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
