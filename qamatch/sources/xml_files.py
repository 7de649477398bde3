"""Read XML dumps whose attributes nobody declared."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch.sources.sinks import append_records

NEVER = "\u0001"
"""Text that XML cannot hold, as no attribute value stands for null."""

_OPTIONS = {
    "attributePrefix": "", "valueTag": "_text", "ignoreSurroundingSpaces": "false", "nullValue": NEVER, "mode": "FAILFAST",
}
_ATTRIBUTE = r"""\s++([^\s=/<>"'&]++)\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""


def xml_records(spark: SparkSession, path: str, row_tag: str = "row") -> DataFrame:
    """One record per ``row_tag`` element of the files at ``path``, a text column per attribute found.

    Elements may span lines and lack any attribute: that field is null, while an empty
    attribute is empty text.  Names keep their case, values their white space.
    Text inside elements is left out.

    A file is cut where a row element begins, so several tasks read it.  With comments,
    CDATA sections, a document type or other elements among the rows, such a cut could
    be wrong; one task then reads each file from its start.
    """
    pieces = spark.read.option("lineSep", f"<{row_tag}").text(path)
    is_row = F.col("value").rlike(r"\A[\s/>]")
    tag = re.escape(row_tag)
    start = rf"\A((?:{_ATTRIBUTE})*+)\s*+"
    plain = rf"{start}(?:/>|>[^<]*+</{tag}\s*+>)\s*+(?:</[^<>]++>\s*+)*+\z"
    found = pieces.select(
        F.when(is_row, F.col("value").rlike(plain)).otherwise(~F.contains("value", F.lit("<!"))).alias("plain"),
        F.when(is_row, F.regexp_extract_all(F.regexp_extract("value", start, 1), F.lit(_ATTRIBUTE), 1)).alias("names"),
    ).select("plain", F.explode_outer("names").alias("name"))
    found = found.agg(F.bool_and("plain").alias("plain"), F.collect_set("name").alias("names")).first()
    if not found["plain"] or not found["names"]:
        return spark.read.format("xml").options(**_OPTIONS, rowTag=row_tag, inferSchema="false").load(path).drop("_text")
    schema = ", ".join(f"`{name}` string" for name in sorted(found["names"]))
    element = F.concat(F.lit("<row"), F.regexp_extract("value", start, 1), F.lit("/>"))
    return pieces.where(is_row).select(F.from_xml(element, schema, _OPTIONS).alias("row")).select("row.*")


def load_xml_dump(spark: SparkSession, path: str, collection: str, row_tag: str = "row", batch_size: int = 50_000) -> DataFrame:
    """Append the records of an XML dump to the collection stored at ``collection``; return all its records.

    Earlier loads may have had other attributes.
    """
    append_records(xml_records(spark, path, row_tag), collection, batch_size)
    return spark.read.option("mergeSchema", "true").parquet(collection)
