"""Parse the text creation dates of the dumps into wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted forms: 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction, and
# 'yyyy-MM-ddTHH:mm:ss' with an optional fraction and an optional trailing 'Z'.
DATE_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)\z"
)


def parse_creation_date(text: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything outside the accepted forms is null.

    The value keeps its wall-clock reading: a trailing 'Z' is dropped rather than
    converted, so no session time zone shifts it.  Impossible calendar values
    such as '0000-00-00 00:00:00' or '2019-02-30 ...' are null as well.
    """
    c = F.col(text) if isinstance(text, str) else text
    normalised = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    return F.when(c.rlike(DATE_TEXT_PATTERN), normalised.try_cast("timestamp_ntz"))


def as_timestamp(df: DataFrame, column: str) -> Column:
    """``column`` of ``df`` as ``timestamp_ntz``: parsed when text, kept when already a time."""
    if df.schema[column].dataType.simpleString() == "string":
        return parse_creation_date(column)
    return F.col(column).cast("timestamp_ntz")
