"""Creation-date parsing: the accepted text forms and everything that must be null."""

import datetime as dt

from pyspark.sql import functions as F

from qamatch.functions.dates import parse_creation_date


def test_accepted_and_rejected_forms(spark):
    cases = [
        ("2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02 03:04:05.000000", dt.datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02 03:04:05.5", dt.datetime(2020, 1, 2, 3, 4, 5, 500000)),
        ("2020-01-02T03:04:05Z", dt.datetime(2020, 1, 2, 3, 4, 5)),
        ("2020-01-02T03:04:05.123", dt.datetime(2020, 1, 2, 3, 4, 5, 123000)),
        ("2020-01-02 03:04:05Z", None),
        ("2020-01-02 03:04:05.1234567", None),
        ("0000-00-00 00:00:00", None),
        ("2019-02-30 00:00:00", None),
        ("31/12/2015 10:00", None),
        ("N/A", None),
        ("", None),
        ("2020-01-02 03:04:05\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.d for r in df.select(parse_creation_date(F.col("s")).alias("d")).collect()]
    assert got == [want for _, want in cases]
    assert df.select(parse_creation_date("s")).schema[0].dataType.simpleString() == "timestamp_ntz"
