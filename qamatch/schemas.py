"""Declared schemas of the staged tables and of the derived datasets."""

from pyspark.sql import types as T

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("creation_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
])

ANSWERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("creation_date", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

POSTLINKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("related_post_id", T.LongType()),
    T.StructField("link_type_id", T.IntegerType()),
])

POSTLINK_XML = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One row per dump file, the layout of Spark's ``binaryFile`` source.
CSV_DUMPS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STAGED = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "tags": TAGS,
    "postlinks": POSTLINKS,
    "postlink_xml": POSTLINK_XML,
    "csv_dumps": CSV_DUMPS,
}

# Labelled corpus rows: a question (original or duplicate) and its answer class.
CORPUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("answer_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
    T.StructField("tag", T.StringType()),
])

CORPUS_COLUMNS = [f.name for f in CORPUS.fields]
