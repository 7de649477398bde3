"""Match new programming questions to existing answers with Spark.

The package turns the raw tables of a question-and-answer archive into labelled
corpora (one class per existing answer), splits them repeatably, builds hashed
TF-IDF features, trains one-vs-rest logistic models and ranks candidate answers.

Sub-packages:

* ``sources``   - readers and writers: staged Parquet tables, CSV and XML dumps,
                  JDBC, tag-partitioned corpora, run reports.
* ``functions`` - column expressions: date parsing, HTML cleaning, tokens,
                  ranking expressions.
* ``operators`` - DataFrame -> DataFrame steps: corpus joins, checks, the
                  stratified split, features, models, ranking, upserts.
* ``plans``     - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming ingest of dump files.
"""

ALLOWED_TAGS = ("python", "java", "javascript")

__all__ = ["ALLOWED_TAGS"]
