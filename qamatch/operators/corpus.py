"""Build the labelled corpora: every answer is a class, every question an example.

An *original* is a tagged question labelled with its own best answer.  A
*duplicate* is a question that a duplicate link (type 3) points at an original;
it inherits the original's best answer and tags.  Rows are keyed by
``(tag, id, answer_id)`` so every tag is handled in one plan.

Scale notes
-----------
* Narrow id columns are joined first and the wide HTML bodies last, so the big
  shuffles carry ids, not text.
* The best answer per question is a grouped ``min`` over a struct, which Spark
  combines map-side: a question with a huge number of answers never lands in
  one task as raw rows.
* Duplicate links gather on a few canonical originals, so the join on
  ``related_post_id`` is skewed.  The other side has at most one best answer
  per allowed tag and key, so the originals with the most links are joined by
  broadcast and only the rest is shuffled (``qamatch.operators.skew``);
  adaptive execution splits any remaining hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.functions.dates import as_timestamp, parse_creation_date
from qamatch.operators.skew import DEFAULT_MIN_ROWS, hot_keys, join_hot_keys, join_spread
from qamatch.schemas import CORPUS_COLUMNS

DUPLICATE_LINK = 3
MAX_HOT_TEXTS = 100
"""Most-linked originals whose question text is broadcast, at most."""

HISTOGRAM_BUCKETS = ("1-2", "3-4", "5-10", "11-20", "21+")


# ---------------------------------------------------------------- staged inputs


def question_rows(questions: DataFrame) -> DataFrame:
    """``(id, date, text)`` of every stored question row, repeats included."""
    return questions.select(
        "id",
        as_timestamp(questions, "creation_date").alias("date"),
        F.col("body").alias("text"),
    ).where(F.col("id").isNotNull())


def without_text(questions: DataFrame) -> DataFrame:
    """Questions with null bodies, for jobs that only count corpus rows.

    Question rows with the same id are copies, so the counts stay as they are,
    and neither scans nor shuffles carry the text.
    """
    return questions.withColumn("body", F.lit(None).cast("string"))


def distinct_questions(questions: DataFrame) -> DataFrame:
    """Questions with parsed dates, one row per id (rows equal in id are copies)."""
    return question_rows(questions).distinct()


def attach_text(labelled: DataFrame, questions: DataFrame, key: str = "id") -> DataFrame:
    """Join narrow labelled rows to the question text and date of ``key``.

    Repeated question rows are exact copies, so they are removed after the join
    on the (few) corpus rows instead of de-duplicating the whole questions
    table.  The removal is a hash aggregate clustered by the join key, so it
    reuses the join's partitioning and adds no shuffle of the bodies.
    """
    text = question_rows(questions).withColumnRenamed("id", key)
    # The narrow labelled rows are the hash-join build side, so the question
    # rows stream through unsorted.
    return labelled.hint("shuffle_hash").join(text, key).select(*CORPUS_COLUMNS).distinct()


def question_ids(questions: DataFrame) -> DataFrame:
    """Distinct known question ids."""
    return questions.select("id").where(F.col("id").isNotNull()).distinct()


def allowed_tags(tags: DataFrame, allowed: Sequence[str] = ALLOWED_TAGS) -> DataFrame:
    """Distinct ``(id, tag)`` pairs whose tag is exactly one of ``allowed``.

    The match is case-sensitive and untrimmed, so 'Python' and ' python' do not
    count.  The ``isin`` filter is pushed into the Parquet scan.
    """
    return (
        tags.where(F.col("tag").isin(list(allowed)) & F.col("id").isNotNull())
        .select("id", "tag")
        .distinct()
    )


def duplicate_link_pairs(postlinks: DataFrame) -> DataFrame:
    """Distinct ``(post_id, related_post_id)`` pairs of duplicate links."""
    return (
        postlinks.where(F.col("link_type_id") == DUPLICATE_LINK)
        .select("post_id", "related_post_id")
        .distinct()
    )


# ---------------------------------------------------------------- best answer


def _best_key() -> Column:
    # Smallest key = best answer: non-null score first, then the highest score,
    # then the lowest answer id.
    return F.struct(
        F.col("score").isNull().alias("no_score"),
        (-F.col("score").cast("long")).alias("neg_score"),
        F.col("id").alias("answer_id"),
    )


def best_answers(answers: DataFrame) -> DataFrame:
    """One best answer per distinct ``parent_id``: ``(parent_id, answer_id, score)``.

    Highest score wins, null scores rank below every number and the lowest
    answer id breaks ties.  Parents need not be known questions.  Repeated rows
    do not matter to a minimum, so no de-duplication pass is needed.
    """
    best = (
        answers.where(F.col("parent_id").isNotNull() & F.col("id").isNotNull())
        .select("parent_id", "id", "score")
        .groupBy("parent_id")
        .agg(F.min(_best_key()).alias("best"))
    )
    return best.select(
        "parent_id",
        F.col("best.answer_id").alias("answer_id"),
        (-F.col("best.neg_score")).cast("int").alias("score"),
    )


def answer_classes(answers: DataFrame, mode: str = "best") -> DataFrame:
    """``(question_id, answer_id)`` pairs: the best answer, or with ``mode='all'``
    every distinct answer of each question."""
    if mode == "best":
        return best_answers(answers).select(
            F.col("parent_id").alias("question_id"), "answer_id"
        )
    if mode == "all":
        return (
            answers.where(F.col("parent_id").isNotNull() & F.col("id").isNotNull())
            .select(F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"))
            .distinct()
        )
    raise ValueError(f"answers mode must be 'best' or 'all', not {mode!r}")


# ---------------------------------------------------------------- corpora


def originals(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    answers_mode: str = "best",
) -> DataFrame:
    """The originals corpus: each allow-listed tag of a question with its answer.

    Questions without an answer or without an allowed tag give no row; answers
    and tags of unknown questions give none.
    """
    labels = allowed_tags(tags, allowed).join(
        answer_classes(answers, answers_mode).withColumnRenamed("question_id", "id"), "id"
    )
    return attach_text(labels, questions)


def duplicates(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    answers_mode: str = "best",
    text_from: str = "duplicate",
) -> DataFrame:
    """The duplicates corpus, with each duplicate's own text and date.

    Every distinct duplicate pair yields one row per allowed tag of the original
    (one hop, the duplicate's own tags are ignored), labelled with the original's
    best answer.  Pairs whose duplicate is not a known question give no row.
    """
    return label_links(
        duplicate_link_pairs(postlinks), questions, answers, tags, allowed, answers_mode, text_from
    )


def label_links(
    pairs: DataFrame,
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    answers_mode: str = "best",
    text_from: str = "duplicate",
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Turn ``(post_id, related_post_id)`` duplicate pairs into corpus rows.

    Originals with at least ``hot_min_rows`` links are joined to their answer
    and tags by broadcast (see ``qamatch.operators.skew``).

    ``text_from='duplicate'`` (default) takes the text and date of the duplicate
    question itself and drops pairs whose duplicate is unknown;
    ``text_from='original'`` copies the original's text and date instead.
    """
    targets = allowed_tags(tags, allowed).join(
        answer_classes(answers, answers_mode).withColumnRenamed("question_id", "id"), "id"
    ).withColumnRenamed("id", "related_post_id")
    if answers_mode == "best":
        # At most one best answer per allowed tag for each original, so the
        # targets of the hottest originals can be broadcast.
        joined = join_hot_keys(pairs, targets, "related_post_id", min_rows=hot_min_rows)
    else:
        joined = pairs.join(targets, "related_post_id")
    labelled = joined.select(F.col("post_id").alias("id"), "related_post_id", "answer_id", "tag")
    if text_from == "duplicate":
        return attach_text(labelled.drop("related_post_id"), questions)
    if text_from == "original":
        return _attach_original_text(labelled, questions, pairs, hot_min_rows)
    raise ValueError(f"text_from must be 'duplicate' or 'original', not {text_from!r}")


def _attach_original_text(labelled: DataFrame, questions: DataFrame, pairs: DataFrame, hot_min_rows: int) -> DataFrame:
    """Like :func:`attach_text` with the original's text, which is broadcast for the most-linked originals."""
    hot = hot_keys(pairs, "related_post_id", hot_min_rows, MAX_HOT_TEXTS)
    if not hot:
        return attach_text(labelled, questions, key="related_post_id")
    is_hot = F.coalesce(F.col("related_post_id").isin(hot), F.lit(False))
    texts = question_rows(questions).withColumnRenamed("id", "related_post_id").where(is_hot).distinct()
    rows = labelled.where(is_hot).join(F.broadcast(texts), "related_post_id").select(*CORPUS_COLUMNS)
    return rows.unionByName(attach_text(labelled.where(~is_hot), questions, key="related_post_id"))


def duplicates_as_written(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """The duplicates corpus with bag semantics over the tables as stored.

    Every answer of the original is a class, the original's text and date are
    copied onto the duplicate, and repeated rows in any input multiply the
    output.  Kept for comparison with the de-duplicated default.  An original with
    more than ``hot_min_rows`` links or answers is spread over several tasks.
    """
    links = postlinks.where(F.col("link_type_id") == DUPLICATE_LINK).select(
        "post_id", F.col("related_post_id").alias("rid")
    )
    ans = answers.select(F.col("parent_id").alias("rid"), F.col("id").alias("answer_id"))
    tg = tags.where(F.col("tag").isin(list(allowed))).select(F.col("id").alias("rid"), "tag")
    qs = questions.select(
        F.col("id").alias("rid"),
        parse_creation_date("creation_date").alias("date"),
        F.col("body").alias("text"),
    )
    labelled = join_spread(links, ans.join(tg, "rid"), "rid", hot_min_rows)
    rows = join_hot_keys(labelled, qs, "rid", hot_min_rows, MAX_HOT_TEXTS, count_in=links)
    return rows.select(F.col("post_id").alias("id"), "answer_id", "date", "text", "tag")


def corpus(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    answers_mode: str = "best",
) -> DataFrame:
    """Both corpora in one frame with a ``kind`` column: 'original' or 'duplicate'."""
    orig = originals(questions, answers, tags, allowed, answers_mode)
    dup = duplicates(questions, answers, tags, postlinks, allowed, answers_mode)
    return orig.select(F.lit("original").alias("kind"), *CORPUS_COLUMNS).unionByName(
        dup.select(F.lit("duplicate").alias("kind"), *CORPUS_COLUMNS)
    )


def corpus_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two corpora, with ``change`` 'added', 'removed' or 'altered'.

    Rows are matched by ``(kind, tag, id, answer_id)``.  'removed' rows carry the
    old date and text, the others the new ones.
    """
    keys = ["kind", "tag", "id", "answer_id"]
    before = old.select(*keys, F.struct("date", "text").alias("before"))
    after = new.select(*keys, F.struct("date", "text").alias("after"))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "altered")
    )
    row = F.coalesce("after", "before")
    return (
        before.join(after, keys, "full")
        .select(change.alias("change"), "kind", "id", "answer_id", row["date"].alias("date"), row["text"].alias("text"), "tag")
        .where("change is not null")
    )


def accepted_answer_check(
    originals_df: DataFrame,
    duplicates_df: DataFrame,
    answers: DataFrame,
    accepted: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
) -> DataFrame:
    """How often the best-scored answer is the accepted one, and how many duplicates depend on it.

    ``accepted`` has ``id, accepted_answer_id``; it counts only where ``answers``
    has that answer under that question.  Answers belong to one question, so
    a class of duplicates is looked up by its answer.
    """
    spark = answers.sparkSession
    valid = (
        accepted.select(F.col("accepted_answer_id").alias("accepted"), F.col("id").alias("question_id"))
        .distinct()
        .join(answers.select(F.col("id").alias("accepted"), F.col("parent_id").alias("question_id")).distinct(), ["accepted", "question_id"])
    )
    original = originals_df.select("tag", F.col("id").alias("question_id"), "answer_id").join(valid, "question_id", "left")
    per_tag = original.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_originals"),
        F.count("accepted").alias("n_accepted"),
        F.sum((F.col("accepted") == F.col("answer_id")).cast("long")).alias("n_same"),
    )
    relabelled = (
        best_answers(answers).select(F.col("parent_id").alias("question_id"), "answer_id").join(valid, "question_id")
        .where("accepted != answer_id").select("answer_id", F.lit(1).alias("differs")).distinct()
    )
    # Duplicates are counted per class first, so a class with many of them is one row in the join.
    sizes = duplicates_df.groupBy("tag", "answer_id").agg(F.count(F.lit(1)).alias("n")).join(relabelled, "answer_id", "left")
    per_tag_duplicates = sizes.groupBy("tag").agg(
        F.sum("n").alias("n_duplicates"), F.sum(F.when(F.col("differs") == 1, F.col("n"))).alias("n_relabelled")
    )
    counts = ["n_originals", "n_accepted", "n_same", "n_duplicates", "n_relabelled"]
    grid = spark.createDataFrame([(t,) for t in allowed], "tag string")
    return F.broadcast(grid).join(per_tag, "tag", "left").join(per_tag_duplicates, "tag", "left").select(
        "tag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


# ---------------------------------------------------------------- link summaries


def duplicate_links(postlinks: DataFrame) -> DataFrame:
    """Distinct duplicate pairs with how often and since when each was recorded."""
    return (
        postlinks.where(F.col("link_type_id") == DUPLICATE_LINK)
        .groupBy("post_id", "related_post_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("creation_date").alias("first_linked"),
        )
    )


def top_canonical_questions(
    tags: DataFrame,
    postlinks: DataFrame,
    k: int = 10,
    allowed: Sequence[str] = ALLOWED_TAGS,
) -> DataFrame:
    """The ``k`` most-duplicated questions per tag, ties to the lower question id.

    ``n_duplicates`` counts distinct linking posts; the linking post need not
    exist.  The per-tag ``row_number() <= k`` is planned as a window group limit,
    so each task keeps only its local top ``k`` before the shuffle by tag.
    """
    counts = (
        postlinks.where(
            (F.col("link_type_id") == DUPLICATE_LINK) & F.col("post_id").isNotNull()
        )
        .select(F.col("related_post_id").alias("id"), "post_id")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_duplicates"))
    )
    ranked = allowed_tags(tags, allowed).join(counts, "id").withColumn(
        "position",
        F.row_number().over(
            Window.partitionBy("tag").orderBy(F.col("n_duplicates").desc(), F.col("id").asc())
        ),
    )
    return ranked.where(F.col("position") <= k).select(
        "tag",
        F.col("position").cast("int").alias("position"),
        F.col("id").alias("question_id"),
        "n_duplicates",
    )


# ---------------------------------------------------------------- class summaries


def class_sizes(originals_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Original and duplicate row counts per answer class ``(tag, answer_id)``."""
    rows = originals_df.select(
        "tag", "answer_id", F.lit(1).alias("o"), F.lit(0).alias("d")
    ).unionByName(duplicates_df.select("tag", "answer_id", F.lit(0).alias("o"), F.lit(1).alias("d")))
    return rows.groupBy("tag", "answer_id").agg(
        F.sum("o").cast("long").alias("n_originals"),
        F.sum("d").cast("long").alias("n_duplicates"),
    )


def size_bucket(n: Column) -> Column:
    """Histogram bucket of a class size: '1-2', '3-4', '5-10', '11-20' or '21+'."""
    return (
        F.when(n <= 2, "1-2")
        .when(n <= 4, "3-4")
        .when(n <= 10, "5-10")
        .when(n <= 20, "11-20")
        .otherwise("21+")
    )


def duplicate_histogram(
    duplicates_df: DataFrame, allowed: Sequence[str] = ALLOWED_TAGS
) -> DataFrame:
    """Number of answer classes per tag and class-size bucket, zeros included."""
    spark = duplicates_df.sparkSession
    sizes = duplicates_df.groupBy("tag", "answer_id").agg(F.count(F.lit(1)).alias("n"))
    counts = sizes.groupBy("tag", size_bucket(F.col("n")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_classes")
    )
    grid = spark.createDataFrame(
        [(t, b, i) for t in allowed for i, b in enumerate(HISTOGRAM_BUCKETS)],
        "tag string, bucket string, bucket_order int",
    )
    return (
        F.broadcast(grid)
        .join(counts, ["tag", "bucket"], "left")
        .select("tag", "bucket", F.coalesce("n_classes", F.lit(0)).cast("long").alias("n_classes"))
    )


def corpus_summary(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    originals_df: DataFrame,
    duplicates_df: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
) -> DataFrame:
    """Per tag: questions, answered questions, corpus rows and answer classes."""
    spark = questions.sparkSession
    answered = (
        answers.where(F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("id"))
        .distinct()
        .withColumn("answered", F.lit(1))
    )
    tagged = allowed_tags(tags, allowed).join(question_ids(questions), "id")
    per_question = (
        tagged.join(answered, "id", "left")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count("answered").alias("n_answered"),
        )
    )
    orig = originals_df.groupBy("tag").agg(F.count(F.lit(1)).alias("n_originals"))
    dup = duplicates_df.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_duplicates"),
        F.count_distinct("answer_id").alias("n_classes"),
    )
    grid = spark.createDataFrame([(t,) for t in allowed], "tag string")
    out = F.broadcast(grid)
    for part in (per_question, orig, dup):
        out = out.join(part, "tag", "left")
    cols = ["n_questions", "n_answered", "n_originals", "n_duplicates", "n_classes"]
    return out.select("tag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


# ---------------------------------------------------------------- link timing


def duplicate_lag(
    questions: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """How long after its original a duplicate is asked, per allow-listed tag of the original.

    Over distinct duplicate pairs whose two questions both have a parsed date:
    ``lag_days`` is the whole-day difference (duplicate minus original).  The
    percentiles are exact; their aggregation buffers hold one count per
    distinct day value, which the archive's time span bounds, so a tag with a
    third of all links is combined map-side like any other.
    """
    spark = questions.sparkSession
    dates = question_rows(questions).select("id", "date").where(F.col("date").isNotNull()).distinct()
    # An original has one date and at most one row per allowed tag.
    targets = dates.join(allowed_tags(tags, allowed), "id").select(F.col("id").alias("related_post_id"), F.col("date").alias("o"), "tag")
    lag = (
        join_hot_keys(duplicate_link_pairs(postlinks), targets, "related_post_id", min_rows=hot_min_rows)
        .join(dates.select(F.col("id").alias("post_id"), F.col("date").alias("d")), "post_id")
        .select("tag", F.datediff(F.to_date("d"), F.to_date("o")).alias("lag_days"))
    )
    per_tag = lag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.percentile("lag_days", 0.5).alias("median_days"),
        F.percentile("lag_days", 0.9).alias("p90_days"),
        F.sum((F.col("lag_days") < 0).cast("long")).alias("n_before_original"),
    )
    grid = spark.createDataFrame([(t,) for t in allowed], "tag string")
    return F.broadcast(grid).join(per_tag, "tag", "left").select(
        "tag",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        "median_days",
        "p90_days",
        F.coalesce("n_before_original", F.lit(0)).cast("long").alias("n_before_original"),
    )


def answer_drift(duplicates_df: DataFrame) -> DataFrame:
    """Duplicates gained by each answer class per month of the duplicate's creation."""
    return duplicates_df.groupBy(
        "tag", "answer_id", F.date_format("date", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_duplicates"))
