"""Split, features, one-vs-rest training and evaluation over the staged tables.

``prepare`` builds every intermediate table of a training run as lazy
DataFrames; the job functions below pick what they need.  ``train_evaluate``
and ``evaluate_by_tag`` run whole trainings and write their text reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.functions import text
from qamatch.operators import corpus, features, merge, model, ranking, split
from qamatch.plans import ingest
from qamatch.sources import csv_dumps
from qamatch.sources.sinks import read_corpus, write_reports
from qamatch.sources.staged import read_staged, read_table
from qamatch.session import join_path, scratch_path


@dataclass(frozen=True)
class TrainingConfig:
    tags: tuple[str, ...] = ALLOWED_TAGS
    threshold: int = split.DEFAULT_THRESHOLD
    num_terms: int = features.DEFAULT_NUM_TERMS
    fraction: float = split.DEFAULT_FRACTION
    seed: int = split.DEFAULT_SEED


@dataclass(frozen=True)
class TrainingData:
    """Lazy tables of one training run."""

    config: TrainingConfig
    originals: DataFrame
    duplicates: DataFrame
    split: DataFrame
    training: DataFrame
    classes: DataFrame
    labels: DataFrame
    train_rows: DataFrame
    test_rows: DataFrame
    idf: DataFrame
    train_features: DataFrame
    test_features: DataFrame


def stored_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with the same schema (empty tables too)."""
    writer = df.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def prepare_from_corpus(
    originals: DataFrame,
    duplicates: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    materialise_dir: str | None = None,
    later: DataFrame | None = None,
) -> TrainingData:
    """Lazy split, pruning, labels and features of a corpus.

    With ``later`` all duplicates are training rows, and these corpus rows are the test rows.

    With ``materialise_dir`` the labels, the term frequencies of the training
    and test rows and the IDF weights are written there once and read back, so
    the many actions of a training run (size checks, fits, scoring) never re-run
    the split and text plans.
    """
    spark = originals.sparkSession
    if later is None:
        split_df = split.stratified_split(duplicates, config.fraction, config.seed)
    else:
        split_df = duplicates.withColumn("split", F.lit("train")).unionByName(later.withColumn("split", F.lit("test")))
    training = split.training_union(split_df, originals)
    classes = split.class_support(training, config.threshold)
    labels = features.label_index(classes)
    train_rows = split.supported_rows(training, classes)
    test_rows = split.supported_rows(split.test_rows(split_df), classes)

    def featurise(rows: DataFrame) -> DataFrame:
        return features.with_tf_vector(features.with_terms(rows), config.num_terms).drop("terms")

    train_tf = featurise(train_rows)
    test_tf = featurise(test_rows)
    if materialise_dir is not None:
        # Stored as sparse vectors: a few dozen non-zero counts per row.
        labels = stored_table(labels, join_path(materialise_dir, "labels"))
        stored = stored_table(
            train_tf.withColumn("split", F.lit("train")).unionByName(
                test_tf.withColumn("split", F.lit("test"))
            ),
            join_path(materialise_dir, "tf"),
            partition_by="split",
        )
        train_tf = stored.where(F.col("split") == "train").drop("split")
        test_tf = stored.where(F.col("split") == "test").drop("split")
    train_tf = features.expand_tf(train_tf)
    test_tf = features.expand_tf(test_tf)
    idf_long = features.idf_weights(train_tf, config.num_terms)
    if materialise_dir is not None:
        idf_long = stored_table(idf_long, join_path(materialise_dir, "idf"))
    idf_vec = features.idf_vectors(idf_long)
    label_cols = labels.select("tag", "answer_id", "label")
    train_features = features.with_tfidf(train_tf, idf_vec).join(label_cols, ["tag", "answer_id"])
    test_features = features.with_tfidf(test_tf, idf_vec).join(label_cols, ["tag", "answer_id"])
    return TrainingData(
        config=config,
        originals=originals,
        duplicates=duplicates,
        split=split_df,
        training=training,
        classes=classes,
        labels=labels,
        train_rows=train_rows,
        test_rows=test_rows,
        idf=idf_long,
        train_features=train_features,
        test_features=test_features,
    )


def _stored_corpus(spark: SparkSession, root: str, config: TrainingConfig, path: str, with_text: bool = True):
    """Both corpora written in one job, partitioned by kind, and read back."""
    s = read_staged(spark, root)
    questions = s.questions if with_text else corpus.without_text(s.questions)
    both = stored_table(
        corpus.corpus(questions, s.answers, s.tags, s.postlinks, config.tags),
        join_path(path, "corpus"),
        partition_by="kind",
    )
    orig = both.where(F.col("kind") == "original").drop("kind")
    dup = both.where(F.col("kind") == "duplicate").drop("kind")
    return orig, dup


def prepare(
    spark: SparkSession, root: str, config: TrainingConfig = TrainingConfig(), with_text: bool = True
) -> TrainingData:
    """Tables of a training run over a corpus written once to the scratch folder.

    The split reads the duplicates twice (sub-range counts, then the rows) and
    the training set reads both corpora again, so the corpus joins are run once
    and stored instead of being recomputed by every branch of the plan.  Jobs
    that only split and count rows leave the texts out with ``with_text=False``.
    """
    orig, dup = _stored_corpus(spark, root, config, scratch_path(spark, "corpus"), with_text)
    return prepare_from_corpus(orig, dup, config)


def materialise_corpus(spark: SparkSession, root: str, config: TrainingConfig) -> TrainingData:
    """Like ``prepare``, and the labels, term frequencies and IDF are stored too.

    Training runs several Spark actions over the same data; storing these
    tables in the shared scratch folder cuts the lineage: no action re-runs the
    corpus joins or the text pipeline, and a lost executor only re-reads files.
    """
    path = scratch_path(spark, "training")
    orig, dup = _stored_corpus(spark, root, config, path)
    return prepare_from_corpus(orig, dup, config, materialise_dir=path)


# ------------------------------------------------------------------ split queries


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates split per answer class into 75% training and 25% test rows."""
    return prepare(spark, root, with_text=False).split.select("tag", "id", "answer_id", "rank", "split")


def training_union(spark: SparkSession, root: str) -> DataFrame:
    """Training duplicates plus all originals, identical rows once."""
    return prepare(spark, root).training.select("id", "answer_id", "date", "text", "tag")


def class_support(spark: SparkSession, root: str) -> DataFrame:
    """Answer classes with more than 20 training rows."""
    return prepare(spark, root, with_text=False).classes.select("tag", "answer_id", "n_samples")


def supported_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Test duplicates whose answer class survives pruning: the evaluation set."""
    return prepare(spark, root).test_rows.select("id", "answer_id", "date", "text", "tag")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Classes and rows kept per tag for support thresholds 12, 13, 20 and 30."""
    d = prepare(spark, root, with_text=False)
    return split.threshold_sweep(d.training, d.split)


def split_leak_check(spark: SparkSession, root: str) -> DataFrame:
    """Test rows whose exact text is also among the training rows of their tag."""
    d = prepare(spark, root)
    return split.split_leak_check(d.test_rows, d.training)


# ------------------------------------------------------------------ text queries


def _distinct_bodies(spark: SparkSession, root: str) -> DataFrame:
    return (
        read_staged(spark, root)
        .questions.select("id", "body")
        .where(F.col("id").isNotNull())
        .distinct()
    )


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Question bodies without code blocks, tags and URLs."""
    return _distinct_bodies(spark, root).select("id", text.clean_text("body", "full").alias("clean"))


def clean_text_markup_only(spark: SparkSession, root: str) -> DataFrame:
    """Question bodies with single-line code blocks and tags removed only."""
    return _distinct_bodies(spark, root).select(
        "id", text.clean_text("body", "markup_only").alias("clean")
    )


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case white-space tokens of each cleaned question body."""
    return _distinct_bodies(spark, root).select(
        "id", text.tokenize(text.clean_text("body")).alias("tokens")
    )


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each question without English stop words."""
    return _distinct_bodies(spark, root).select("id", text.terms("body").alias("tokens"))


def hashed_tf(spark: SparkSession, root: str, num_terms: int = features.DEFAULT_NUM_TERMS) -> DataFrame:
    """Raw term counts of each question in 300 hashed buckets, long form."""
    tf = features.with_tf(features.with_terms(_distinct_bodies(spark, root), "body"), num_terms)
    return features.explode_nonzero(tf, "tf", "tf_value", ["id"]).select(
        "id", "bucket", F.col("tf_value").alias("tf")
    )


def distinct_terms_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size of each tag's corpus (HyperLogLog, ~1% error)."""
    d = prepare(spark, root)
    rows = features.with_terms(
        d.originals.select("tag", "text").unionByName(d.duplicates.select("tag", "text"))
    )
    per_tag = rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
    vocab = (
        rows.select("tag", F.explode("terms").alias("term"))
        .groupBy("tag")
        .agg(F.approx_count_distinct("term", rsd=0.01).alias("n_terms"))
    )
    grid = spark.createDataFrame([(t,) for t in d.config.tags], "tag string")
    return (
        F.broadcast(grid)
        .join(per_tag, "tag", "left")
        .join(vocab, "tag", "left")
        .select(
            "tag",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        )
    )


# ------------------------------------------------------------------ feature queries


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-tag inverse document frequency of each bucket, fitted on training rows."""
    return prepare(spark, root).idf.select("tag", "bucket", "n_rows", "df", "idf")


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Long-form TF-IDF weights of every pruned training and test row."""
    d = materialise_corpus(spark, root, TrainingConfig())
    rows = d.train_features.withColumn("split", F.lit("train")).unionByName(
        d.test_features.withColumn("split", F.lit("test"))
    )
    return features.explode_nonzero(rows, "features", "weight", ["tag", "id", "answer_id", "split"])


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Class index 0..k-1 per tag, most training rows first."""
    return prepare(spark, root, with_text=False).labels.select("tag", "answer_id", "n_samples", "label")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, negatives and positive share of each one-vs-rest problem."""
    return features.class_balance(prepare(spark, root, with_text=False).labels)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balancing weights of each one-vs-rest problem."""
    return features.class_weights(features.class_balance(prepare(spark, root, with_text=False).labels))


# ------------------------------------------------------------------ models and ranks


def fit_models(
    d: TrainingData,
    settings: model.FitSettings = model.FitSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the one-vs-rest models of every tag; a tag's only class gets a constant one."""
    weights = features.class_weights(features.class_balance(d.labels))
    return model.fit_one_vs_rest(d.train_features.select("tag", "id", "label", "features"), weights, settings, model_dir)


def ovr_train(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Coefficient table of one weighted logistic model per (tag, class); saved to ``model_dir``."""
    d = materialise_corpus(spark, root, TrainingConfig())
    path = model_dir or scratch_path(spark, "models")
    fit_models(d, model_dir=path)
    return spark.read.parquet(path)


def _scored_vectors(d: TrainingData, models: DataFrame) -> DataFrame:
    scored = model.score(d.test_features, models)
    single = model.max_classes_per_tag(models) <= model.DEFAULT_CHUNK_SIZE
    return model.score_vectors(scored, d.labels, single_chunk=single)


def ovr_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trained-model scores of every test row against every class of its tag."""
    d = materialise_corpus(spark, root, TrainingConfig())
    path = scratch_path(spark, "models")
    fit_models(d, model_dir=path)
    return model.scores_long(model.score(d.test_features, spark.read.parquet(path)))


def _mean_models(d: TrainingData) -> DataFrame:
    spark = d.labels.sparkSession
    return stored_table(
        model.mean_coefficients(d.train_features, d.labels, d.config.num_terms),
        scratch_path(spark, "mean-models"),
    )


def score_with_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored with a given coefficient table (per-class mean features)."""
    d = materialise_corpus(spark, root, TrainingConfig())
    return model.scores_long(model.score(d.test_features, _mean_models(d)))


def score_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each test row's probabilities for all classes of its tag, in label order."""
    d = materialise_corpus(spark, root, TrainingConfig())
    return _scored_vectors(d, _mean_models(d))


def true_class_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each test row's correct answer among all candidates."""
    d = materialise_corpus(spark, root, TrainingConfig())
    return ranking.true_class_rank(_scored_vectors(d, _mean_models(d)))


def average_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mean rank of the correct answer per tag."""
    d = materialise_corpus(spark, root, TrainingConfig())
    return ranking.average_rank(ranking.true_class_rank(_scored_vectors(d, _mean_models(d))))


def rank_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Test count and mean rank of the correct answer per kept class, trained models."""
    d = materialise_corpus(spark, root, TrainingConfig())
    path = scratch_path(spark, "models")
    fit_models(d, model_dir=path)
    ranks = ranking.true_class_rank(_scored_vectors(d, spark.read.parquet(path)))
    return ranking.rank_by_class(ranks, d.classes)


def rank_answers_new_questions(spark: SparkSession, root: str) -> DataFrame:
    """Rank every known answer of their tag for questions that arrived in the dumps.

    New questions are the accepted question records of the CSV dumps whose id
    is not a staged question (the newest record of an id wins), with their
    allow-listed tags from the tag dumps.  Bodies go through the training text
    pipeline and the tag's training IDF, then every class of the tag's trained
    one-vs-rest models is scored and ranked.
    """
    cfg = TrainingConfig()
    d = materialise_corpus(spark, root, cfg)
    model_path = scratch_path(spark, "models")
    fit_models(d, model_dir=model_path)
    models = spark.read.parquet(model_path)

    s = read_staged(spark, root)
    parsed = csv_dumps.parse_dumps(read_table(spark, root, "csv_dumps"))
    dump_questions = csv_dumps.typed_records(parsed, "Questions").select(
        "id",
        "body",
        merge.version(1, F.col("modification_time"), F.col("path"), F.col("record_no")).alias("_version"),
    )
    new_questions = merge.latest_by_key(dump_questions, "id", ["id", "body"]).join(
        corpus.question_ids(s.questions), "id", "left_anti"
    )
    new_tags = corpus.allowed_tags(csv_dumps.typed_records(parsed, "Tags"), cfg.tags)
    rows = new_questions.join(new_tags, "id").select(
        "tag", "id", F.lit(None).cast("long").alias("answer_id"), F.col("body").alias("text")
    )
    rows = features.with_tfidf(
        features.with_tf(features.with_terms(rows), cfg.num_terms), features.idf_vectors(d.idf)
    )
    single = model.max_classes_per_tag(models) <= model.DEFAULT_CHUNK_SIZE
    probs = model.probability_vectors(model.score(rows, models), single_chunk=single)
    return ranking.ranked_candidates(probs, models.select("tag", "label", "answer_id"))


def model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How over-confident the trained one-vs-rest models are, per tag and class."""
    d = materialise_corpus(spark, root, TrainingConfig())
    path = scratch_path(spark, "models")
    fit_models(d, model_dir=path)
    scores = model.scores_long(model.score(d.test_features, spark.read.parquet(path)))
    return ranking.calibration(scores, d.labels).join(
        d.labels.select("tag", "label", "answer_id"), ["tag", "label"]
    ).select("tag", "label", "answer_id", "n_test", "n_pos", "mean_probability", "observed_share")


def top_answers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-ranked known answers for each newly asked question and tag."""
    return rank_answers_new_questions(spark, root).where(F.col("position") <= k)


def class_scores_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per test question: ``prob_0 .. prob_{k-1}``, one column per class label.

    Scores come from the per-class mean coefficient table; tags with fewer
    classes than the widest tag have nulls in the extra columns.
    """
    d = materialise_corpus(spark, root, TrainingConfig())
    models = _mean_models(d)
    width = model.max_classes_per_tag(models)
    vectors = _scored_vectors(d, models)
    return vectors.select(
        "tag", "id", "answer_id", "label",
        *[F.get(F.col("probs"), i).alias(f"prob_{i}") for i in range(width)],
    )


REPORT_SCHEMA = "tag string, threshold int, num_terms int, num_classes int, n_test bigint, average_rank double"


def _evaluate(
    d: TrainingData,
    settings: model.FitSettings = model.FitSettings(),
    report_dir: str | None = None,
    require_two_classes: bool = False,
) -> DataFrame:
    """Train and rank on prepared tables; write a four-line report per tag."""
    spark, cfg = d.labels.sparkSession, d.config
    class_counts = {
        r["tag"]: int(r["k"])
        for r in d.labels.groupBy("tag").agg(F.count(F.lit(1)).alias("k")).collect()
    }
    for tag in cfg.tags:
        if require_two_classes and class_counts.get(tag, 0) < 2:
            raise ValueError(
                f"tag {tag!r} keeps {class_counts.get(tag, 0)} answer classes above threshold "
                f"{cfg.threshold}; at least two are needed to rank answers"
            )
    model_path = scratch_path(spark, "models")
    fit_models(d, settings, model_dir=model_path)
    models = spark.read.schema(model.MODEL_SCHEMA).parquet(model_path)
    ranks = ranking.true_class_rank(_scored_vectors(d, models))
    ranked = {r["tag"]: r for r in ranking.average_rank(ranks, cfg.tags).collect()}
    rows, reports = [], {}
    for tag in cfg.tags:
        k = class_counts.get(tag, 0)
        average = ranked[tag]["average_rank"] if k >= 2 else None
        reports[tag] = ranking.run_report_lines(cfg.threshold, cfg.num_terms, k, average)
        rows.append((tag, cfg.threshold, cfg.num_terms, k, ranked[tag]["n_test"], average))
    write_reports(spark, reports, report_dir or scratch_path(spark, "reports"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def evaluate(
    spark: SparkSession,
    root: str,
    tags: Sequence[str] = ALLOWED_TAGS,
    settings: model.FitSettings = model.FitSettings(),
    report_dir: str | None = None,
    require_two_classes: bool = False,
    config: TrainingConfig | None = None,
) -> DataFrame:
    """Train and evaluate one classifier per tag; write a four-line report per tag.

    Returns one row per tag with the kept class count and the average rank of
    the correct answer (null when a tag keeps fewer than two classes or has no
    test rows).  With ``require_two_classes`` such a tag is an error.
    """
    d = materialise_corpus(spark, root, config or TrainingConfig(tags=tuple(tags)))
    return _evaluate(d, settings, report_dir, require_two_classes).drop("n_test")


def evaluate_corpus(
    spark: SparkSession,
    corpus_dir: str,
    config: TrainingConfig = TrainingConfig(threshold=12),
    report_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate every tag from the two datasets that a corpus job wrote to ``corpus_dir``.

    Nothing else is read.  Returns the rows of :func:`evaluate` and the number of
    test questions per tag.  The support threshold defaults to 12.
    """
    both = read_corpus(spark, corpus_dir, config.tags)
    orig, dup = (both.where(F.col("kind") == kind).drop("kind") for kind in ("original", "duplicate"))
    d = prepare_from_corpus(orig, dup, config, materialise_dir=scratch_path(spark, "training"))
    return _evaluate(d, report_dir=report_dir)


def train_from_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write both corpus datasets, then train and evaluate every tag from them alone."""
    path = scratch_path(spark, "corpus")
    ingest.build_corpus(spark, root, path)
    return evaluate_corpus(spark, path)


def backtest_later_duplicates(spark: SparkSession, root: str, config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Train on the whole staged corpus, then rank the answers of duplicates that the link dumps add later.

    Unlike a random split, this shows what a model trained today does with
    tomorrow's duplicates.  Per tag: ``num_classes``; ``n_later``, the new
    duplicates; ``n_covered``, those whose answer is a trained class; and the
    ``average_rank`` of the right class over these, null for fewer than two classes.
    """
    path = scratch_path(spark, "backtest")
    staged = read_staged(spark, root)
    orig, dup = _stored_corpus(spark, root, config, path)
    links = merge.postlinks_upsert(staged.postlinks.where(F.lit(False)), ingest.dump_links(spark, root))
    later = corpus.duplicates(staged.questions, staged.answers, staged.tags, links, config.tags)
    later = stored_table(later.join(dup, ["tag", "id", "answer_id"], "left_anti").select(*dup.columns), join_path(path, "later"))
    d = prepare_from_corpus(orig, dup, config, materialise_dir=path, later=later)
    new = later.groupBy("tag").agg(F.count(F.lit(1)).alias("n_later"))
    return _evaluate(d).join(new, "tag", "left").select(
        "tag", "num_classes", F.coalesce("n_later", F.lit(0)).cast("long").alias("n_later"), F.col("n_test").alias("n_covered"), "average_rank"
    )


def train_evaluate_tag(spark: SparkSession, root: str, tag: str = "python") -> DataFrame:
    """Weighted one-vs-rest training and evaluation of one tag."""
    return evaluate(spark, root, (tag,), require_two_classes=True)


def train_evaluate_unweighted(spark: SparkSession, root: str, tag: str = "python") -> DataFrame:
    """The same run with every training row weighing 1 in every binary model."""
    return evaluate(
        spark, root, (tag,), model.FitSettings(class_weight=None), require_two_classes=True
    )


def evaluate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """One classifier per allow-listed tag, average ranks side by side."""
    return evaluate(spark, root, ALLOWED_TAGS)


def run_report(spark: SparkSession, root: str, tag: str = "python", report_dir: str | None = None) -> DataFrame:
    """The four report lines of a training run, also written as one text file."""
    out_dir = report_dir or scratch_path(spark, "report")
    result = evaluate(spark, root, (tag,), report_dir=out_dir, require_two_classes=True).first()
    lines = ranking.run_report_lines(
        result["threshold"], result["num_terms"], result["num_classes"], result["average_rank"]
    )
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string"
    )
