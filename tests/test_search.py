"""Similar questions, linked groups and spread joins against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qamatch.operators.groups import linked_groups
from qamatch.operators.similar import most_similar
from qamatch.operators.skew import join_spread


def cosines(asked: str, known: dict[int, str | None]) -> dict[int, float]:
    """Similarity of one text to every known text, straight from the definition."""
    counts = {i: Counter((text or "").lower().split()) for i, text in known.items()}
    held = Counter(term for count in counts.values() for term in count)

    def weigh(count: Counter) -> dict[str, float]:
        return {term: n * math.log((len(known) + 1) / (held[term] + 1)) for term, n in count.items()}

    def length(weights: dict[str, float]) -> float:
        return math.sqrt(sum(w * w for w in weights.values()))

    one, found = weigh(Counter(asked.lower().split())), {}
    for i, count in counts.items():
        other = weigh(count)
        size = length(one) * length(other)
        found[i] = round(sum(w * other.get(term, 0) for term, w in one.items()) / size, 6) if size else 0.0
    return found


@pytest.fixture(scope="module")
def questions(spark):
    # Few words, so that many questions share only frequent ones.
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7)) % 60}" for _ in range(4000)]
    text = lambda: " ".join(draw.choices(words, k=draw.randint(1, 12)))
    known = {i: text() for i in range(1, 150)} | {150: None, 151: "", 152: "w1", 153: "w1"}
    asked = {i: text() for i in range(100, 160)} | {160: "", 161: "never seen", 162: "w1 W1"}
    schema = "tag string, {} long, text string"
    rows = [spark.createDataFrame([("t", i, text) for i, text in side.items()], schema.format(name)) for side, name in ((asked, "id"), (known, "question_id"))]
    return asked, known, *rows


@pytest.mark.parametrize(("k", "least", "earlier"), [(5, 0.0, False), (1, 0.5, True)])
def test_most_similar_equals_all_pairs(questions, k, least, earlier):
    asked, known, asked_rows, known_rows = questions
    expected = set()
    for i, text in asked.items():
        ranked = sorted((-score, j) for j, score in cosines(text, known).items() if score > 0 and score >= least and (not earlier or j < i))
        expected |= {("t", i, place, j, -score) for place, (score, j) in enumerate(ranked[:k], 1)}
    found = most_similar(asked_rows, known_rows, k=k, least=least, earlier_only=earlier)
    assert {tuple(row) for row in found.collect()} == expected


def test_most_similar_is_the_same_in_small_blocks(questions):
    *_, asked, known = questions
    whole = {tuple(row) for row in most_similar(asked, known).collect()}
    assert {tuple(row) for row in most_similar(asked, known, asked_rows=20, known_rows=30).collect()} == whole


def test_most_similar_without_rows(questions):
    *_, asked, known = questions
    assert most_similar(asked.limit(0), known).isEmpty()
    assert most_similar(asked, known.limit(0)).isEmpty()


@pytest.mark.parametrize("hot", [5, 1_000_000])
def test_linked_groups(spark, hot):
    draw = random.Random(2)
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(100, 180)]
    hub = [(i, 500) for i in range(501, 560)]
    links = [*chain, *hub, *hub[:3], (7, 7), (8, None), (None, 9), (30, 20), (20, 10), (10, 30)]
    draw.shuffle(links)
    found = {row.id: (row.group_id, row.group_size) for row in linked_groups(spark.createDataFrame(links, "a long, b long"), hot).collect()}
    expected = {i: (100, 81) for i in range(100, 181)} | {i: (500, 60) for i in range(500, 560)}
    assert found == expected | {7: (7, 1), 10: (10, 3), 20: (10, 3), 30: (10, 3)}
    assert linked_groups(spark.createDataFrame([], "a long, b long"), hot).isEmpty()


def test_join_spread_keeps_rows_and_spreads_hot_keys(spark):
    left = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(400)] + [(None, -1)], "k long, x long")
    right = spark.createDataFrame([(1 if i % 3 else i, -i) for i in range(200)], "k long, y long")
    joined = join_spread(left, right, "k", min_rows=20)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, left.join(right, "k").collect()))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        tasks = join_spread(left, right, "k", min_rows=20).where("k = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(tasks) > 4
