"""Corpus operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qamatch.llm import (
    embedding_dedup,
    fingerprints,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from qamatch.llm.components import connected_components
from qamatch.llm.words import read_words

SCHEMA = "doc_id long, text string, source string, signature long"


def some_texts(count: int, seed: int = 3) -> list[str | None]:
    """Random words with copies, near copies, shared passages, and null, empty and long texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(3000)]
    passage = " ".join(draw.choices(words, k=60))
    texts: list[str | None] = [None, "", " \t\n", "one", "two Words", " ".join(draw.choices(words, k=20_000))]
    while len(texts) < count:
        fresh = draw.choices(words, k=draw.randint(5, 150))
        if texts[-1] and draw.random() < 0.3:
            fresh = texts[-1].split()
            fresh[draw.randrange(len(fresh))] = draw.choice(words)
        if draw.random() < 0.3:
            fresh.insert(draw.randint(0, len(fresh)), passage)
        texts.append(" ".join(fresh))
    return texts + texts[-3:]


@pytest.fixture(scope="module")
def docs(spark):
    texts = some_texts(120)
    rows = [(7 * i, text, None if i % 5 == 0 else f"s{i % 3}", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("ngram", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_ngram_join_equals_all_pairs(docs, ngram, percent):
    sets = {}
    for row in docs.collect():
        words = words_of((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + ngram]) for i in range(max(1, len(words) - ngram + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs, ngram, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_a_cell_of_near_copies_is_tied_as_a_whole():
    draw = np.random.default_rng(3)
    hashes = lambda count: draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2)
    common, sets, count = hashes(600), [], 96
    for _ in range(count):
        own = common.copy()
        own[draw.permutation(600)[:20]] = hashes(20)
        sets.append(np.unique(own))
    columns = {name: pa.array([0] * count) for name in ("block", "low", "high")}
    lists = {"grams": ngram_join._lists(sets), "parity": ngram_join._lists([ngram_join.parity(s) for s in sets])}
    links = ngram_join._compare(85)(pa.table({"id": pa.array(range(count)), **columns, **lists}), np.array([0]))
    assert links.num_rows == count - 1


def test_alike_sets_share_a_signature():
    draw = np.random.default_rng(5)
    for size in [*range(1, 60), 300, 2000]:
        for percent in (60, 80, 85):
            one = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            gone = draw.integers(0, size * (100 - percent) // 100 + 1)
            fresh = draw.integers(0, 1 << 63, ngram_join.most_apart(size, percent) // 2, dtype=np.uint64)
            other = np.unique(np.r_[draw.permutation(one)[gone:], fresh])
            if 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other)):
                assert len(np.intersect1d(ngram_join.signatures(one, percent), ngram_join.signatures(other, percent)))


def test_passages_equal_a_scan_in_order(docs):
    seen, want = set(), {}
    for row in docs.orderBy("doc_id").collect():
        words = words_of(row.text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[row.doc_id] = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    got = {r.doc_id: r.kept for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got == want


def test_pieces_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = docs.sparkSession.createDataFrame([(1, "É don't<|endoftext|> 日本 12ab　ΑΣ ß", None, 1)], SCHEMA)
    packed = packing.pack(packing.token_pieces(docs.where("doc_id > 7").unionByName(odd), path)).toPandas()
    texts = {r.doc_id: r.text for r in docs.where("doc_id > 7").unionByName(odd).collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, rows in packed.sort_values("start").groupby("doc_id"):
        want = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == want
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 2048


def test_least_slack_finds_the_closest_sum():
    assert packing.least_slack({5: 2, 7: 1}, 12) in ({5: 1, 7: 1},)
    assert packing.least_slack({9: 1}, 8) == {}


def test_mix_meets_targets_and_repeats(docs):
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    first = mixing.mix_sources(sized).toPandas()
    for _, rows in first.groupby("source", dropna=False):
        assert abs((rows.copies * rows["size"]).sum() - rows.target.iloc[0]) <= rows["size"].max()
    again = mixing.mix_sources(sized.repartition(5)).toPandas()
    assert dict(zip(first.doc_id, first.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert mixing.share_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 165) == {"a": 20, "b": 145}


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shuffle_into_shards(docs.select("doc_id"), 7).toPandas()
    counts = rows.groupby("shard").size()
    assert sorted(rows.doc_id) == sorted(r.doc_id for r in docs.collect()) and counts.max() - counts.min() <= 1
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_embeddings_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((20, 16))
    vectors = np.repeat(centres, 6, axis=0) + 0.12 * draw.standard_normal((120, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 16), (202, [None] * 16), (203, vectors[0].tolist())]
    got = {r.vec_id: r.n_links for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    every = np.vstack([vectors, vectors[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i] for i in [*range(120), 203]] == want.tolist() and got[200] == got[201] == got[202] == 0


def test_repeated_lines_go_once(spark):
    lines = [f"line {i} of a shared passage" for i in range(40)]
    texts = ["\n".join(lines), "a\nb", None, "\n".join(["own start", *lines, "own end"])]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].text for i in range(3)] == texts[:3]
    assert "own start" in rows[3].text and "own end" in rows[3].text and len(rows[3].text) < len(texts[3]) / 2


def test_every_repeated_run_of_lines_goes(spark):
    # Made-up lines: runs of two to five are copied between texts, some with blank lines; two different texts share an id.
    draw = random.Random(8)
    runs = [[f"run {i} line {j}" if j % 3 else f"run {i} line {j}\n" for j in range(draw.randint(2, 5))] for i in range(12)]
    texts = []
    for i in range(60):
        parts = [draw.choice(runs) if draw.random() < 0.5 else [f"own {i} {j}", "a common line"][: draw.randint(1, 2)] for j in range(6)]
        texts.append("\n".join(line for part in parts for line in part))
    seen, want = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        solid = [i for i, line in enumerate(lines) if line]
        for i, j in zip(solid, solid[1:], strict=False):
            if tuple(lines[i : j + 1]) in seen:
                gone.update(range(i, j + 1))
            seen.add(tuple(lines[i : j + 1]))
        want.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(want))
    for row in rows:
        ends = [0, *(r.first + r.lines for r in row.removed)]
        assert all(r.lines >= 2 and r.first >= end for r, end in zip(row.removed, ends, strict=False))
    shared = [(1, "a\nb\nc"), (2, "a\nb\nx"), (2, "own\ntext\nhere")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(shared, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == ["a\nb\nc", "own\ntext\nhere", "x"]


def test_fingerprints_follow_edits(spark):
    draw = random.Random(2)
    make = lambda: " ".join(draw.choice(["the", "of", "in"]) + " " + "".join(draw.choices("bcdfgklm", k=5)) for _ in range(90))
    texts = [make() for _ in range(6)] + [None, ""]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(
        "*", fingerprints.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near")).collect()}
    for i in range(1, 6):
        cut = len(texts[i]) // 3
        assert rows[i].edited == texts[i][: len(texts[i]) - cut] + texts[i - 1][:cut] and rows[i].near > 0.3
    assert rows[6].signatures == rows[7].signatures


def test_alike_fingerprints_equal_all_pairs(spark):
    # Made-up texts: copies with a few words changed, exact copies, texts without function words, and odd rows.
    draw = random.Random(9)
    texts: list[str | None] = []
    for i in range(40):
        anchors = ["the", "of", "in"] if i % 4 else ["xyz"]
        words = [draw.choice(anchors) if j % 3 == 0 else "".join(draw.choices("bcdfgklm", k=3)) for j in range(draw.randint(1, 150))]
        for _ in range(draw.randint(1, 8)):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = draw.choice(["new", "the"])
    texts += [None, "", " ?! ", "one", "one", "two words", texts[0]]
    draw.shuffle(texts)
    rows = [(3 * i + 2, text, "x") for i, text in enumerate(texts)]
    prints = spark.createDataFrame(rows, "doc_id long, text string, component_id string").withColumn("signatures", fingerprints.spot_signatures(F.col("text")))
    for percent in (80, 50):
        got = fingerprints.group_alike(prints, percent).orderBy("doc_id").collect()
        root = {r.doc_id: r.doc_id for r in got}
        for i, one in enumerate(got):
            for other in got[:i]:
                a, b = set(one.signatures), set(other.signatures)
                if re.search(r"\w", one.text or "") and 100 * len(a & b) >= percent * len(a | b):
                    old, new = sorted((root[one.doc_id], root[other.doc_id]), reverse=True)
                    root = {k: new if v == old else v for k, v in root.items()}
        assert {r.doc_id: r.component_id for r in got} == root and len(set(root.values())) < 0.7 * len(texts)
    odd = prints.where("text = 'one'").withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.component_id for r in fingerprints.group_alike(odd).collect()] == [None, None]
    assert fingerprints.group_alike(prints.limit(0)).count() == 0


def test_classifiers_tell_held_out_texts(spark):
    draw = random.Random(4)
    plain = ["".join(draw.choices("aeilnorst", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(plain, k=60) + (["vile", "scum"] if i % 2 else [])) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400)) and 0 <= scores[400] <= 1
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "## ")).otherwise(F.col("text")))
    scores = {r.doc_id: r.quality for r in quality.score_quality(marked, labels).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400)) and 0 <= scores[400] <= 1


def test_rare_toxic_words_and_pairs_count(spark):
    """Made-up texts: each toxic one holds a word seen in few others, or common words in an order of its own."""
    draw = random.Random(6)
    plain = ["".join(draw.choices("aeilnorst", k=5)) for _ in range(200)]
    text = lambda *more: " ".join([*draw.choices(plain, k=30), *more])
    toxic = [text(f"vile{i % 12}") for i in range(84)] + [text("red", "blue", "end") for _ in range(60)]
    rows = [(t, 1) for t in toxic] + [(text("blue", "red", "end"), 0) for _ in range(1200)]
    new = [text(f"vile{i}") for i in range(12)] + [text("red", "blue", "end") for _ in range(12)] + [text("blue", "red", "end") for _ in range(24)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([t for t, _ in rows] + new)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, label int")
    scores = {r.doc_id - len(rows): r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum(scores[i] > 0.5 for i in range(12)) >= 11 and all(scores[i] > 0.5 for i in range(12, 24))
    assert sum(scores[i] > 0.5 for i in range(24, 48)) <= 1


def test_toxicity_does_not_depend_on_how_rows_are_spread(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    first, again = (
        {r.doc_id: r.toxicity for r in toxicity.score_toxicity(rows, labels).collect()} for rows in (docs.coalesce(1), docs.repartition(13))
    )
    assert first == pytest.approx(again, abs=1e-9)


def test_contexts_are_counted_once_over_all_texts(spark):
    # Made-up texts: "hub" follows 900 different words, each pair in three texts; "rare" follows one word.
    texts = [f"w{i} hub" for i in range(900)] * 3 + ["one rare", "one rare", "rare", None, ""]
    known = np.sort(next(read_words(pa.array(["hub rare"]))).hashes)
    hub = int(np.searchsorted(known, next(read_words(pa.array(["hub"]))).hashes[0]))
    counts = toxicity.count_contexts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), known)
    assert counts[hub] == pytest.approx(900, rel=0.25) and counts[1 - hub] == pytest.approx(1, abs=0.1)
    assert counts[2] == pytest.approx(901, rel=0.25) and counts[3] == pytest.approx(903, rel=0.25)


ODD_SCHEMA = "doc_id long, text string, source string, lang string, size long, word long, term long, shard string, key string, begin int"
ODD_ROWS = [
    (None, "no id here", "a", None, 1, 1, 1, "x", "k", 0),
    (1, None, None, None, None, None, None, None, None, None),
    (2, "", "a", "en", 1, 1, 1, "x", "k", 0),
    (3, "same line\nsame line\n" * 30, "a", "en", 1, 1, 1, "x", "k", 0),
    (3, "same line\nsame line\n" * 30, "a", "en", 1, 1, 1, "x", "k", 0),
    (4, "the word of the day " * 3000, None, "en", 1, 1, 1, "x", "k", 0),
]


def _operators():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = lambda docs: docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).where("label is not null")
    return {
        "similar documents": ngram_join.join_similar,
        "mix": lambda docs: mixing.mix_sources(docs.withColumn("size", mixing.word_count())),
        "toxicity": lambda docs: toxicity.score_toxicity(docs, labels(docs)),
        "quality": lambda docs: quality.score_quality(docs, labels(docs)),
        "shards": lambda docs: sharding.shuffle_into_shards(docs, 5),
        "passages": substring_dedup.drop_repeated_passages,
        "packing": lambda docs: packing.pack(packing.token_pieces(docs, path)),
        "fingerprints": fingerprints.compare_with_edits,
        "lines": line_dedup.drop_repeated_lines,
    }


@pytest.mark.parametrize("name", ["similar documents", "mix", "toxicity", "quality", "shards", "passages", "packing", "fingerprints", "lines"])
def test_odd_and_empty_tables(spark, name):
    """Made-up rows: missing ids and texts, a repeated row, a long text, and columns whose names operators use themselves."""
    operator = _operators()[name]
    odd = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    ids = {r.doc_id for r in operator(odd).select("doc_id").collect()}
    assert {1, 2, 3, 4} <= ids
    assert operator(odd.limit(0)).count() == 0


def test_odd_and_empty_embeddings(spark):
    rows = [(None, [1.0, 0.0], "a"), (1, None, "a"), (2, [], "b"), (3, [1.0, 0.0], None), (3, [1.0, 0.0], None), (4, [float("nan"), 1.0], "c")]
    odd = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")
    assert {1, 2, 3, 4} <= {r.vec_id for r in embedding_dedup.link_embeddings(odd).collect()}
    assert embedding_dedup.link_embeddings(odd.limit(0)).count() == 0


def test_components_of_more_than_a_million_links(spark):
    links = spark.range(1_200_000).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + 1).alias("b"))
    found = connected_components(links)
    assert found.count() == 2_400_000
    assert found.where("component != node - node % 2").count() == 0
