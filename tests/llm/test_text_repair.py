"""Spelling groups, conversation repair and page text; all rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from qamatch.llm import conversation_repair as repair
from qamatch.llm import html_text, spelling
from qamatch.llm.words import read_words


def near(one: str, other: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    short, long = sorted((one, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_groups_equal_brute_force(spark):
    draw = random.Random(1)
    words: Counter = Counter()
    for _ in range(25):
        word = "".join(draw.choices("aabcé𝒳", k=draw.randint(2, 8)))
        words[word] += draw.choice([1, 3, 40, 400])
        for _ in range(6):
            i = draw.randrange(len(word))
            words[word[:i] + draw.choice(["", "a", "b", word[i] * 2]) + word[i + 1 :]] += draw.choice([1, 2, 4])
    words.update({"xyzab": 2, "xyzac": 30, "xyzacc": 400, "a" * 3000: 50})
    words["a" * 3001] += 2
    rows = [(word,) for word, n in words.items() for _ in range(n)] + [(None,), ("",)]
    held = {word: n for word, n in words.items() if len(word) >= 3 and n >= 2}
    forms, expected = {}, set()
    for word, n in held.items():
        around = [other for other in held if near(word, other)]
        best = min(around, key=lambda other: (-held[other], other), default=None)
        forms[word] = (best if best and held[best] >= 10 * n else None, len(around))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        expected.add((word, form, root, held[word], n_near, held.get(form)))
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string"), min_letters=3)
    assert {tuple(row) for row in found.collect()} == expected
    assert any(root != form for _, form, root, *_ in expected if form)
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).isEmpty()


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and smallest audit, by trying every edit of every turn."""
    best = {"": (0, "")}
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def offer(found: dict, state: str, way: tuple[int, str]) -> None:
        found[state] = min(found.get(state, way), way)

    def insert(found: dict) -> dict:
        for _ in range(2):
            for state, (cost, audit) in list(found.items()):
                for role in set(follow[state]) & set("ua"):
                    offer(found, role, (cost + 3, audit + "I"))
        return found

    for role, fault in turns:
        after: dict = {}
        for state, (cost, audit) in insert(best).items():
            offer(after, state, (cost + 4, audit + "D"))
            if fault not in ("blank", "duplicate"):
                left = cost + 3 * (fault == "truncated")
                for new in follow[state]:
                    if new == role[:1]:
                        offer(after, new, (left, audit + "K"))
                    if new != "s":
                        offer(after, new, (left + 3, audit + "R"))
        best = after
    return min(way for state, way in insert(best).items() if state in ("", "a"))


def test_repair_equals_search_over_all_edits(spark):
    draw = random.Random(7)
    texts = ["Fine.", "cut", "", " \t", "Other one!", "Yes? ", None]
    rows = [
        (conv, None if draw.random() < 0.1 else turn, draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts) if draw.random() < 0.4 else f"Text {turn}.", "x")
        for conv in range(150) for turn in range(draw.choice([1, 2, 3, 6, 30]))
    ]
    conversations, repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    found = {row.conv_id: row for row in conversations.collect()}
    after: dict[int, list] = {conv: [] for conv in found}
    for row in repaired.orderBy("conv_id", "place").collect():
        after[row.conv_id].append((row.role, row.text))
    assert len(found) == 150
    for conv, row in found.items():
        turns = sorted(((turn, role or " ", " " if text is None else text) for c, turn, role, text, _ in rows if c == conv), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        seen, faults = set(), []
        for _, role, text in turns:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append((role, fault))
        assert (row.cost, row.audit) == cheapest(faults)
        assert [row.blank, row.duplicate, row.truncated] == [sum(fault == kind for _, fault in faults) for kind in ("blank", "duplicate", "truncated")]
        roles = "".join(role[0] for role, _ in after[conv])
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
        kept = [text for (_, _, text), edit in zip(turns, row.audit.replace("I", ""), strict=True) if edit != "D"]
        assert [text for _, text in after[conv] if text] == kept


def test_rules_change_no_result():
    rounds = [{(0, 1): 9, (2, 3): 10}, {(9, 2): 11, (10, 10): 12}]
    known = repair.matrices(rounds)
    plain = repair.matrices([])
    for shape in map("".join, itertools.product("suaoUx", repeat=4)):
        assert repair.solve(shape, rounds, known) == repair.solve(shape, [], plain)


PARAGRAPH = "<p>A made-up sentence, with commas, that goes on for a while, as articles do.</p>"
LINE = "A made-up sentence, with commas, that goes on for a while, as articles do."


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("<nav><a href=/>Home</a></nav><ul><li><a>one</a><li><a>two</a></ul>", ""),
    ("just &amp; text\n\n here", "just & text here"),
    (f"<body class='has-sidebar'><div class=menu>{PARAGRAPH}</div><article><h1>Title</h1>{PARAGRAPH}<p>Short<br>end<footer>f</footer></article>", f"Title\n{LINE}\nShort end"),
    (f"<div id=comments>{PARAGRAPH * 9}</div><div>{PARAGRAPH}<script>x='</div><p>'</script><p>B &lt;i&gt;</div><div class='ad'>Buy</div>", f"{LINE}\nB <i>"),
    (f"<div class=page-header><main>{PARAGRAPH}<form>Name<input></form>loose</main></div>", f"{LINE}\nloose"),
    (f"<article>{PARAGRAPH}<!-- no <p>text</p> --><a href='>'>link</a> tail", f"{LINE}\nlink tail"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_extreme_pages_take_no_longer_than_their_length():
    for part in ("<", "<a ", "<!--", "<div>", "</p>", "&", "<b><p>", "<a href='", "<ul><li>"):
        html_text.main_text(part * 50_000 + "end")


def test_pages_keep_rows_and_columns(spark):
    rows = [(1, None, "old", 5), (1, f"<p>{'é' * 200_000}", None, 6), (2, "<p>x", "", 7), (2, "<p>x", "", 7)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars long")
    found = html_text.extract_text(pages)
    assert sorted((row.page_id, len(row.text), row.n_chars) for row in found.collect()) == [(1, 0, 5), (1, 200_000, 6), (2, 1, 7), (2, 1, 7)]
    assert html_text.extract_text(pages.limit(0)).isEmpty()


def test_regular_long_words_have_hashes_of_their_own():
    """Thue-Morse words, which meet under any polynomial hash modulo a power of two."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    words = next(read_words(pa.array([f"{one} {one.translate(str.maketrans('ab', 'ba'))} {one}"])))
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
