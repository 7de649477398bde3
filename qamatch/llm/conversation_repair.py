"""Repair the turn structure of conversations at the least cost.

A sound conversation is ``(system? (user assistant)+)?``.  Each turn becomes one
symbol for its role and fault.  How a symbol moves a conversation through that
pattern is a small min-plus matrix: for every two states the least cost, with the
edits that reach it.  Re-Pair finds symbol pairs that recur in all conversations and
makes each one a rule with a matrix of its own, so what recurs is solved once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch.llm.scratch import store

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3
"""Cost of leaving a truncated turn in."""
ROUNDS, PAIRS = 8, 256
"""Rounds of pair replacement, and new rules per round; symbols outside all rules are evaluated one by one."""

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
"""What the repaired conversation ends with so far."""
MOVES = {"s": [(NOTHING, SYSTEM)], "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
GONE = "x"
"""Letter of a turn that must go.  Others are the role's initial (``o``: another one), in capitals if truncated."""
LETTERS = "suaoSUAO" + GONE

Rules = dict[tuple[int, int], int]
"""New symbol of each replaced pair.  Symbols are numbers: first the letters, then the rules in the order found."""
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits of every conversation and apply them.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out, a null
    role or text is one space.  Turns are read by ``turn`` (null first), then role
    and text.  The first table has a row per conversation: ``gaps`` (missing turn
    numbers), how many turns are ``blank``, ``duplicate`` or ``truncated`` (the first
    that holds), ``illegal`` neighbours, the ``cost`` and the ``audit``: a letter per
    edit (K keep, R other role, D delete, I insert), the smallest among equally cheap
    ones.  The second has the repaired turns: ``conv_id, place, role, text``.
    An empty table gives two empty ones.
    """
    described = store(_describe(turns), "turns")
    conversations = store(_summarise(described), "conversations")
    rules = learn_rules(conversations.select("shape").distinct())
    best = store(conversations.mapInArrow(_edit(rules), f"{_columns(conversations)}, cost long, audit string, turns array<struct<position:int,role:string>>"), "edits")
    placed = best.select("conv_id", F.posexplode("turns").alias("place", "new")).select(
        F.col("conv_id").alias("_conv"), "place", F.col("new.position").alias("_position"), F.col("new.role").alias("_role")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position"))
    repaired = placed.join(described.select("conv_id", "position", "role", "text"), same, "left").select(
        F.col("_conv").alias("conv_id"), "place", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return best.drop("shape", "turns"), repaired


def _columns(table: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)


def _describe(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("position", F.row_number().over(order))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("_repeat"), "duplicate").when(~last.isin(*".!?"), "truncated")
    return rows.withColumn("_repeat", repeat).withColumn("fault", fault).drop("_repeat")


def _summarise(described: DataFrame) -> DataFrame:
    order = Window.partitionBy("conv_id").orderBy("position")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*MOVES), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = described.select(
        "conv_id", "turn", "position", "fault", symbol.alias("symbol"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("fresh"),
    )
    count: Callable[[Column], Column] = lambda holds: F.coalesce(F.sum(holds.cast("long")), F.lit(0).cast("long"))
    shape = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "symbol"))), lambda row: row["symbol"]), "")
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("fresh")), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        shape.alias("shape"),
    )


def learn_rules(shapes: DataFrame) -> list[Rules]:
    """Re-Pair over all distinct shapes: each round turns the most frequent pairs of neighbours into new symbols.

    No two pairs of a round can overlap in a text, so their order makes no
    difference.  The driver gets at most ``PAIRS`` new rules per round.
    """
    shapes, rounds, symbols = store(shapes, "shapes"), [], len(LETTERS)
    for _ in range(ROUNDS):
        counts = shapes.mapInArrow(_count_pairs(rounds), "one int, other int, n long").groupBy("one", "other").agg(F.sum("n").alias("n"))
        firsts, seconds, rules = set(), set(), {}
        for row in counts.where("n > 1").orderBy(F.desc("n"), "one", "other").limit(PAIRS).collect():
            if row.one not in seconds and row.other not in firsts:
                firsts.add(row.one)
                seconds.add(row.other)
                rules[row.one, row.other] = symbols + len(rules)
        if not rules:
            break
        rounds.append(rules)
        symbols += len(rules)
    return rounds


def compress(shape: str, rounds: list[Rules]) -> list[int]:
    """Replace pairs by their rules, round by round."""
    symbols = [LETTERS.index(letter) for letter in shape]
    for rules in rounds:
        after, i = [], 0
        while i < len(symbols):
            rule = rules.get((symbols[i], symbols[i + 1])) if i + 1 < len(symbols) else None
            after.append(symbols[i] if rule is None else rule)
            i += 1 if rule is None else 2
        symbols = after
    return symbols


def _count_pairs(rounds: list[Rules]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for shape in batch.column(0).to_pylist():
                symbols = compress(shape, rounds)
                found.update(zip(symbols, symbols[1:], strict=False))
            ones, others = ([pair[side] for pair in found] for side in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(ones, pa.int32()), pa.array(others, pa.int32()), pa.array(found.values(), pa.int64())], names=["one", "other", "n"])

    return count


def text_of(rope: Rope) -> str:
    """Letters of an audit that is kept as nested parts."""
    letters, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            rest += reversed(part)
    return "".join(letters)


def combine(one: Matrix, other: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through both, the smaller audit on ties."""
    best: Matrix = {}
    for (start, middle), (cost, rope) in one.items():
        for (begin, end), (more, rest) in other.items():
            if begin == middle:
                total, audit = cost + more, (rope, rest)
                held = best.get((start, end))
                if held is None or total < held[0] or (total == held[0] and text_of(audit) < text_of(held[1])):
                    best[start, end] = total, audit
    return best


def _insertions() -> Matrix:
    """Turns inserted in one place; a third one would only lead back."""
    ways: Matrix = {(state, state): (0, "") for state in range(4)}
    once = {move: (INSERT, "I") for role in "ua" for move in MOVES[role]}
    twice = {(start, end): (2 * INSERT, "II") for start, middle in once for begin, end in once if middle == begin and start != end}
    return {**twice, **once, **ways}


INSERTIONS = _insertions()


def _single(letter: str) -> Matrix:
    """Matrix of one turn, with the turns inserted before it."""
    ways: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    if letter != GONE:
        left = TRUNCATED if letter.isupper() else 0
        ways |= {move: (REROLE + left, "R") for role in "ua" for move in MOVES[role]}
        ways |= {move: (KEEP + left, "K") for move in MOVES.get(letter.lower(), [])}
    return combine(INSERTIONS, ways)


def matrices(rounds: list[Rules]) -> list[Matrix]:
    """One matrix per symbol, those of rules from those of their two parts."""
    known = [_single(letter) for letter in LETTERS]
    for rules in rounds:
        known += [combine(known[one], known[other]) for one, other in rules]
    return known


def solve(shape: str, rounds: list[Rules], known: list[Matrix]) -> tuple[int, str]:
    """Least cost of a conversation and the smallest audit that has it."""
    start: Matrix = {(NOTHING, NOTHING): (0, "")}
    ends = combine(reduce(combine, (known[symbol] for symbol in compress(shape, rounds)), start), INSERTIONS)
    return min((cost, text_of(rope)) for (_, end), (cost, rope) in ends.items() if end in (NOTHING, ASSISTANT))


def replay(audit: str) -> list[tuple[int | None, str | None]]:
    """Each repaired turn's position among the old ones (null if new) and its role (null if kept)."""
    # Only a system turn in front makes the number of turns odd.
    system = (len(audit) - audit.count("D")) % 2
    position, turns = 0, []
    for letter in audit:
        position += letter != "I"
        if letter != "D":
            role = None if letter == "K" else ("user", "assistant")[(len(turns) - system) % 2]
            turns.append((None if letter == "I" else position, role))
    return turns


def _edit(rounds: list[Rules]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known = matrices(rounds)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = lru_cache(1 << 12)(lambda shape: solve(shape, rounds, known))
        turn = pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())]))
        for batch in batches:
            found = [best(shape) for shape in batch.column("shape").to_pylist()]
            turns = [[{"position": position, "role": role} for position, role in replay(audit)] for _, audit in found]
            columns = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string()), pa.array(turns, turn)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "cost", "audit", "turns"])

    return edit
