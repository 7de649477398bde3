"""Remove runs of lines that stand in more than one place of a corpus.

A passage of two or more lines is found by its pairs of neighbouring lines: it
stands earlier only if all of them do.  No other lines play a part, so a copy is
found however short it is and whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamatch.llm.expressions import let
from qamatch.llm.scratch import store


def line_pairs(text: Column) -> Column:
    """Every two lines of a text with at most blank lines between them.

    Array of ``(first, lines, hash)``: the first line's number from 0, the number
    of lines with the blank ones, and a hash of them all.
    """

    def pair(lines: Column, solid: Column) -> Column:
        def until_next(first: Column, k: Column) -> Column:
            count = F.get(solid, k + 1) - first + 1
            return F.struct(first.alias("first"), count.alias("lines"), F.xxhash64(F.slice(lines, first + 1, count)).alias("hash"))

        return F.transform(F.slice(solid, F.lit(1), F.greatest(F.size(solid) - 1, F.lit(0))), until_next)

    def numbers(lines: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"[^ \t\r]"))

    return let(F.split(text, "\n"), lambda lines: let(numbers(lines), lambda solid: pair(lines, solid)))


def _join_runs(pairs: Column) -> Column:
    """Runs ``(first, lines)`` that sorted pairs form where they share a line."""
    end = lambda pair: pair["first"] + pair["lines"]
    starts = F.filter(pairs, lambda p, k: (k == 0) | (end(F.get(pairs, k - 1)) <= p["first"]))
    ends = F.filter(pairs, lambda p, k: (k == F.size(pairs) - 1) | (end(p) <= F.get(pairs, k + 1)["first"]))
    return F.zip_with(starts, ends, lambda s, e: F.struct(s["first"].alias("first"), (end(e) - s["first"]).alias("lines")))


def _without(text: Column, runs: Column) -> Column:
    """A text without the lines of sorted ``runs``."""

    def rest(lines: Column) -> Column:
        def before(k: Column) -> Column:
            last = F.get(runs, k - 1)
            begin = F.coalesce(last["first"] + last["lines"], F.lit(0))
            return F.slice(lines, begin + 1, F.coalesce(F.get(runs, k)["first"], F.size(lines)) - begin)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), before)), "\n")

    return let(F.split(text, "\n"), rest)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every run of two or more lines that also stands earlier in the corpus.

    Returns the rows of ``docs`` with a shortened ``text`` and a new column
    ``removed``: the array of ``(first, lines)`` taken out, by line numbers of the
    input.  Earlier means a smaller ``doc_id``, then line; a line stays where it
    first stands.  Runs that share a line are taken out as one.  Lines are
    matched by hash and removed only if their bytes equal those of the earliest
    copy.  Blank lines go only within a run.  Null texts and rows without an id are
    left alone; equal rows are treated as one document.  No row is dropped.  The
    texts are merge-joined at every size, so that no list of lines is ever broadcast.
    """
    keys = ["doc_id", "_version"]
    docs = docs.drop("removed").withColumn("_version", F.xxhash64("text"))
    pairs = store(docs.where("doc_id is not null").select(*keys, F.inline(line_pairs(F.col("text")))), "line-pairs")
    place = F.struct(*keys, "first")
    kept = pairs.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    wanted = store(
        pairs.join(kept.select("hash", "kept"), "hash").groupBy(*keys).agg(
            F.collect_set(F.struct("first", "lines", "hash", (place == F.col("kept")).alias("stays"))).alias("wanted")
        ),
        "repeated-pairs",
    )

    def texts(lines: Column) -> Column:
        text = lambda w: F.array_join(F.slice(lines, w["first"] + 1, w["lines"]), "\n")
        return F.transform("wanted", lambda w: F.struct(w.alias("pair"), text(w).alias("text")))

    found = docs.select(*keys, "text").hint("merge").join(wanted, keys).select(*keys, F.inline(let(F.split("text", "\n"), texts)))
    found = store(found.select(*keys, "pair.*", "text"), "pair-texts")
    originals = found.where("stays").select("hash", F.col("text").alias("original")).dropDuplicates(["hash"])
    removed = (
        found.where("not stays")
        .join(originals, "hash")
        .where("text = original")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set(F.struct("first", "lines"))).alias("removed"))
        .withColumn("removed", let(F.col("removed"), _join_runs))
    )
    none = F.array().cast("array<struct<first:int,lines:int>>")
    joined = docs.hint("merge").join(removed, keys, "left")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("removed"))).alias("text")
    return joined.select(
        *(text if c == "text" else F.col(c) for c in docs.columns if c != "_version"), F.coalesce("removed", none).alias("removed")
    )
