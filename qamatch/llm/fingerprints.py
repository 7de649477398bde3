"""Document fingerprints from spot signatures.

A spot signature is a chain of content words that follows a common word.  The
set of a text's signatures survives edits elsewhere in the text, and two texts
are as alike as their sets (Jaccard).  Alike sets have similar lengths and share
one of their rarest signatures, which is how the corpus is searched for them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch.llm.components import connected_components
from qamatch.llm.expressions import let
from qamatch.llm.scratch import discard, store

ANCHORS = (
    "a an and are as at by for from he in is it of on or she that the this to was with "
    "au aux ce de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "auch auf das dem den der die ein eine ist mit nicht sich sie und von zu "
    "con como del el las lo los no para por se su y"
)
"""Function words of English, French, German and Spanish."""
CHAIN_WORDS = 2
LEAST_PERCENT = 80
_RANGES = 32
_HALF = 2**31
"""Moves 32-bit checksums into the range of signed integers."""


def spot_signatures(text: Column) -> Column:
    """Sorted distinct signatures of a text, as an array of 32-bit numbers.

    A signature hashes the ``CHAIN_WORDS`` content words after a run of anchors,
    reading letters and digits in lower case only.  In a text without any, every
    word counts as an anchor.  A text too short for that has the hash of its
    words as its only signature; a null text counts as empty.
    """
    words = F.concat(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchors = "|".join(ANCHORS.split())
    marked = F.regexp_replace(words, rf"(?<![^ ])(?:{anchors}) ", "\x01")
    chain = "[^ \x01]+ \x01*" * CHAIN_WORDS
    chains = F.regexp_extract_all(marked, F.lit(f"\x01(?=({chain}))"), F.lit(1))
    number = lambda word: (F.crc32(F.translate(word, "\x01", "").cast("binary")) - _HALF).cast("int")
    numbers = lambda found: F.array_sort(F.array_distinct(F.transform(found, number)))
    every = F.regexp_extract_all(words, F.lit("(?<![^ ])[^ ]+ (?=(" + "[^ ]+ " * CHAIN_WORDS + "))"), F.lit(1))
    found = let(numbers(chains), lambda found: F.when(F.size(found) > 0, found).otherwise(numbers(every)))
    return let(found, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(number(words))))


def as_text(signatures: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s + F.lit(_HALF))), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1."""
    return let(F.size(F.array_intersect(one, other)), lambda shared: shared / (F.size(one) + F.size(other) - shared))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``.

    The smallest id is followed by the largest, and a lone document by itself.
    Ids are cut at quantiles into ranges that are sorted separately; the last
    document of each range also goes to the range that needs it.  Null ids count
    as the smallest, and rows that share an id follow each other in any order.
    """
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    steps = [i / _RANGES**2 for i in range(1, _RANGES**2)]
    cuts = sorted(set(docs.agg(F.percentile_approx(order, steps, 10 * _RANGES**2)).first()[0] or []))
    groups = [cuts[i : i + _RANGES] for i in range(0, len(cuts), _RANGES)]
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value)), kind)
    below = lambda values: F.size(F.filter(values, lambda cut: cut < order))
    group = F.greatest(below(constant([g[0] for g in groups], "array<bigint>")) - 1, F.lit(0))
    ranges = group * _RANGES + F.greatest(below(F.get(constant(groups, "array<array<bigint>>"), group)), F.lit(0))
    tops = docs.groupBy(ranges.alias("range")).agg(F.max(order).alias("top")).orderBy("range").collect()
    follows = {tops[i - 1].top: r.range for i, r in enumerate(tops)}
    target = F.get(constant([list(follows.values())], "array<array<int>>"), 0)
    place = F.array_position(constant(list(follows), "array<bigint>"), order)
    copies = F.when(place > 0, F.array(F.struct(ranges.alias("range"), F.lit(True).alias("own")), F.struct(
        F.get(target, (place - 1).cast("int")).alias("range"), F.lit(False).alias("own")
    ))).otherwise(F.array(F.struct(ranges.alias("range"), F.lit(True).alias("own"))))
    dealt = docs.withColumn("_order", order).select("*", F.inline(copies).alias("_range", "_own"))
    by_id = Window.partitionBy("_range").orderBy("_own", "_order")
    followed = dealt.withColumns({f"next_{column}": F.lag(column).over(by_id) for column in columns})
    return followed.where("_own").drop("_range", "_own", "_order")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and again after its last third gave way to the next document's start.

    Returns ``doc_id, text, edited, signatures, edited_signatures,
    next_signatures``.  Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_document(docs.withColumn("signatures", spot_signatures(F.col("text"))), ["text", "signatures"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumn("edited", edited).drop("next_text")
    return docs.withColumn("edited_signatures", spot_signatures(F.col("edited")))


def group_alike(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Add ``component_id``, which is equal for rows tied by links of at least ``percent`` % likeness.

    ``docs`` needs ``doc_id`` and ``signatures`` (:func:`spot_signatures`).
    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Texts without words are linked with nothing; a row without an id
    takes that of its group, if there is one.  A column ``component_id`` of
    ``docs`` is replaced.
    """
    sets = docs.where(F.col("signatures") != spot_signatures(F.lit(""))).groupBy("signatures").agg(F.min("doc_id").alias("id"))
    sets = sets.withColumns({"node": F.monotonically_increasing_id(), "bits": _parities(F.col("signatures"))})
    sets = store(sets, "signature-sets")
    ties = _tie(_candidates(sets, percent), sets, percent)
    groups = sets.select("id", "node", *_digest("signatures")).join(ties, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = groups.groupBy("component").agg(F.min("id").alias("_first"))
    groups = groups.join(firsts, "component").select("_digest", "_digest2", "_first")
    found = docs.select("*", *_digest("signatures")).join(groups, ["_digest", "_digest2"], "left")
    return found.withColumn("component_id", F.coalesce("_first", "doc_id")).drop("_digest", "_digest2", "_first")


def _digest(signatures: str) -> list[Column]:
    """128 bits that stand for a set in joins."""
    return [F.xxhash64(signatures).alias("_digest"), F.xxhash64(F.lit(2), signatures).alias("_digest2")]


def _parities(signatures: Column) -> Column:
    """256 bits, as four numbers: whether a set has an odd count of signatures in each of 256 slots.

    Two sets differ in at least as many signatures as these bits differ.
    """
    bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63).cast("int"))
    mine = lambda k: F.filter(signatures, lambda s: F.shiftright(s, 6).bitwiseAND(3) == k)
    return F.array(*(F.aggregate(mine(k), F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(bit(s))) for k in range(4)))


def _may_be_alike(n: Column, bits: Column, other_n: Column, other_bits: Column, percent: int) -> Column:
    """False only for two sets that are surely less than ``percent`` % alike, judged by sizes and parities."""
    apart = sum((F.bit_count(F.get(bits, k).bitwiseXOR(F.get(other_bits, k))) for k in range(4)), F.lit(0))
    near = F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent
    return near & (apart * (100 + percent) <= (n + other_n) * (100 - percent))


def _band(n: Column, percent: int) -> Column:
    """Number of the length band of sets of ``n`` signatures; alike sets are at most one band apart."""
    return F.floor(F.log(n) / F.log(F.lit(100.001 / percent))).cast("int")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Sets by length band and rare signature: ``band, signature, node, n, bits``; alike sets meet in at least one group.

    Alike sets of at most ``n`` signatures differ in fewer than ``n * (100 - percent) / 100 + 1``
    of each other's, so they share one among that many of their rarest.  Signatures that no
    other set has come first and need no group, which settles most sets without a neighbour.
    The lengths of alike sets lie in the same band or in neighbouring ones.
    """
    places = sets.select("node", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    usage = places.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = places.join(usage, "signature").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("shared"))
    rarest = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("shared"))
    shared = shared.withColumn("rarest", rarest.cast("int")).where("rarest > 0")
    band = _band(F.col("n"), percent)
    shared = shared.select("node", "n", F.explode(F.array(band, band + 1)).alias("band"), F.slice("shared", 1, F.col("rarest")).alias("shared"))
    shared = shared.join(sets.select("node", "bits"), "node")
    return store(shared.select("band", F.explode("shared.signature").alias("signature"), "node", "n", "bits"), "candidates")


def _tie(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of all sets with links between members of one group.

    Each group's first set is compared with all others, and then leaves the
    group.  Copies of one text are mostly tied by that, so few pairs are left
    whose sets are not tied yet; only those are listed, each in one length band,
    and only those whose sizes and parities leave room for a link are compared.
    ``members`` must be a stored table; it is removed.
    """
    group, links, ties, held = ["band", "signature"], None, None, members
    for last in (False, True):
        if ties is not None:
            members = members.drop("component").join(ties, "node", "left")
        else:
            members = members.withColumn("component", F.lit(None).cast("long"))
        members = members.withColumn("component", F.coalesce("component", "node"))
        pivots = members.groupBy(group).agg(
            F.min(F.struct("node", "n", "bits", "component")).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        members = store(members.join(pivots.where("low < high").select(*group, "pivot"), group), "untied")
        discard(sets.sparkSession, held)
        held = members
        one = members.select(*group, F.struct("node", "n", "bits", "component").alias("pivot")) if last else None
        pairs = members.drop("pivot").join(one, group) if last else members
        pairs = pairs.where("pivot.node < node and pivot.component != component")
        if last:
            # Sets of one band also meet in the next one.
            pairs = pairs.where(F.col("band") == F.greatest(_band(F.col("n"), percent), _band(F.col("pivot.n"), percent)))
        near = _may_be_alike(*(F.col(c) for c in ("n", "bits", "pivot.n", "pivot.bits")), percent)
        pairs = pairs.where(near).select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct()
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("signatures").alias(f"of_{end}")), end)
        found = store(pairs.where(likeness(F.col("of_a"), F.col("of_b")) * 100 >= percent).select("a", "b"), "links")
        links = found if links is None else links.unionByName(found)
        ties = connected_components(links)
        members = members.where("node != pivot.node").drop("pivot")
    discard(sets.sparkSession, held)
    return ties
