"""A manifest that proves which rows a dataset holds: a Merkle tree of digests, read from the root down.

Every two neighbouring digests of a level become one: the SHA-256 of both, written one after the other as
hexadecimal text.  A last digest without a neighbour is hashed alone.  This goes on until one digest is left.

The tree is stored by content: a record leads from a digest to the digests below it, ``LEVELS`` levels deep.
A request for a leaf starts at the root, and the digits of the leaf's rank say which child to take at each
record.  The children passed over on the way are the leaf's proof.  Requests with the same leading digits go
down together, so no record is asked for once per leaf, and the root only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.storage import stored

# A record covers 2 ** LEVELS digests.
LEVELS = 10
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (columns ``tree``, ``digest`` and others) with ``rank`` from 0 within the tree, and its size ``n``.

    A tree may hold most of all rows: rows are sorted in ranges, and each range starts where the counts of
    the ranges before it end.
    """
    keys = ["tree", *order, "digest"]
    spread = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(spread.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the upper bits of such an id are the range's number
    ranges = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "tree", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n"),
    )
    found = placed.withColumn("part", part).join(ranges, ["tree", "part"])
    return found.withColumn("rank", F.col("start") + F.col("at") - F.col("first")).drop("part", "at", "first", "start")


def _levels_above(digests: Column, height: Column) -> Column:
    """``digests`` and the ``height`` levels over them, lowest first."""

    def add_level(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(1), F.size(below), F.lit(2))
        return F.concat(levels, F.array(F.transform(pairs, lambda i: F.sha2(F.array_join(F.slice(below, i, 2), ""), 256))))

    rounds = F.filter(F.sequence(F.lit(1), F.lit(LEVELS)), lambda k: k <= height)
    return F.aggregate(rounds, F.array(digests).cast("array<array<string>>"), add_level)


@dataclass(frozen=True)
class Forest:
    """One Merkle tree per value of ``tree``.

    ``records`` holds tables of stored records, those over the leaves first; ``roots`` has each tree's ``digest``.
    """

    records: list[DataFrame]
    roots: DataFrame


def build(leaves: DataFrame) -> Forest:
    """Trees over ``leaves``, which have ``tree`` (never null), ``rank``, ``n`` and ``digest``."""
    records = []
    nodes = leaves
    while True:
        blocks = nodes.groupBy("tree", "n", F.shiftright("rank", LEVELS).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("digests")
        )
        # As many levels as the tree still needs: the number of binary digits of its last rank.
        height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        levels = stored(blocks.select("tree", "n", "rank", _levels_above(F.col("digests"), height).alias("levels")))
        nodes = levels.select(
            "tree", "rank", F.ceil(F.col("n") / (1 << LEVELS)).alias("n"), F.element_at("levels", -1)[0].alias("digest")
        )
        # Equal parts of the data have equal digests, and one record serves them all.
        records.append(levels.select(F.element_at("levels", -1)[0].alias("digest"), "levels").dropDuplicates(["digest"]))
        if nodes.where("n > 1").isEmpty():
            return Forest(records, nodes.select("tree", "digest"))


def _way_down(levels: Column, digit: Column) -> Column:
    """From the top of a record to the leaf at ``digit``: what stands before and after the child taken, at each level."""

    def step(k: Column) -> Column:
        row, place = F.element_at(levels, k), F.call_function("shiftright", digit, k - 1)
        neighbour = F.coalesce(F.get(row, place.bitwiseXOR(F.lit(1))), F.lit(""))
        left = place % 2 == 0
        return F.struct(F.when(left, "").otherwise(neighbour).alias("before"), F.when(left, neighbour).otherwise("").alias("after"))

    return F.reverse(F.transform(F.slice(F.sequence(F.lit(1), F.size(levels)), 1, F.size(levels) - 1), step))


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow ``requests`` (``tree``, ``rank`` and any ``row``) from the roots down to their leaves.

    ``starts`` has each tree's root as ``digest`` and the ``way`` that led to it (an empty array, or the steps
    through a tree above).  Returns ``tree``, ``row``, the leaf's ``digest`` and its ``way``, root first.
    """
    at = starts.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "way")
    for depth in reversed(range(len(forest.records))):
        wanted = requests if depth == 0 else requests.select("tree", F.shiftright("rank", LEVELS * depth).alias("rank")).distinct()
        carried = F.col("row") if depth == 0 else F.lit(None)
        digit = F.col("rank").bitwiseAND((1 << LEVELS) - 1).cast("int")
        wanted = wanted.groupBy("tree", F.shiftright("rank", LEVELS).alias("rank")).agg(
            F.collect_list(F.struct(digit.alias("digit"), carried.alias("row"))).alias("wanted")
        )
        met = at.join(wanted, ["tree", "rank"]).join(forest.records[depth], "digest")
        taken = F.transform(
            "wanted",
            lambda w: F.struct(
                w["digit"].alias("digit"), w["row"].alias("row"), F.get(F.col("levels")[0], w["digit"]).alias("digest"),
                _way_down(F.col("levels"), w["digit"]).alias("steps"),
            ),
        )
        found = met.select("tree", F.col("rank").alias("block"), "way", F.inline(taken))
        at = found.select(
            "tree", (F.shiftleft("block", LEVELS) + F.col("digit")).alias("rank"), "row", "digest", F.concat("way", "steps").alias("way")
        )
    return at.select("tree", "row", "digest", "way")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and its ``proof`` (steps from the leaf up)."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """Every leaf with its ``subroot``, the ``root`` of the whole dataset, and its ``proof``.

    ``leaves`` has a ``digest`` per row.  The leaves of each ``group`` form a tree in the order given (nulls
    first, ties by digest), and the groups' roots form one in the order of their names as UTF-8 bytes, null
    first.  ``proof`` lists the steps from the leaf to the root: the neighbour's digest ``before`` or ``after``
    the own one, both empty where there was none.  Other columns stay, repeated rows stay repeated, and an
    empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    # A prefix tells a null group from an empty name and sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), *[F.col(c).alias(f"key{i}") for i, c in enumerate(order)], "digest", row.alias("row"))
    # Sorting in ranges reads its rows twice, so the digests are stored first.
    rows = stored(ranked(stored(rows), *[f"key{i}" for i in range(len(order))]))
    groups = build(rows)
    names = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    names = stored(ranked(names, "name"))
    whole = build(names)
    no_steps = F.array().cast(STEPS)
    top = descend(whole, whole.roots.withColumn("way", no_steps), names.select("tree", "rank", F.struct("name").alias("row")))
    top = top.join(whole.roots.select("tree", F.col("digest").alias("root")), "tree")
    top = stored(top.select(F.col("row")["name"].alias("tree"), "digest", "way", "root"))
    found = descend(groups, top, rows.select("tree", "rank", "row"))
    roots = top.select("tree", F.col("digest").alias("subroot"), "root")
    return found.join(roots, "tree").select("row.*", "subroot", "root", F.reverse("way").alias("proof"))
