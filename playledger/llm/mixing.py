"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Each document is worth an expected number of copies:
the whole part is taken for certain, and the rest is its chance of one copy more.  Documents are
ranked by their random odds divided by their inclusion odds, and a source takes them in this order
until its target is reached, so its size is fixed although the chances differ.

The rank at which a source is full is found digit by digit from sums over cells of ranks.  No
source's documents are ever sorted or gathered, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.storage import stored
from playledger.llm.words import WORD

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Texts of fewer characters are expected in the mix half as often as others of their source.
SHORT_TEXT = 500
# Ranks are whole numbers of RANK_DIGITS digits in base 2**DIGIT_BITS.
DIGIT_BITS = 16
RANK_DIGITS = 3


def _shared_out(frame: DataFrame, total: Column, weight: Column, most: Column, within: Sequence[str] = ()) -> DataFrame:
    """Add ``amount``: ``total`` shared by ``weight``, where no row gets over ``most`` and others get its excess.

    Rows reach their limit in order of ``most / weight``; the first that does not fixes the
    share per weight for all that follow.
    """
    group = Window.partitionBy(*within)
    order = group.orderBy("full_at", *frame.columns)
    frame = frame.withColumns({"total": total, "weight_": weight, "most": most})
    frame = frame.withColumn("full_at", F.when(F.col("weight_") > 0, F.col("most") / F.col("weight_")).otherwise(0.0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("weight_").over(after)
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    frame = frame.withColumn("share", F.when(rest > 0, left / rest).otherwise(0.0))
    level = F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "share"))).over(group)["share"]
    amount = F.least("most", F.coalesce(level * F.col("weight_"), F.col("most")))
    return frame.withColumn("amount", amount).drop("total", "weight_", "most", "full_at", "share")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size`` (one row per source).

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``max_copies`` times its source's size.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("place", place % len(weights))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place").cast("int") + 1)
    total = F.sum("source_size").over(everything).cast("double")
    shared = _shared_out(ranked, total, weight, F.col("source_size") * float(max_copies))
    return shared.withColumnRenamed("amount", "target").drop("place")


def _rank(share: Column, doc_id: Column, text: Column) -> Column:
    """Random odds over the odds of ``share``, as a whole number that grows with them."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id, text), 12) + 0.5) / float(1 << 52)
    ratio = F.try_divide(uniform * (1 - share), (1 - uniform) * share)
    steps = 1 << DIGIT_BITS * RANK_DIGITS
    return F.least(F.floor(ratio / (1 + ratio) * float(steps)), F.lit(steps - 1))


def _places(frame: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``frame`` (``doc_id``, ``text``, ``source``, ``weight``) with their source's plan and their ``rank``."""
    plan = plan.withColumnsRenamed({"source": "plan_source", "weight": "plan_weight"})
    same = F.col("source").eqNullSafe(F.col("plan_source")) & F.col("weight").eqNullSafe(F.col("plan_weight"))
    return frame.join(plan, same, "left").drop("plan_source", "plan_weight")


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the rank (``cut``) below which documents add up closest to ``wanted`` words."""
    bounds = wanted.select(F.col("source").alias("of"), "wanted", F.lit(0).cast("long").alias("cell"), F.lit(0.0).alias("before"))
    for digit in reversed(range(RANK_DIGITS)):
        shift = DIGIT_BITS * digit
        same = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("rank", shift + DIGIT_BITS) == F.col("cell"))
        inside = ranked.join(bounds, same).withColumn("cell", F.shiftright("rank", shift))
        cells = inside.groupBy("of", "wanted", "before", "cell").agg(F.sum("size").alias("size"))
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("cell"))
        cells = cells.withColumn("upto", upto)
        full = F.min(F.when(F.col("upto") > F.col("wanted"), F.struct("cell", "upto", "size")))
        found = cells.groupBy("of", "wanted").agg(full.alias("full")).where("full IS NOT NULL")
        bounds = stored(found.select("of", "wanted", "full.cell", (F.col("full.upto") - F.col("full.size")).alias("before"), F.col("full.size").alias("last_size")))
    nearer = F.col("wanted") - F.col("before") >= F.col("last_size") / 2
    return bounds.select("of", (F.col("cell") + nearer.cast("long")).alias("cut"))


def _weight(weight: Column | None) -> Column:
    by_length = F.when(F.length("text") >= SHORT_TEXT, 1.0).otherwise(0.5)
    return (by_length if weight is None else weight).cast("double").alias("weight")


def _sized(documents: DataFrame, weight: Column | None) -> DataFrame:
    chosen = documents.select("doc_id", "text", "source", _weight(weight))
    return chosen.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def _mix(documents: DataFrame, weight: Column | None, weights: Sequence[float], max_copies: int) -> tuple[DataFrame, DataFrame]:
    """Each document's size and random seed, and per source (and document weight) what to take."""
    sized = _sized(documents, weight).select("doc_id", F.xxhash64("text").alias("text"), "source", "weight", "size")
    sized = stored(sized)
    levels = sized.groupBy("source", "weight").agg(F.sum("size").alias("level_size"))
    sizes = levels.groupBy("source").agg(F.sum("level_size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_copies)).withColumnRenamed("source", "of")
    levels = levels.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    size = F.col("level_size").cast("double")
    levels = _shared_out(levels, F.col("target"), F.col("weight") * size, size * float(max_copies), ["source"])
    copies = F.least(F.when(size > 0, F.col("amount") / size).otherwise(0.0), F.lit(float(max_copies)))
    levels = levels.withColumn("certain", F.floor(copies)).withColumn("share", copies - F.floor(copies))
    plan = stored(levels.select("source", "weight", "source_size", "target", "level_size", "certain", "share"))
    wanted = plan.groupBy("source", "target").agg((F.col("target") - F.sum(F.col("certain") * F.col("level_size"))).alias("wanted"))
    ranked = _places(sized, plan.select("source", "weight", "share")).where("share > 0")
    ranked = ranked.select("source", "size", _rank(F.col("share"), F.col("doc_id"), F.col("text")).alias("rank"))
    cuts = _cuts(ranked, wanted)
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "level_size")
    return sized, stored(plan)


def _copies(text: Column) -> Column:
    """Whole copies to take of a row that ``_places`` has joined with its plan."""
    rank = _rank(F.col("share"), F.col("doc_id"), text)
    # A source without a cut takes all of its documents once more.
    extra = (F.col("share") > 0) & (F.col("cut").isNull() | (rank < F.col("cut")))
    return F.col("certain") + extra.cast("long")


def mixture(
    documents: DataFrame,
    weight: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts words (0 for a null text).  Within a source, expected copies follow the optional
    ``weight`` of a document, which should take few distinct values; by default those under
    ``SHORT_TEXT`` characters weigh half.  The random part is a hash of id and text, so reruns agree and exactly repeated rows are
    taken alike.
    """
    sized, plan = _mix(documents, weight, weights, max_copies)
    return _places(sized, plan).select("doc_id", "source", "size", "source_size", "target", _copies(F.col("text")).alias("copies"))


def mixed_documents(
    documents: DataFrame,
    weight: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as ``mixture`` takes it."""
    columns = [F.col(f"row.`{c}`") for c in documents.columns]
    _, plan = _mix(documents, weight, weights, max_copies)
    rows = documents.select(
        F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text"),
        _weight(weight),
    )
    times = F.array_repeat(F.lit(0), _copies(F.col("text")).cast("int"))
    return _places(rows, plan).select("row", F.explode(times)).select(*columns)
