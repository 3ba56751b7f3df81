"""Mixing a corpus to target weights along a tree of sources.

The leaves of the tree are the combinations of some columns, such as domain,
language and source. The token budget flows down from the root: every node
shares its budget among its children by weight. A child that cannot use its
share, even when its texts are repeated up to ``max_epochs`` times, leaves the
rest to its siblings; only what a whole subtree cannot use goes back to the
siblings of its parent. Inside a leaf, texts are taken in a seeded random
order, a new one for each epoch, until the budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.packing import word_count
from cinetally.sources.tables import stored_copy

# A place in a leaf's random order is a number of 48 bits. The end of a budget is looked for in 4096 slices of it,
# then in 4096 slices of one of those.
PLACE_BITS = 48
SLICE_BITS = 12


def share_budget(children: DataFrame, parent: list[str], node: list[str]) -> DataFrame:
    """Divide each parent's budget among its children; adds ``budget``.

    ``children`` has the columns of ``node``, ``parent_budget``, ``capacity``
    and ``weight`` (above 0). Every child gets its capacity or the same amount
    per unit of weight, whichever is less. With the children in order of
    capacity per weight, that amount is the largest of: the budget less what
    the children before need in full, per weight of those from here on.
    """
    ordered = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *node)
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (
        children.withColumn("per_weight", (F.col("parent_budget") - before) / onwards)
        .withColumn("per_weight", F.max("per_weight").over(Window.partitionBy(*parent)))
        .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.col("per_weight"))))
        .drop("per_weight", "parent_budget")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, max_epochs: int
) -> DataFrame:
    """The token budget of every leaf; ``leaves`` has the ``levels`` and their ``tokens``."""
    nodes = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        given = weights.get(levels[depth - 1], {})
        weight = F.lit(1.0)
        for value, number in given.items():
            weight = F.when(F.col(path[-1]) == value, float(number)).otherwise(weight)
        children = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        if nodes is None:
            total = leaves.agg((F.sum("tokens") * share).alias("parent_budget"))
            children = children.join(F.broadcast(total))  # one row
        else:
            children = children.join(nodes.select(*parent, F.col("budget").alias("parent_budget")), parent)
        nodes = share_budget(children.withColumn("weight", weight).where("weight > 0"), parent, path)
    return nodes.select(*levels, "budget")


def first_beyond(sized: DataFrame, leaf: list[str]) -> DataFrame:
    """Per leaf, the first ``slice`` whose texts do not all fit, and the ``rest`` of the budget that is left for it.

    ``sized`` has one row per leaf and slice, with the ``tokens`` in it and the leaf's ``rest``.
    """
    total = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("slice"))
    beyond = sized.withColumn("total", total).where("total > rest")
    return beyond.groupBy(*leaf).agg(
        F.min("slice").alias("slice"), F.min_by(F.col("rest") - F.col("total") + F.col("tokens"), "slice").alias("rest")
    )


def budget_ends(texts: DataFrame, plan: DataFrame, leaf: list[str]) -> DataFrame:
    """Per leaf, the place in its order (``end``) of the first text that the ``rest`` of its budget has no room for.

    ``texts`` has the leaf's columns, ``place`` and ``tokens``. Only sums per slice are put in order, and at last the
    places in one slice of a slice: one in 16 million of a leaf.
    """

    def sums(places: DataFrame, rests: DataFrame, slice_: Column) -> DataFrame:
        return places.groupBy(*leaf, slice_.alias("slice")).agg(F.sum("tokens").alias("tokens")).join(rests, leaf)

    wide, narrow = (F.shiftright("place", PLACE_BITS - SLICE_BITS * n) for n in (1, 2))
    cut = stored_copy(first_beyond(sums(texts, plan.select(*leaf, "rest"), wide), leaf), "mixing-wide-slices")
    near = texts.join(cut.drop("rest"), leaf).where(wide == F.col("slice")).groupBy(*leaf, "place").agg(F.sum("tokens").alias("tokens"))
    near = stored_copy(near, "mixing-near-ends")
    cut = stored_copy(first_beyond(sums(near, cut.drop("slice"), narrow), leaf), "mixing-narrow-slices")
    last = near.join(cut.drop("rest"), leaf).where(narrow == F.col("slice")).drop("slice")
    return first_beyond(sums(last, cut.drop("slice"), F.col("place")), leaf).select(*leaf, F.col("slice").alias("end"))


def mix_sources(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, dict[str, float]],
    share: float = 0.8,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    epoch_column: str | None = None,
) -> DataFrame:
    """The rows of ``docs`` in proportions set by ``weights``, once per epoch they are in.

    ``levels`` names the columns of the tree from the top down, each with its
    SQL expression over ``docs``; a NULL value is a child of its own. ``weights``
    gives, per level, the weight of a value among its siblings: 1 if absent, 0
    to leave it out. Where the weights given are on another scale than 1, let
    the level's expression turn NULL and all values without a weight into one
    that has one. ``share`` is the budget as a share of the corpus's words.

    All columns of ``docs`` are returned as they are, whatever their names,
    with the epoch (from 0) in ``epoch_column`` if that is given. A leaf's last
    epoch is a prefix of its order that ends before its budget is passed. Texts
    without words cost nothing and are taken with the texts around them. Rows
    equal in id and text have one place in the order, so a last epoch has all of
    them or none. An empty table gives an empty one.
    """
    names = list(levels)
    tree = [F.coalesce(F.expr(levels[n]).cast("string"), F.lit("\0")).alias(n) for n in names]
    text = F.col(f"`{text_column}`")
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), text).alias("key")
    place = F.pmod(F.xxhash64("whole", "key"), F.lit(1 << PLACE_BITS)).alias("place")

    sizes = stored_copy(docs.select(*tree, key, word_count(text).alias("tokens")), "mixing-sizes")
    leaves = stored_copy(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixing-leaves")
    budgets = leaves.where("tokens > 0").join(leaf_budgets(leaves, names, weights, share, max_epochs), names)
    plan = stored_copy(
        budgets.withColumn("whole", F.floor((F.col("budget") + 1e-6) / F.col("tokens")))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).select(*names, "whole", "rest"),
        "mixing-plan",
    )
    ends = budget_ends(sizes.join(plan, names).select(*names, place, "tokens"), plan, names)
    plan = stored_copy(plan.join(ends, names, "left").select(*names, "whole", "end"), "mixing-ends")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *tree, key)
    more = F.coalesce((place < F.col("end")).cast("int"), F.lit(0)).alias("more")
    taken = rows.join(plan, names).select("row", "whole", more)
    epochs = F.explode(F.sequence(F.lit(0), (F.col("whole") + F.col("more") - 1).cast("int")))
    taken = taken.where(F.col("whole") + F.col("more") > 0).select("row", epochs.alias("epoch"))
    return taken.select("row.*", *([F.col("epoch").alias(epoch_column)] if epoch_column else []))
