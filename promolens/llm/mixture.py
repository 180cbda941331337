"""Mix sources to target weights over a domain, language and source tree.

The token budget flows down the tree. Among siblings it is shared by weight, but no
node gets more than its documents can supply in ``max_epochs`` passes; what one
cannot take goes to its siblings first, and only what a whole family cannot take has
already gone to the family's own siblings. Each leaf then takes whole passes over
its documents and, from the last pass, the longest prefix in that pass's own seeded
order that fits the rest of its budget.

A leaf of any size is cut without sorting it: tokens are summed by ranges of the
order, and only the range in which the budget runs out is ordered exactly.

Defined results: null tree values form a node of their own; documents without words
are free and follow the order like any other; repeated rows are taken together. An
empty table gives an empty mixture. Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.common import spaced_words, stored

LEVELS = ("domain", "lang", "source")
RANGE_BITS = 12


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float], alpha: float) -> Column:
    """Stated weight of a node, else a power of its tokens, which flattens large against small."""
    natural = F.pow(F.greatest(F.col("tokens"), F.lit(1)).cast("double"), F.lit(alpha))
    stated = {k: v for k, v in weights.items() if len(k) == len(path)}
    if not stated:
        return natural
    table = F.create_map(*[F.lit(x) for k, v in stated.items() for x in ("\x1f".join(k), float(v))])
    return F.coalesce(table[F.concat_ws("\x1f", *[F.coalesce(p, F.lit("")) for p in path])], natural)


def share_budget(nodes: DataFrame, budget: float, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 max_epochs: int, alpha: float) -> DataFrame:
    """Leaves with ``budget``, from leaves with ``tokens``.

    Siblings are ordered by how soon they run dry. The level to which all can be
    filled in proportion to weight follows from running sums over that order. A node of
    weight 0 is left out: it supplies nothing, neither to its siblings' budget nor to its family's.
    """
    left_out = F.lit(False)
    for depth in range(1, len(levels) + 1):
        left_out = left_out | (_weight([F.col(c) for c in levels[:depth]], weights, alpha) == 0)
    out = nodes.withColumn("budget", F.lit(float(budget))).withColumn(
        "supply", F.when(left_out, 0.0).otherwise(F.col("tokens") * float(max_epochs)))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        family = out.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("supply").alias("cap"), F.first("budget").alias("given"))
        family = family.withColumn("w", _weight([F.col(c) for c in path], weights, alpha))
        siblings = Window.partitionBy(*path[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.try_divide("cap", "w"), F.col(path[-1]))
        dry = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.try_divide(F.col("given") - dry, rest)
        family = family.withColumn("level", F.when(level <= F.try_divide("cap", "w"), level))
        # The first sibling that does not run dry has the true level; later ones understate it.
        level = F.max("level").over(siblings)
        share = F.when(level.isNull(), F.col("cap")).otherwise(F.least("cap", level * F.col("w")))
        shares = family.select(*[F.col(c).alias(f"_{c}") for c in path], share.alias("share"))
        on = [out[c].eqNullSafe(shares[f"_{c}"]) for c in path]
        out = out.join(shares, on).select(*levels, "tokens", "supply", F.col("share").alias("budget"))
    return out.drop("supply")


def mix(docs: DataFrame, budget: float | None = None, levels: Sequence[str] = LEVELS,
        weights: Mapping[tuple[str, ...], float] | None = None, max_epochs: int = 2,
        alpha: float = 0.7, seed: int = 17) -> DataFrame:
    """The documents of the mixture, one row per pass, with ``epoch`` and ``n_tokens`` added.

    ``levels`` names the tree's columns from the top. ``weights`` maps a path such as
    ("web", "en") to its weight among its siblings; others weigh their tokens to the
    power ``alpha``. ``budget`` is in words and defaults to those of all documents.
    """
    added = ("epoch", "n_tokens")
    docs = docs.drop(*added)
    tokens = F.size(spaced_words(F.col("text"))).cast("long")
    sizes = stored(docs.select(*levels, "doc_id", tokens.alias("tokens")), "mixture")
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(share_budget(leaves, budget, levels, weights or {}, max_epochs, alpha).select(
        *[F.col(c).alias(f"_{c}") for c in levels],
        F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0)).cast("int").alias("whole"),
        (F.col("budget") - F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0)) * F.col("tokens")).alias("rest")), "mixture")
    leaf = [F.col(f"_{c}") for c in levels]
    names = [f"_{c}" for c in levels]

    def on(df):
        return [df[c].eqNullSafe(plan[f"_{c}"]) for c in levels]

    # The order of a pass: documents by a hash of seed, pass number and id.
    rank = F.xxhash64(F.lit(seed), F.col("whole") + 1, F.col("doc_id"))
    ranked = sizes.join(plan, on(sizes)).select(*leaf, "rest", "tokens", rank.alias("rank"))
    span = F.shiftright("rank", 64 - RANGE_BITS)
    spans = ranked.groupBy(*leaf, "rest", span.alias("span")).agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("span")) - F.col("tokens")
    edge = stored(spans.withColumn("before", before).where("before <= rest and before + tokens > rest"), "mixture")
    e = edge.select(*[F.col(c).alias(f"e{c}") for c in names], F.col("span").alias("edge"), "before")
    inside = ranked.join(e, [F.col(c).eqNullSafe(F.col(f"e{c}")) for c in names] + [span == F.col("edge")])
    ties = inside.groupBy(*names, "rest", "before", "edge", "rank").agg(F.sum("tokens").alias("tokens"))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "edge").orderBy("rank"))
    cuts = ties.withColumn("upto", upto).groupBy(*names, "edge").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("rank"))).alias("last"))
    cuts = cuts.select(*[F.col(c).alias(f"c{c}") for c in names], F.coalesce(
        "last", F.shiftleft(F.col("edge"), 64 - RANGE_BITS) - 1).alias("last"))
    plan = stored(plan.join(cuts, [F.col(c).eqNullSafe(F.col(f"c{c}")) for c in names], "left").select(
        *names, F.col("whole").alias("_passes"), F.col("last").alias("_cut")), "mixture")
    # Without a cut the rest is zero words or the whole leaf, of which nothing is left to take.
    rank = F.xxhash64(F.lit(seed), F.col("_passes") + 1, F.col("doc_id"))
    epochs = F.col("_passes") + F.when(rank <= F.col("_cut"), 1).otherwise(0)
    return docs.join(plan, on(docs)).withColumn("n_tokens", tokens).withColumn(
        "epoch", F.explode(F.when(epochs > 0, F.sequence(F.lit(1), epochs)))).drop(*names, "_passes", "_cut")
