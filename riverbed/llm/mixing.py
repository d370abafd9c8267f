"""Mixing sources to target weights by budgets that flow down a tree of domains, languages and sources.

A token budget is split at the root by the children's weights, then inside each child, and so on.
A node never gets more than its documents can give in the allowed epochs.  What it cannot take goes
to its siblings first; only what a whole subtree cannot take is split again one level up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import new_work_dir

LEVELS = ("domain", "language", "source")


@dataclass(frozen=True)
class Mixture:
    """Target weights and budget.

    ``weights`` maps a node, as ``domain``, ``domain/language`` or ``domain/language/source``, to its
    weight among its siblings; other nodes weigh 1, and a weight of 0 leaves a node out.  The budget
    is ``budget_share`` of all tokens of the table.
    """

    weights: dict[str, float] = field(default_factory=dict)
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 7


def _weight(mixture: Mixture, level: int) -> Column:
    if not mixture.weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for k, w in mixture.weights.items() for x in (k, float(w))))
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", *LEVELS[:level + 1])), F.lit(1.0))


def split_budget(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``budget``, in tokens, to a table of leaves (``LEVELS`` and the ``tokens`` each holds)."""
    total = leaves.agg((F.sum("tokens") * mixture.budget_share).alias("given"))
    nodes = leaves.crossJoin(F.broadcast(total))  # one row
    for level in range(len(LEVELS)):
        path = LEVELS[:level + 1]
        # Siblings share a parent; a leaf table has a row per source, so these groups are small.
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        level_nodes = nodes.groupBy(*path).agg(F.sum("tokens").alias("holds"), F.first("given").alias("given"))
        level_nodes = level_nodes.withColumn("weight", _weight(mixture, level)).withColumn(
            "most", F.when(F.col("weight") > 0, F.col("holds") * float(mixture.max_epochs)).otherwise(0.0))
        by_need = siblings.orderBy(F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)), path[-1])
        before = by_need.rowsBetween(Window.unboundedPreceding, -1)
        onwards = by_need.rowsBetween(0, Window.unboundedFollowing)
        # In order of need per weight, a node is full if its fair part of the rest covers it.
        rest = F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        full = F.col("most") * F.sum("weight").over(onwards) <= F.col("weight") * rest
        level_nodes = level_nodes.withColumn("full", full)
        spare = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * F.try_divide(spare, open_weight))
        level_nodes = level_nodes.select(*path, share.alias("given"))
        nodes = leaves.join(level_nodes, list(path))
    return nodes.withColumnRenamed("given", "budget")


def mix(docs: DataFrame, mixture: Mixture, domain: Column, tokens: Column, language: str = "lang", source: str = "source",
        id_col: str = "doc_id", text_col: str = "text", slices: int = 1 << 16) -> DataFrame:
    """Select documents so that the tokens of each source meet its budget.

    Each leaf's documents stand in a seeded order that differs by epoch.  A leaf gives whole epochs
    and then, from the next one's order, the longest prefix of documents that fits its budget.

    ``tokens`` counts a document's tokens; ``slices``, a power of two, should be so large that one task can sort
    that part of the largest source.

    Returns the input's columns as ``doc``, with ``domain``, ``tokens`` and ``epoch`` (0 for the first
    pass): one row per document and epoch.  NULL domains, languages and sources count as
    ``unknown``, a NULL text has no tokens, and repeated rows are documents of their own.
    """
    work = new_work_dir(docs.sparkSession, "mixing")
    labels = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n)
              for n, c in zip(LEVELS, (domain, F.col(language), F.col(source)))]
    # The text tells rows apart that have no id of their own.
    order = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col), F.lit(mixture.seed))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *labels, order.alias("place"),
                       tokens.alias("tokens"))
    rows = rows.withColumn("slice", F.pmod("place", F.lit(slices)).cast("int"))

    # A leaf may hold a third of all documents, so its order is never sorted whole: tokens are
    # summed by slice of the order, and only the slice where the budget ends is looked at closely.
    rows.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("tokens")).write.parquet(f"{work}/slices")
    by_slice = docs.sparkSession.read.parquet(f"{work}/slices")
    plan = split_budget(by_slice.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), mixture)
    plan = plan.withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.round("budget"), "tokens")), F.lit(0)).cast("int"))
    # Epochs permute the slices by a mask of their own.
    mask = F.pmod(F.xxhash64("epochs", F.lit(mixture.seed)), F.lit(slices)).cast("int")
    plan = plan.select(*LEVELS, "epochs", mask.alias("mask"), (F.round("budget") - F.col("epochs") * F.col("tokens")).alias("rest"))
    filled = by_slice.join(plan, list(LEVELS)).withColumn("at", F.col("slice").bitwiseXOR(F.col("mask")))
    up_to = Window.partitionBy(*LEVELS).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("sum", F.sum("tokens").over(up_to)).where(F.col("sum") > F.col("rest"))
    # The budget ends in the first slice that does not fit whole; without one, every slice fits.
    ends = filled.groupBy(*LEVELS).agg(F.min("at").alias("cut"), F.min(F.col("sum") - F.col("tokens")).alias("used"))
    plan.join(ends, list(LEVELS), "left").fillna({"cut": slices, "used": 0}).write.parquet(f"{work}/plan")
    plan = docs.sparkSession.read.parquet(f"{work}/plan")

    planned = rows.join(plan, list(LEVELS)).withColumn("at", F.col("slice").bitwiseXOR(F.col("mask")))
    within = Window.partitionBy(*LEVELS).orderBy("place", F.to_json("doc")).rowsBetween(Window.unboundedPreceding, 0)
    last = planned.where("at = cut").withColumn("sum", F.sum("tokens").over(within) + F.col("used"))
    passes = F.col("epochs") + F.when(F.col("at") < F.col("cut"), 1).otherwise(0)
    chosen = planned.where("at != cut").withColumn("passes", passes).unionByName(
        last.withColumn("passes", F.col("epochs") + F.when(F.col("sum") <= F.col("rest"), 1).otherwise(0)).drop("sum"))
    epochs = F.explode(F.sequence(F.lit(0), F.least("passes", F.lit(mixture.max_epochs)) - 1))
    return chosen.where("passes > 0").select("doc", *LEVELS, "tokens", epochs.alias("epoch"))
