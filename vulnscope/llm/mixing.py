"""Mix sources to target weights by allocating token budgets over a tree: domain, language, source.

A node's capacity is its token count times `max_epochs`. A parent's budget is split among its
children by weight, and any excess over a child's capacity is redistributed to its siblings. The
shortfall moves to the parent's siblings only when all children are at capacity. Only built-in Spark
expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.session import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the mixture tree: the `key` that assigns documents to nodes, and sibling weights.

    `weights` is looked up first by a node's full path (a tuple of names), then by its name.
    Unlisted nodes and nodes with a null name use `default`. A weight of 0 excludes a node.
    """

    key: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("Weights must be finite and not negative")

    def name(self) -> Column:
        """Return each document's node name at this level."""
        return (col(self.key) if isinstance(self.key, str) else self.key).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by `path`."""
        by_path, by_name = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(when(path == lit(list(key)), float(weight)))
            else:
                by_name.append(when(element_at(path, -1) == key, float(weight)))
        return coalesce(*by_path, *by_name, lit(float(self.default)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample `budget` tokens (default: the total in `docs`), with one row per document and `epoch`.

    Each epoch of a leaf is a seeded permutation of its documents. A leaf takes as many full epochs
    as fit in its budget, plus the documents of the next epoch that start within the remainder.
    Documents are never split, so a leaf exceeds its budget by less than one document. Only ids and
    token counts are sorted; the documents are then filtered by one cutoff per leaf.

    A null name forms its own node, and a null or negative token count is treated as 0. Rows in a
    leaf with the same id, including null, are sampled together. All columns are preserved, except
    that `epoch` is overwritten. An empty input returns no rows.
    """
    path = array(*[level.name() for level in levels]).alias("path")
    n_tokens = greatest(tokens.cast("bigint"), lit(0)).alias("tokens")
    id_hash = xxhash64(id_column).alias("identity")
    doc_sizes = materialize(
        docs.select(path, id_hash, n_tokens)
        .groupBy("path", "identity")
        .agg(_sum_column("tokens"))
    )
    leaves = allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(_sum_column("tokens")), levels, budget, max_epochs
    )
    epoch_plans = prepare_lookup_table(
        leaves.where("budget > 0").selectExpr(
            "path", "budget div tokens AS epochs", "budget % tokens AS rest"
        )
    )

    sort_key = xxhash64("identity", "epochs", lit(seed))
    last_epoch = (
        doc_sizes.join(epoch_plans, "path")
        .where("rest > 0")
        .withColumn("draw", sort_key)
    )
    cutoffs = (
        with_running_aggregates(
            last_epoch, ["path"], ["draw"], F.sum, so_far=col("tokens")
        )
        .where("so_far - tokens < rest")
        .groupBy("path")
        .agg(F.max("draw").alias("cutoff"))
    )
    sampling_rules = prepare_lookup_table(epoch_plans.join(cutoffs, "path", "left"))

    n_copies = col("epochs") + when(sort_key <= col("cutoff"), 1).otherwise(0)
    epoch_indices = sequence(lit(0), (n_copies - 1).cast("int"))
    return (
        docs.select(struct(docs.drop("epoch")["*"]).alias("document"), path, id_hash)
        .join(sampling_rules, "path")
        .where(n_copies > 0)
        .select("document.*", explode(epoch_indices).alias("epoch"))
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: int = 2,
) -> DataFrame:
    """Add a `budget` column to leaf rows of `path` (an array of names) and `tokens`.

    The budgets sum to `budget`, capped at the total capacity. Leaves that are excluded or have no
    tokens are dropped. Each window partition contains only one row per child node.
    """
    eligible = leaves.where("tokens > 0")
    for depth, level in enumerate(levels, 1):
        eligible = eligible.where(level.weight(F.slice("path", 1, depth)) > 0)
    eligible = materialize(eligible)

    def aggregate_nodes(depth: int) -> DataFrame:
        subtrees = eligible.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            _sum_column("tokens")
        )
        return subtrees.withColumn("capacity", col("tokens") * max_epochs)

    requested_budget = (
        leaves.agg(F.sum("tokens")).scalar() if budget is None else lit(budget)
    )
    allocated = aggregate_nodes(0).withColumn(
        "budget", least(requested_budget, "capacity")
    )
    for depth, level in enumerate(levels, 1):
        children = aggregate_nodes(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        parents = allocated.select(
            col("path").alias("parent"), col("budget").alias("pool")
        )
        allocated = _allocate_sibling_budgets(children.join(parents, "parent"))
    return allocated.select("path", "tokens", "budget")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate `min(capacity, rate * weight)` per child, at the rate that exhausts the `pool`.

    This is weighted water-filling: children saturate in ascending order of capacity / weight.
    Assuming that only a child's predecessors are saturated gives a lower bound on the rate, and
    that bound is exact for one child.
    """
    siblings = Window.partitionBy("parent")
    ascending = siblings.orderBy(col("capacity") / col("weight"), "path")
    cumulative = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    descending = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )

    remaining_budget = col("pool") - (
        F.sum("capacity").over(cumulative) - col("capacity")
    )
    share = least("capacity", F.max("rate").over(siblings) * col("weight"))
    # Keep budgets integral: round down, then distribute the leftover tokens by largest remainder.
    leftover_tokens = col("pool") - F.sum("rounded").over(siblings)
    by_remainder = siblings.orderBy(
        expr("rounded = capacity"), expr("rounded - share"), "path"
    )
    extra_token = (row_number().over(by_remainder) <= leftover_tokens).cast("int")
    return (
        children.withColumn("rate", remaining_budget / F.sum("weight").over(descending))
        .withColumn("share", share)
        .withColumn("rounded", floor("share"))
        .withColumn("budget", col("rounded") + extra_token)
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
