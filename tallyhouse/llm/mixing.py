"""Sample a corpus to target weights over a hierarchy of domains, languages and sources.

Only DataFrame operations are used, and the hierarchy is never collected to the driver. Budgets are
computed on one row per node, and running totals for large sources are distributed across tasks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    least,
    lit,
    map_from_arrays,
    size,
    split,
)

from tallyhouse.llm.corpus import (
    WHITESPACE,
    hint_shuffle_hash,
    deduplicate_by_id,
    text_or_empty,
)
from tallyhouse.operators.joins import null_safe_join, lookup
from tallyhouse.operators.timeline import Timeline, total
from tallyhouse.scratch import materialize, materialize_measured

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"

_MIN_BLOCK_DOCS = 256


@dataclass(frozen=True)
class Mixture:
    """Sampling settings. The token budget is ``tokens`` if set, else a ``share`` of the corpus.

    ``weights`` maps a node's path, such as ``("web",)`` or ``("web", "en")``, to its weight
    relative to its siblings. A path like ``(WILDCARD, "en")`` applies under every parent without an
    explicit entry. Unlisted nodes default to 1, and a weight of 0 excludes a node. Each document is
    sampled at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = [
            *self.weights.values(),
            self.tokens or 0,
            self.share,
            self.max_epochs - 1,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights and budgets cannot be negative, and one epoch is the least"
            )

    def weight_at(self, depth: int) -> Column:
        """Return the weight of each row's node at ``depth`` (1-based)."""
        paths = array(*(array(*map(lit, path)) for path in self.weights))
        values = lit([float(weight) for weight in self.weights.values()])
        weights = map_from_arrays(
            paths.cast("array<array<string>>"), values.cast("array<double>")
        )
        wildcard_path = array(*[lit(WILDCARD)] * (depth - 1), LEVELS[depth - 1])
        return coalesce(
            weights[array(*LEVELS[:depth])], weights[wildcard_path], lit(1.0)
        )


def word_count() -> Column:
    return size(array_remove(split(text_or_empty(), f"[{WHITESPACE}]"), ""))


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    domain: Column | str = "domain",
    tokens: Column | str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``domain``, ``lang``, ``source``, ``tokens`` and ``epoch`` per sample.

    Each source is sampled in epochs until its budget is met; the last document may exceed it. Each
    epoch has a new order determined only by the seed and the ids. ``tokens`` gives a document's
    token count and defaults to its word count. Documents without tokens are never sampled. A null
    domain, language or source is treated as a regular node. Null and duplicate ids are handled as
    in ``deduplicate_by_id``. Other columns are ignored.
    """
    selected = deduplicate_by_id(docs).select(
        "doc_id", domain, "lang", "source", word_count() if tokens is None else tokens
    )
    typed = selected.toDF("doc_id", *LEVELS, "tokens").select(
        "doc_id",
        *(col(level).cast("string") for level in LEVELS),
        col("tokens").cast("long"),
    )
    non_empty_docs = materialize(typed).where("tokens > 0")
    source_totals = non_empty_docs.groupBy(*LEVELS).agg(
        F.sum("tokens").alias("available")
    )
    budgets = materialize(allocate_leaf_budgets(source_totals, mixture))

    budgeted_docs = lookup(
        non_empty_docs, budgets, LEVELS, spread_by="doc_id"
    ).selectExpr(
        *non_empty_docs.columns,
        "budget DIV available AS whole_epochs",
        "budget % available AS rest",
        f"xxhash64({mixture.seed}L, budget DIV available, doc_id) AS turn",
    )
    sampling_order = Timeline(
        budgeted_docs, LEVELS, ["turn", "doc_id"], _MIN_BLOCK_DOCS
    )
    running_totals = sampling_order.before(ahead=total("tokens")).rows()
    return (
        running_totals.withColumn(
            "epochs", expr("whole_epochs + int(coalesce(ahead, 0) < rest)")
        )
        .where("epochs > 0")
        .selectExpr(
            *non_empty_docs.columns, "explode(sequence(0, epochs - 1)) AS epoch"
        )
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    domain: Column | str = "domain",
    tokens: Column | str | None = None,
) -> DataFrame:
    """Return each document, with all its columns, as many times as ``sample_mixture`` samples it."""
    deduped = deduplicate_by_id(docs)
    sampled = hint_shuffle_hash(
        sample_mixture(deduped, mixture, domain, tokens).select("doc_id")
    ).alias("_drawn")
    return (
        deduped.alias("_docs")
        .join(sampled, expr("_docs.doc_id = _drawn.doc_id"))
        .select("_docs.*")
    )


def allocate_leaf_budgets(source_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate a token ``budget`` to each source, given one row of ``available`` tokens per source.

    A node's budget is capped at its subtree's capacity. A source's shortfall is redistributed
    within its language first, then within its domain, then across domains, moving up only when a
    level is exhausted. If the whole corpus is too small, all of it is sampled ``max_epochs`` times.
    """
    weights = {
        f"weight_{level}": mixture.weight_at(i + 1) for i, level in enumerate(LEVELS)
    }
    leaves, n_tokens = materialize_measured(
        source_totals.withColumns(weights), "sum(available)"
    )
    leaves = leaves.where(least(*weights) > 0)
    total_budget = (
        mixture.share * (n_tokens or 0) if mixture.tokens is None else mixture.tokens
    )

    nodes = None
    for depth, level in enumerate(LEVELS):
        parent_cols = LEVELS[:depth]
        children = leaves.groupBy(*parent_cols, level).agg(
            F.sum("available").alias("available"),
            F.max(f"weight_{level}").alias("weight"),
        )
        if nodes is None:
            children = children.withColumn("budget", lit(float(total_budget)))
        else:
            children = null_safe_join(
                children, nodes.select(*parent_cols, "budget"), parent_cols, "inner"
            )
        nodes = _allocate_child_budgets(children, parent_cols, mixture.max_epochs)
    return nodes.select(
        *LEVELS, "available", F.round("budget").cast("long").alias("budget")
    )


def _allocate_child_budgets(
    children: DataFrame, parent_cols: tuple[str, ...], max_epochs: int
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's weighted max-min fair share.

    All children get the same rate per unit of weight, capped at their capacity. Each child gives a
    candidate rate by assuming that siblings with less capacity per weight are exhausted and the
    others split the remaining budget. The actual rate is the highest candidate.
    """
    capacity = col("available") * max_epochs
    sibling_window = Window.partitionBy(*parent_cols)
    capacity_per_weight = capacity / col("weight")
    running_window = sibling_window.orderBy(capacity_per_weight.desc())
    exhausted_capacity = F.sum(capacity).over(sibling_window) - F.sum(capacity).over(
        running_window
    )
    rate = (col("budget") - exhausted_capacity) / F.sum("weight").over(running_window)
    fair_share = F.max("rate").over(sibling_window) * col("weight")
    return children.withColumn("rate", rate).withColumn(
        "budget", least(capacity, fair_share)
    )
