"""Mix sources to target weights by allocating a token budget hierarchically.

The tree's levels are domain, language and source. Each node splits its budget among its children by
weight. A child's shortfall is redistributed to its siblings, and moves to the parent's siblings
only once they are all at capacity. Each leaf then samples its documents, in a new seeded order for
each epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import document_key, lookup_documents, sanitize_text
from tillhouse.llm.tasks import per_text
from tillhouse.llm.tokens import Vocabulary
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")

# Weights are stored as integer millionths so that budgets are exact and deterministic.
_WEIGHT_UNITS = 10**6
_EXACT_INTEGER_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class MixtureConfig:
    """The target composition and token budget of a mixture.

    ``domains`` lists each domain's sources; all other sources belong to ``other_domain``.
    ``weights`` sets each node's weight relative to its siblings, keyed by path: ``("web",)``,
    ``("web", "en")`` or ``("web", "en", "crawl")``. ``"*"`` is a wildcard, the last matching entry
    takes precedence, and the default weight is 1. Nodes with weight 0 are excluded.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    other_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = (*self.weights.values(), self.total_tokens or 0, self.corpus_share)
        if min(amounts) < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets can't be negative, and one epoch is the least"
            )
        if any(not 1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(
                f"a weight's path names the first one to three of {LEVELS}"
            )

    def domain_of(self, source: Column) -> Column:
        cases = (
            F.when(source.isin(*names), domain)
            for domain, names in self.domains.items()
        )
        return F.coalesce(*cases, F.lit(self.other_domain))

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` level columns."""
        cases = []
        for path, weight in self.weights.items():
            if len(path) == depth:
                matches = F.lit(True)
                for level, name in zip(LEVELS, path):
                    matches &= (
                        F.lit(True) if name == "*" else F.col(level).eqNullSafe(name)
                    )
                cases.append(F.when(matches, round(weight * _WEIGHT_UNITS)))
        return F.coalesce(*reversed(cases), F.lit(_WEIGHT_UNITS)).cast(
            _EXACT_INTEGER_TYPE
        )

    def budget_of(self, corpus_tokens: int) -> int:
        if self.total_tokens is not None:
            return self.total_tokens
        return int(corpus_tokens * Decimal(str(self.corpus_share)))


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Select the documents of a mixture, with one row for each time a document is sampled.

    Returns ``doc_id``, its leaf (``domain``, ``lang``, ``source``), the zero-based ``epoch``,
    ``n_tokens`` (including an end-of-document token), the ``token_start`` offset in the leaf's
    stream, ``leaf_budget`` and the document's ``key``. Documents are never split: the one that
    crosses the budget is included if at least half of it fits, so a leaf deviates from its budget
    by at most half a document.

    A null language or source forms its own node, null text is treated as empty and null ids are
    valid. Rows are deduplicated on all four columns. Empty input yields empty output. Other columns
    are ignored. Token counts are shuffled instead of text, and a leaf of n documents is processed
    in buckets of about sqrt(n) documents.
    """
    count_tokens_udf = per_text(
        docs.sparkSession,
        lambda texts: {"n": np.diff(vocabulary.encode(texts)[1]) + 1},
        "n long",
    )
    lang = F.col(lang_col).cast("string")
    source = F.col(source_col).cast("string")
    doc_sizes = docs.select(
        document_key(id_col, text_col, lang_col, source_col).alias("key"),
        F.array(config.domain_of(source), lang, source).alias("path"),
        count_tokens_udf(sanitize_text(text_col))["n"].alias("n_tokens"),
    )
    doc_sizes = materialize(doc_sizes.distinct(), "sizes")
    leaf_aggs = F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
    leaves = materialize(doc_sizes.groupBy("path").agg(*leaf_aggs), "leaves")
    budgets = materialize(compute_leaf_budgets(leaves, config), "budgets")

    doc_epochs = _compute_token_offsets(
        lookup(doc_sizes, budgets.filter("budget > 0"), ["path"]), config.seed
    )
    return doc_epochs.filter("2 * token_start + n_tokens <= 2 * budget").select(
        F.col("key.id").alias("doc_id"),
        *(F.col("path")[depth].alias(level) for depth, level in enumerate(LEVELS)),
        "epoch",
        "n_tokens",
        "token_start",
        F.col("budget").alias("leaf_budget"),
        "key",
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return rows of ``docs`` unchanged, once for each time :func:`plan_mixture` samples them."""
    columns = {"text_col": text_col, "lang_col": lang_col, "source_col": source_col}
    plan = plan_mixture(docs, config, vocabulary, id_col=id_col, **columns)
    return lookup_documents(
        plan.select("key"), docs, document_key(id_col, *columns.values())
    )


def compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``budget`` to leaves with ``path`` and ``tokens`` columns, excluding zero-weight nodes.

    Capacities are aggregated bottom-up and budgets are allocated top-down. The leaf budgets sum
    exactly to the configured budget, unless it exceeds the total capacity.
    """
    levels = [leaves.withColumn("capacity", F.col("tokens") * config.max_epochs)]
    level_cols = {level: F.get("path", depth) for depth, level in enumerate(LEVELS)}
    for depth in range(len(LEVELS), 0, -1):
        node_cols = {
            "weight": config.weight_at(depth),
            "parent": F.slice("path", 1, depth - 1),
        }
        nodes = (
            levels.pop()
            .withColumns(level_cols)
            .withColumns(node_cols)
            .filter("weight > 0")
        )
        parents = nodes.groupBy(F.col("parent").alias("path"))
        levels += [nodes, parents.agg(F.sum("capacity").alias("capacity"))]

    total_budget = config.budget_of(leaves.agg(F.sum("tokens")).first()[0] or 0)
    budgets = levels.pop().withColumn("budget", F.lit(total_budget).cast("long"))
    for nodes in reversed(levels):
        parents = budgets.select(
            F.col("path").alias("parent"), F.col("budget").alias("shared")
        )
        budgets = _allocate_child_budgets(nodes.join(parents, "parent"))
    return budgets.select(*leaves.columns, "budget")


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``shared`` budget by weight, capping each child at its capacity.

    Children saturate in ascending order of capacity-to-weight ratio. A child is saturated (``dry``)
    if its share of the budget remaining after earlier children reaches its capacity. Unsaturated
    children split the rest, rounded to whole tokens.
    """
    capacity = F.col("capacity").cast(_EXACT_INTEGER_TYPE)
    weight = F.col("weight")
    parent_window = Window.partitionBy("parent")
    running_window = parent_window.orderBy(
        F.col("capacity") / weight.cast("double"), "path"
    )
    remaining_budget = F.col("shared") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "dry", capacity * remaining_weight <= remaining_budget * weight
    )

    unsaturated_weight = F.when(F.col("dry"), 0).otherwise(weight)
    unsaturated_budget = F.col("shared") - F.sum(
        F.when(F.col("dry"), capacity).otherwise(0)
    ).over(parent_window)
    running_weight = F.sum(unsaturated_weight).over(running_window)
    total_weight = F.sum(unsaturated_weight).over(parent_window)
    end, start = (
        F.call_function("div", unsaturated_budget * bound, total_weight)
        for bound in (running_weight, running_weight - weight)
    )
    budget = F.when(F.col("dry"), F.col("capacity")).otherwise(end - start)
    return nodes.withColumn("budget", budget)


def _compute_token_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and full or partial epoch, with its token offset in the leaf.

    Each epoch is ordered by a hash, so equal-width hash ranges form similarly sized buckets. The
    offset combines a running sum over bucket totals with a running sum within each bucket.
    """
    last_epoch = F.expr("cast((budget - 1) div tokens as int)")
    bucket = F.floor((F.col("draw") / 2.0**64 + 0.5) * F.ceil(F.sqrt("docs")))
    doc_epochs = (
        docs.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
        .withColumn("stretch", bucket)
    )
    bucket_keys = ["path", "epoch", "stretch"]
    epoch_window = Window.partitionBy("path", "epoch").orderBy("stretch")
    bucket_offsets = (
        doc_epochs.groupBy(*bucket_keys)
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(epoch_window) - F.col("size")).alias("stretch_start"),
        )
    )
    running_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "key")
    )
    token_start = (
        F.col("epoch") * F.col("tokens")
        + F.col("stretch_start")
        + running_tokens
        - F.col("n_tokens")
    )
    return doc_epochs.join(bucket_offsets, bucket_keys).withColumn(
        "token_start", token_start
    )
