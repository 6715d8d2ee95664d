"""Mix data sources to target weights over a domain, language and source hierarchy. Uses no Python workers."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    xxhash64,
)

from floortally.functions.formulas import named_exprs
from floortally.llm.frames import (
    nest_documents,
    deduplicate_by_id,
    scratch,
    materialize_table,
)
from floortally.operators.joins import broadcast_if_small, join_null_safe
from floortally.operators.ordered import with_preceding_aggregates

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    Weights are relative among sibling nodes. Unlisted names, including null, default to a weight of 1,
    and a weight of 0 excludes the branch. The token budget is ``tokens`` if set, otherwise ``corpus_share``
    times the token count of the included branches. No document is sampled more than ``max_epochs`` times.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.domain_weights.values(),
            self.language_weights.values(),
            self.source_weights.values(),
        )
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.tokens or 0, self.corpus_share)
        ):
            raise ValueError("weights and budgets must be finite and not negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Parse a recipe from a JSON object. Omitted fields keep their defaults."""
        return cls(**json.loads(text))

    def weight(self, level: str) -> Column:
        weights = (self.domain_weights, self.language_weights, self.source_weights)[
            LEVELS.index(level)
        ]
        return _map_with_default(
            level, {name: float(weight) for name, weight in weights.items()}, 1.0
        )


def mix_sources(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sample: ``doc_id``, the ``LEVELS`` columns, ``n_tokens``, 0-based ``epoch`` and ``draw``.

    Within each leaf, documents are reordered every epoch by the seeded hash ``draw`` (ties broken by
    ascending id), and the shortest prefix of whole documents that meets the leaf's budget is selected.
    Token counts default to the number of words split on ASCII whitespace; ``token_count`` overrides this.
    Documents with no tokens are never sampled. A null language or source is treated as a regular node.
    """
    word_count = regexp_count("text", lit(r"\S+"))
    doc_tokens = deduplicate_by_id(docs).select(
        "doc_id",
        _map_with_default("source", recipe.source_domains, recipe.default_domain).alias(
            "domain"
        ),
        col("lang").cast("string"),
        col("source").cast("string"),
        (word_count if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens"),
    )
    with scratch(docs.sparkSession) as store:
        doc_tokens = store(doc_tokens).filter("n_tokens > 0")
        leaves = store(
            doc_tokens.groupBy(*LEVELS).agg(*named_exprs(tokens="sum(n_tokens)"))
        )
        quotas = store(
            allocate_leaf_budgets(leaves, recipe).selectExpr(
                *LEVELS, "budget DIV tokens AS epochs", "budget % tokens AS rest"
            )
        )
        candidates = join_null_safe(
            doc_tokens, broadcast_if_small(quotas, quotas.count()), LEVELS
        )
        # Only the final, partial epoch needs sorting. Large leaves are split across tasks for the sort.
        candidates = candidates.withColumn("draw", _sampling_hash(recipe, "epochs"))
        running_totals = with_preceding_aggregates(
            candidates, LEVELS, ["draw", "doc_id"], {"taken": ("sum", "n_tokens")}
        )
    return (
        running_totals.withColumn("uses", expr("int(epochs) + int(taken < rest)"))
        .filter("uses > 0")
        .selectExpr(
            "doc_id", *LEVELS, "n_tokens", "explode(sequence(0, uses - 1)) AS epoch"
        )
        .withColumn("draw", _sampling_hash(recipe, "epoch"))
    )


def join_mixture_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Join each mixture sample to its document, adding or overwriting the ``epoch`` and ``draw`` columns."""
    samples = materialize_table(mixture.select("doc_id", "epoch", "draw"), "mixture")
    sampled_docs = nest_documents(deduplicate_by_id(docs)).join(
        broadcast_if_small(samples, samples.count()), "doc_id"
    )
    document = (
        col("document").withField("epoch", col("epoch")).withField("draw", col("draw"))
    )
    return sampled_docs.select(document.alias("document")).select("document.*")


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate an integer token ``budget`` to each leaf, a row of ``domain``, ``lang``, ``source`` and ``tokens``.

    A node's capacity is the total capacity of its leaves. It keeps its weighted share as long as its
    capacity allows, so a child's shortfall is redistributed to its siblings and only propagates upward
    once they are all exhausted. If the whole corpus is exhausted, the mixture is smaller than requested.
    """
    leaves = leaves.filter(least(col("tokens"), *map(recipe.weight, LEVELS)) > 0)
    total_tokens = leaves.selectExpr("coalesce(sum(tokens), 0)").first()[0]
    target_tokens = (
        round(total_tokens * recipe.corpus_share)
        if recipe.tokens is None
        else recipe.tokens
    )

    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(
            *named_exprs(tokens="sum(tokens)")
        )
        if budgets is None:
            nodes = nodes.withColumn(
                "available", lit(min(target_tokens, total_tokens * recipe.max_epochs))
            )
        else:
            nodes = join_null_safe(
                nodes,
                budgets.selectExpr(*parent_keys, "budget AS available"),
                parent_keys,
            )
        nodes = nodes.withColumns(
            {
                "weight": recipe.weight(level),
                "supply": col("tokens") * recipe.max_epochs,
            }
        )
        budgets = _allocate_sibling_budgets(nodes, parent_keys, level)
    return budgets


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, capping each at its ``supply``.

    Assuming the first k siblings are exhausted gives one candidate rate (tokens per unit weight) per k.
    The highest candidate is the rate that allocates the full budget.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    preceding_window = sibling_window.orderBy(
        expr("supply / weight"), level
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = sibling_window.orderBy(
        expr("supply / weight").desc(), desc(level)
    )
    remaining_budget = col("available") - coalesce(
        F.sum("supply").over(preceding_window), lit(0)
    )
    remainder_rank = row_number().over(
        sibling_window.orderBy(expr("floor(share) - share"), level)
    )
    should_round_up = remainder_rank <= col("available") - F.sum(floor("share")).over(
        sibling_window
    )
    return (
        nodes.withColumn(
            "rate", remaining_budget / F.sum("weight").over(remaining_window)
        )
        .withColumn(
            "share", least("supply", F.max("rate").over(sibling_window) * col("weight"))
        )
        .select(
            *parent_keys,
            level,
            "tokens",
            (floor("share") + should_round_up.cast("long")).alias("budget")
        )
    )


def _sampling_hash(recipe: Recipe, epoch_col: str) -> Column:
    return xxhash64(lit(recipe.seed), col(epoch_col).cast("long"), "doc_id")


def _map_with_default(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return lit(default)
    lookup = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(lookup[col(column).cast("string")], lit(default))
