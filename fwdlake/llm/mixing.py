"""Mix sources to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down in proportion to the weights. A branch that cannot fill its share is capped at
its capacity and the shortfall is redistributed to its siblings; the parent gets less only if all of them are capped.
Each leaf then samples its documents epoch by epoch, with a different seeded order per epoch, until it meets its quota.
Only the last epoch's cutoff must be computed, which takes three aggregations over a narrow table and no document sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import total
from fwdlake.llm.corpus import coalesce_to_empty, row_key
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet
from fwdlake.operators.skew import lookup_join

LEAF_COLUMNS = ("domain", "lang", "source")

# Each radix selection pass examines more leading bits of the documents' 64-bit epoch positions.
_RADIX_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget. Weights are relative to siblings; unlisted names get `unlisted_weight`.

    The budget is `tokens` if set, otherwise `share_of_corpus` of all tokens. No document is used more than
    `most_epochs` times.
    """

    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    unlisted_weight: float = 1.0
    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    unlisted_domain: str = "other"
    tokens: int | None = None
    share_of_corpus: float = 1.0
    most_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.domain_weights.values(),
            self.lang_weights.values(),
            self.source_weights.values(),
        )
        if (
            min(*weights, self.unlisted_weight, self.share_of_corpus, self.tokens or 0)
            < 0
            or self.most_epochs < 1
        ):
            raise InvalidInputError(
                "weights and the budget cannot be negative, and at least one epoch is needed"
            )

    def weight(self, level: str) -> Column:
        weights = dict(
            zip(
                LEAF_COLUMNS,
                (self.domain_weights, self.lang_weights, self.source_weights),
            )
        )[level]
        return _lookup_or_default(F.col(level), weights, self.unlisted_weight).cast(
            "double"
        )


def _lookup_or_default(key: Column, mapping: Mapping, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key),
        F.lit(default),
    )


def word_count() -> Column:
    """Count words separated by ASCII whitespace. This is the default size when no token counts are provided."""
    return F.regexp_count(coalesce_to_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def _description(config: MixConfig, tokens: Column | None) -> list[Column]:
    token_count = word_count() if tokens is None else F.greatest(tokens, F.lit(0))
    return [
        _lookup_or_default(
            coalesce_to_empty("source"), config.domain_of_source, config.unlisted_domain
        ).alias("domain"),
        coalesce_to_empty("lang").alias("lang"),
        coalesce_to_empty("source").alias("source"),
        F.xxhash64(F.lit(config.seed), row_key()).alias("lot"),
        token_count.cast("bigint").alias("n_tokens"),
    ]


def _epoch_position() -> Column:
    """Return a document's pseudorandom position in its leaf's final, partial epoch."""
    return F.xxhash64("lot", "full_epochs")


def _with_quotas(
    nodes: DataFrame,
    levels: Sequence[str],
    config: MixConfig,
    budget: int,
    leaf_count: int,
) -> DataFrame:
    """Allocate each parent's `quota` to its children by weight, capping each child at its `capacity`."""
    *parent_levels, level = levels
    capacity = F.col("capacity")
    weight = config.weight(level)
    if parent_levels:
        parents = nodes.groupBy(*parent_levels).agg(F.sum(capacity).alias("capacity"))
        quotas = _with_quotas(
            parents, parent_levels, config, budget, leaf_count
        ).select(*parent_levels, "quota")
        nodes = lookup_join(nodes, quotas, parent_levels, table_rows=leaf_count)
    else:
        nodes = nodes.withColumn("quota", F.lit(budget))
    # Water-filling: siblings saturate in order of capacity / weight. Each row's rate is the tokens per unit of weight
    # that the rest would get if only the preceding siblings were saturated. The maximum is the actual rate.
    sibling_window = Window.partitionBy(*parent_levels).orderBy(
        capacity / weight, level
    )
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    preceding_capacity = (
        F.sum(capacity).over(sibling_window.rowsBetween(first, 0)) - capacity
    )
    full_window = sibling_window.rowsBetween(first, last)
    remaining_weight = (
        F.sum(weight).over(full_window)
        - F.sum(weight).over(sibling_window.rowsBetween(first, 0))
        + weight
    )
    return (
        nodes.withColumn(
            "rate", (F.col("quota") - preceding_capacity) / remaining_weight
        )
        .withColumn(
            "quota",
            F.least(
                capacity,
                F.round(weight * F.max("rate").over(full_window)).cast("bigint"),
            ),
        )
        .drop("rate")
    )


def _find_epoch_cutoffs(
    doc_stats: DataFrame, leaves: DataFrame, leaf_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Find each leaf's cutoff (`last_place`): the end of the shortest partial-epoch prefix covering `wanted` tokens."""
    cutoffs = leaves.filter(F.col("wanted") > 0).select(
        *LEAF_COLUMNS, "full_epochs", "wanted"
    )
    columns, in_bucket = cutoffs.columns, F.lit(True)
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEAF_COLUMNS).orderBy("finer")
    ) - F.col("tokens")
    for shift in _RADIX_SHIFTS:
        cutoffs = scratch.store(
            lookup_join(doc_stats, cutoffs, LEAF_COLUMNS, table_rows=leaf_count)
            .filter(in_bucket)
            .groupBy(*columns, F.shiftright(_epoch_position(), shift).alias("finer"))
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .filter(F.col("wanted").between(1, F.col("tokens")))
            .select(*columns, F.col("finer").alias("last_place"))
        )
        in_bucket = F.shiftright(_epoch_position(), shift) == F.col("last_place")
    return cutoffs.select(*LEAF_COLUMNS, "last_place")


def plan_mix(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Compute the `available` tokens, `quota`, `full_epochs` and partial-epoch cutoff for each eligible leaf."""
    available = F.col("available")
    quota = F.col("quota")
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_stats, total_tokens = scratch.store_measured(
            docs.select(*_description(config, tokens)), total("n_tokens")
        )
        leaves, leaf_count = scratch.store_counted(
            doc_stats.groupBy(*LEAF_COLUMNS)
            .agg(F.sum("n_tokens").alias("available"))
            .filter(F.least(available, *map(config.weight, LEAF_COLUMNS)) > 0)
            .withColumn("capacity", available * config.most_epochs)
        )
        budget = (
            round(total_tokens * config.share_of_corpus)
            if config.tokens is None
            else config.tokens
        )
        epoch_columns = {
            "full_epochs": F.call_function("div", quota, available),
            "wanted": quota % available,
        }
        leaves = scratch.store(
            _with_quotas(leaves, LEAF_COLUMNS, config, budget, leaf_count).withColumns(
                epoch_columns
            )
        )
        cutoffs = _find_epoch_cutoffs(doc_stats, leaves, leaf_count, scratch)
        return materialize_as_parquet(
            leaves.join(cutoffs, list(LEAF_COLUMNS), "left").drop("capacity", "wanted")
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with `doc`, `domain`, zero-based `epoch` and `n_tokens`.

    `tokens` is the document size and defaults to `word_count`; null and negative sizes count as 0. Documents are never
    truncated, so a leaf may exceed its quota by less than the size of its last document. If the corpus cannot fill the
    budget, all of it is used `most_epochs` times. Leaves with no tokens or a zero weight at any level are excluded. A
    null language or source is treated as "". Rows with the same id and text share a position in each epoch, so they
    are included or excluded together. The `doc` struct preserves all input columns. Empty input returns no rows.
    """
    annotated_docs = docs.select(
        F.struct("*").alias("doc"), *_description(config, tokens)
    )
    epoch_count = F.col("full_epochs") + F.when(
        _epoch_position() <= F.col("last_place"), 1
    ).otherwise(0)
    return (
        lookup_join(annotated_docs, plan_mix(docs, config, tokens), LEAF_COLUMNS)
        .filter(epoch_count > 0)
        .select(
            "doc",
            "domain",
            F.explode(F.sequence(F.lit(0), epoch_count.cast("int") - 1)).alias("epoch"),
            "n_tokens",
        )
    )
