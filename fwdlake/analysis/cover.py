"""Set cover: select a small set of directives that covers every handle, to reduce probing in the next campaign.

Here a handle is a (near address, destination) pair, regardless of which agent observed it. An unresponsive hop (null
near address) towards a destination also counts as a handle, since it may respond later.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.errors import ConsistencyError
from fwdlake.functions.addresses import widen
from fwdlake.functions.columns import total
from fwdlake.functions.times import DAY, HOUR, period_index, period_start
from fwdlake.model.observations import join_directives
from fwdlake.operators.lineage import (
    ScratchSpace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from fwdlake.operators.skew import lookup_join
from fwdlake.operators.totals import aggregate_with_total
from fwdlake.schemas import DIRECTIVE_COLUMNS

_ADDRESS_BYTES = 16


def _is_silent() -> Column:
    return F.length("handle") == _ADDRESS_BYTES


def count_occurrences(
    observations: DataFrame, directives: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count `rows` per `pd_id` and `handle`, and flag whether any of them has a far reply (`has_far`).

    The handle is a single non-null key: the destination's bytes followed by those of the near address, if any.
    """
    counts = observations.groupBy(
        *group_keys, "pd_id", widen("near_reply_addr").alias("near_addr")
    ).agg(
        F.count("*").alias("rows"),
        F.bool_or(widen("far_reply_addr").isNotNull()).alias("has_far"),
    )
    handle = F.concat("destination_addr", F.coalesce("near_addr", F.lit(b"")))
    return join_directives(counts, directives, ["destination_addr"]).select(
        *group_keys, handle.alias("handle"), "pd_id", "rows", "has_far"
    )


def _best_directive_per_handle(occurrences: DataFrame) -> DataFrame:
    rank_key = F.struct("rows", "has_far", F.md5(F.col("pd_id").cast("string")))
    return occurrences.groupBy("handle").agg(F.max_by("pd_id", rank_key).alias("pd_id"))


def select_directives(occurrences: DataFrame) -> DataFrame:
    """Select the directive that observed each handle most often, and count the handles assigned to each directive.

    Ties are broken by the presence of a far reply, then by a hash to avoid bias towards any agent or id range.
    """
    return (
        _best_directive_per_handle(occurrences)
        .groupBy("pd_id")
        .agg(
            F.count("*").alias("covered_fdhs"),
            F.bool_or(_is_silent()).alias("likely_null_near"),
        )
    )


def lost_handles(occurrences: DataFrame, remaining: DataFrame) -> DataFrame:
    """Count the handles assigned to each `pd_id` that no remaining directive covers, as `lost_fdhs`."""
    covered = _filter_by_directives(occurrences, remaining).select("handle").distinct()
    uncovered = _best_directive_per_handle(occurrences).join(
        covered, "handle", "left_anti"
    )
    return uncovered.groupBy("pd_id").agg(F.count("*").alias("lost_fdhs"))


def to_cover_table(selected: DataFrame, directives: DataFrame) -> DataFrame:
    """Join all directive columns onto the selection so that the result can be used as a directive table."""
    enriched = join_directives(selected, directives, DIRECTIVE_COLUMNS[1:])
    return enriched.select(*DIRECTIVE_COLUMNS, "covered_fdhs", "likely_null_near")


def _filter_by_directives(
    occurrences: DataFrame, selected: DataFrame, selected_count: int | None = None
) -> DataFrame:
    return lookup_join(
        occurrences, selected.select("pd_id"), ["pd_id"], "left_semi", selected_count
    )


def require_full_coverage(occurrences: DataFrame, selected: DataFrame) -> None:
    """Raise `ConsistencyError` unless the selected directives cover every handle."""
    flagged = lookup_join(
        occurrences,
        selected.select("pd_id", F.lit(True).alias("selected")),
        ["pd_id"],
        "left",
    )
    uncovered_count = (
        flagged.groupBy("handle")
        .agg(F.count("selected").alias("ways"))
        .filter(F.col("ways") == 0)
        .count()
    )
    if uncovered_count:
        raise ConsistencyError(
            f"the selected directives miss {uncovered_count} handles"
        )


def build_selection_report(selected: DataFrame, directives: DataFrame) -> DataFrame:
    """Report how much the selection reduces the directive set, per agent and in total."""
    joined = (
        directives.select("pd_id", "agent_id")
        .distinct()
        .join(selected, "pd_id", "left")
    )
    selected_count = F.count("covered_fdhs")
    return aggregate_with_total(
        joined,
        "agent_id",
        "agent",
        F.count("*").alias("all_pds"),
        selected_count.alias("selected_pds"),
        F.try_divide(selected_count * 100.0, F.count("*")).alias("selected_pct"),
        F.count_if("likely_null_near").alias("likely_null_near_pds"),
        total("covered_fdhs").alias("covered_fdhs"),
    )


def compute_list_coverage(
    occurrences: DataFrame, listed_ids: DataFrame, directives: DataFrame
) -> DataFrame:
    """Compute the handle coverage of each manually maintained directive list."""
    occurrences = materialize(occurrences.select("handle", "pd_id"))
    listed_ids, id_count = materialize_with_count(listed_ids)
    handle_count = F.lit(occurrences.select("handle").distinct().count()).cast("bigint")
    list_sizes = (
        join_directives(listed_ids, directives, ["ip_version"], "left")
        .groupBy("list_name")
        .agg(
            F.count("*").alias("listed_ids"),
            F.count_if(F.col("ip_version").isNull()).alias("unknown_ids"),
        )
    )
    coverage = (
        lookup_join(occurrences, listed_ids, ["pd_id"], table_rows=id_count)
        .groupBy("list_name")
        .agg(F.count_distinct("handle").alias("reached"))
    )
    covered_count = F.coalesce("reached", F.lit(0))
    return list_sizes.join(coverage, "list_name", "left").select(
        *list_sizes.columns,
        handle_count.alias("handles"),
        covered_count.alias("covered_handles"),
        (covered_count == handle_count).alias("complete"),
    )


def decay(
    observations: DataFrame, directives: DataFrame, window_s: int = 6 * HOUR
) -> DataFrame:
    """Measure how well the first UTC day's selection covers each later window. `window_s` must divide a day evenly."""
    windowed = observations.withColumn(
        "window_start", period_start("capture_time", window_s)
    )
    day = period_index("window_start", DAY)
    occurrences, first_day = materialize_with_metric(
        count_occurrences(windowed, directives, ["window_start"]), F.min(day)
    )
    first_day_occurrences = (
        occurrences.filter(day == F.lit(first_day))
        .groupBy("handle", "pd_id")
        .agg(F.sum("rows").alias("rows"), F.bool_or("has_far").alias("has_far"))
    )
    selected, selected_count = materialize_with_count(
        select_directives(first_day_occurrences).select("pd_id", "covered_fdhs")
    )
    known_handles = (
        occurrences.filter(day == F.lit(first_day))
        .select("handle", F.lit(True).alias("known"))
        .distinct()
    )
    return (
        lookup_join(
            occurrences.filter(day > F.lit(first_day)),
            selected,
            ["pd_id"],
            "left",
            selected_count,
        )
        .groupBy("window_start", "handle")
        .agg((F.count("covered_fdhs") > 0).alias("covered"))
        .join(known_handles, "handle", "left")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("handles"),
            F.count_if("covered").alias("covered_handles"),
            F.count_if(F.col("known").isNull()).alias("new_handles"),
        )
    )


def _prune_redundant_directives(
    candidate_pairs: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Prune a cover, given as (`handle`, `pd_id`) pairs, until each directive uniquely covers at least one handle.

    In each iteration, every uncovered handle is assigned the candidate that covers the most uncovered handles, and
    unassigned directives are dropped. A handle's sole remaining candidate is selected, and all its handles are covered.
    """
    selected = candidate_pairs.select("pd_id").limit(0)
    selected_count = 0
    for iteration in count():
        coverage, candidate_count = materialize_with_count(
            candidate_pairs.groupBy("pd_id").agg(F.count("*").alias("reach"))
        )
        if candidate_count == 0:
            return selected, selected_count
        rank_key = F.struct("reach", F.xxhash64(F.lit(iteration), "pd_id"), "pd_id")
        best_candidates = (
            lookup_join(
                candidate_pairs, coverage, ["pd_id"], table_rows=candidate_count
            )
            .groupBy("handle")
            .agg(F.max(rank_key)["pd_id"].alias("pd_id"))
            .select("pd_id")
            .distinct()
        )
        candidate_pairs, pair_count = materialize_with_count(
            _filter_by_directives(candidate_pairs, best_candidates, candidate_count)
        )
        handle_stats = candidate_pairs.groupBy("handle").agg(
            F.min("pd_id").alias("pd_id"), F.count("*").alias("ways")
        )
        required, required_count = materialize_with_count(
            handle_stats.filter(F.col("ways") == 1).select("pd_id").distinct()
        )
        selected = selected.union(required)
        selected_count = selected_count + required_count
        covered = (
            _filter_by_directives(candidate_pairs, required, required_count)
            .select("handle")
            .distinct()
        )
        candidate_pairs = scratch.store(
            lookup_join(candidate_pairs, covered, ["handle"], "left_anti", pair_count)
        )


def compute_minimal_cover(occurrences: DataFrame, directives: DataFrame) -> DataFrame:
    """Return a non-redundant cover no larger than the `select_directives` result, with handle counts per directive."""
    occurrences = materialize(occurrences)
    candidate_pairs = occurrences.select("handle", "pd_id")
    baseline, baseline_count = materialize_with_count(select_directives(occurrences))
    with ScratchSpace(occurrences.sparkSession) as scratch:
        selected, selected_count = _prune_redundant_directives(candidate_pairs, scratch)
        if selected_count > baseline_count:
            selected, selected_count = _prune_redundant_directives(
                _filter_by_directives(candidate_pairs, baseline, baseline_count),
                scratch,
            )
    require_full_coverage(occurrences, selected)
    coverage = (
        _filter_by_directives(candidate_pairs, selected, selected_count)
        .groupBy("pd_id")
        .agg(F.count("*").alias("yielded_handles"))
    )
    return join_directives(coverage, directives, ["agent_id"]).select(
        "pd_id", "agent_id", "yielded_handles"
    )
