"""Mixing sources to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources that they belong to. A min-cost flow
(:mod:`tallymill.llm.min_cost_flow`) allocates each pattern's tokens to its sources; it is solved in
one task per connected component of overlapping sources, on one row per pattern and source. Each
pattern's documents are then traversed in a seeded order, for multiple epochs if needed, and each
source is assigned the next contiguous range. Only the range boundaries are joined back to the
documents.

Input tables have ``doc_id``, ``sources`` (an array in which null is treated as a regular source)
and ``size``. Documents are never split.
"""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.columns import unique_column_name
from tallymill.llm.min_cost_flow import solve_min_cost_flow
from tallymill.operators.components import connected_components, relabel_nodes
from tallymill.operators.ordering import add_running_totals
from tallymill.runtime.scratch import release, write_scratch_table
from tallymill.runtime.session import settings

# Number of documents on each side of a range boundary that are candidates for selection by size.
_NEAR_END = 16
# Without this, Spark won't split a skewed key when an aggregation can reuse the join's shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def compute_source_sizes(docs_df: DataFrame) -> DataFrame:
    """Return the ``source_size`` per ``source``. A shared document counts for all its sources."""
    memberships_df = docs_df.select(
        explode(_pattern()).alias("source"), _non_negative_size().alias("size")
    )
    return memberships_df.groupBy("source").agg(F.sum("size").alias("source_size"))


def compute_capped_targets(
    sources_df: DataFrame, budget: float, max_repeats: int = 2
) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times the ``source_size``, and the excess is redistributed
    to the other sources until none exceeds its cap. A null or negative weight is treated as 0.
    """
    weight = greatest(col("weight"), lit(0)).cast("double")
    cap = (max_repeats * col("source_size")).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_total, uncapped_weight, next_cap_scale = sources_df.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            F.min(when(~is_capped, try_divide(cap, weight))),
        ).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= scale:
            break
        scale = (budget - capped_total) / uncapped_weight
        if scale <= next_cap_scale:
            break
    return sources_df.withColumn("target", least(weight * scale, cap))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``ends`` has one row per pattern, with the end of each source's range."""

    ends: DataFrame
    max_repeats: int
    seed: int

    def mark(self, docs_df: DataFrame) -> DataFrame:
        """Add ``drawn_for``: an array with the assigned source of each sampled copy of a document.

        Only ``doc_id`` and ``sources`` are read.
        """
        join_key = unique_column_name(docs_df, "pattern")
        ends_col = unique_column_name(docs_df, "ends")
        sampling_hash = _sampling_hash(self.seed)

        def find_source_range(epoch: Column) -> Column:
            def is_before_end(end: Column) -> Column:
                is_included = (sampling_hash < end["first_near"]) | array_contains(
                    end["picked"], sampling_hash
                )
                return (epoch < end["lap"]) | ((epoch == end["lap"]) & is_included)

            return get(F.filter(ends_col, is_before_end), 0)

        assigned_ranges = transform(
            sequence(lit(0), lit(self.max_repeats - 1)), find_source_range
        )
        joined_df = docs_df.join(
            self.ends.toDF(join_key, ends_col), _pattern() == col(join_key), "left"
        )
        return joined_df.withColumn(
            "drawn_for", array_compact(assigned_ranges)["source"]
        ).drop(join_key, ends_col)

    def draw(self, docs_df: DataFrame) -> DataFrame:
        """Return the sampled mix: one row per copy, with its assigned source in ``drawn_for``."""
        return self.mark(docs_df).withColumn("drawn_for", explode("drawn_for"))


def plan_mix(
    docs_df: DataFrame, targets_df: DataFrame, max_repeats: int = 2, seed: int = 0
) -> MixPlan:
    """Plan how many times each document is sampled, and for which sources.

    ``targets_df`` has one row per ``source`` with its ``target``. No document has more than
    ``max_repeats`` copies, and copy counts within a pattern differ by at most one. Given enough
    data, each source meets its target to within one document, and usually to within a few tokens.
    The mix is deterministic for a given seed.

    A null or negative size is treated as 0. A document is not sampled if none of its sources has a
    target. Rows with the same sources are sampled together if their ids are duplicated or null.
    """
    units_df = docs_df.groupBy(
        _pattern().alias("pattern"), _sampling_hash(seed).alias("draw")
    )
    units_df = write_scratch_table(
        units_df.agg(F.sum(_non_negative_size()).alias("size"))
    )
    ranges_df = _allocate_source_ranges(units_df, targets_df, max_repeats)
    with settings(docs_df.sparkSession, _SKEW_JOIN_CONF):
        range_ends_df = _ends(units_df, ranges_df)
    release(units_df, ranges_df)
    return MixPlan(range_ends_df, max_repeats, seed)


def _sampling_hash(seed: int) -> Column:
    return xxhash64("doc_id", lit(seed))


def _pattern() -> Column:
    return sort_array(
        array_distinct(coalesce("sources", array()).cast("array<string>"))
    )


def _non_negative_size() -> Column:
    return greatest(col("size"), lit(0)).cast("long")


def _allocate_source_ranges(
    units_df: DataFrame, targets_df: DataFrame, max_repeats: int
) -> DataFrame:
    """Return the range end per pattern and source, as ``lap`` full epochs plus ``rest`` tokens."""
    patterns_df = (
        units_df.groupBy("pattern")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > 0)
    )
    # Wrap the source in an array to make the join key null-safe.
    arcs_df = write_scratch_table(
        patterns_df.withColumn("source", explode("pattern")).withColumns(
            {"node": array("source"), "group": F.slice("pattern", 1, 1)}
        )
    )
    components_df = connected_components(
        arcs_df.select("node", "group").toDF("src", "dst")
    )
    quotas_df = targets_df.select(
        array(col("source").cast("string")).alias("node"),
        F.round(greatest("target", lit(0))).cast("long").alias("quota"),
    )

    def solve_component(component: pa.Table) -> pa.Table:
        rows = sorted(
            component.to_pylist(), key=lambda row: repr((row["pattern"], row["source"]))
        )
        sizes = {}
        memberships = defaultdict(list)
        quotas = {}
        for row in rows:
            sizes[tuple(row["pattern"])], quotas[row["source"]] = (
                row["size"],
                row["quota"],
            )
            memberships[tuple(row["pattern"])].append(row["source"])
        flows = solve_min_cost_flow(sizes, memberships, quotas, max_repeats)
        arcs = zip(
            map(tuple, component["pattern"].to_pylist()),
            component["source"].to_pylist(),
        )
        amounts = pa.array([flows.get(arc, 0) for arc in arcs], pa.int64())
        return component.select(["pattern", "source", "size"]).append_column(
            "amount", amounts
        )

    end_offset = F.sum("amount").over(Window.partitionBy("pattern").orderBy("source"))
    ranges_df = write_scratch_table(
        relabel_nodes(arcs_df.join(quotas_df, "node"), "group", components_df)
        .groupBy("group")
        .applyInArrow(
            solve_component,
            "pattern array<string>, source string, size long, amount long",
        )
        .where(col("amount") > 0)
        .withColumns(
            {
                "lap": call_function("div", end_offset, "size"),
                "rest": end_offset % col("size"),
            }
        )
        .drop("size", "amount")
    )
    release(arcs_df, components_df)
    return ranges_df


def _ends(units_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return one row per pattern with its range ends in sorted order.

    A range includes all sampling hashes below ``first_near``. The few documents near its end are
    ``picked`` greedily, largest first if they fit, so one long document causes no large shortfall.
    """
    running_totals = {"end": col("size"), "place": lit(1)}
    cumulative_df = write_scratch_table(
        add_running_totals(units_df, ["pattern"], ["draw"], running_totals)
    )
    past_end_df = cumulative_df.join(ranges_df, "pattern").where(
        col("end") > col("rest")
    )
    cutoffs_df = write_scratch_table(
        past_end_df.groupBy(*ranges_df.columns).agg(F.min("place").alias("cut"))
    )

    def add_if_fits(acc: Column, unit: Column) -> Column:
        remaining = acc["room"] - unit["size"]
        hashes = array_append(acc["draws"], unit["draw"])
        updated_acc = struct(remaining.alias("room"), hashes.alias("draws"))
        return when(remaining >= 0, updated_acc).otherwise(acc)

    remaining = col("rest") - F.min(col("end") - col("size"))
    initial_acc = struct(
        remaining.alias("room"), array().cast("array<long>").alias("draws")
    )
    largest_first = sort_array(collect_list(struct("size", "draw")), asc=False)
    selected_hashes = aggregate(largest_first, initial_acc, add_if_fits)["draws"]
    range_end = struct("lap", "rest", "source", "first_near", "picked")
    range_ends_df = write_scratch_table(
        cumulative_df.join(cutoffs_df, "pattern")
        .where(F.abs(col("place") - col("cut")) <= _NEAR_END)
        .groupBy(*ranges_df.columns)
        .agg(F.min("draw").alias("first_near"), selected_hashes.alias("picked"))
        .groupBy("pattern")
        .agg(sort_array(collect_list(range_end)).alias("ends"))
    )
    release(cumulative_df, cutoffs_df)
    return range_ends_df
