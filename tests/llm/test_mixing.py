import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from tallymill.llm.min_cost_flow import ARCS_PER_REPEAT, solve_min_cost_flow
from tallymill.llm.mixing import compute_capped_targets, plan_mix, compute_source_sizes
from tests.llm.support import with_conflicting_columns

DOCS_SCHEMA = "doc_id long, sources array<string>, size long"
TARGETS_SCHEMA = "source string, target double"


@pytest.mark.parametrize("seed", range(6))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng, size = random.Random(seed), ARCS_PER_REPEAT
    patterns = rng.sample(["a", "b", "c", "ab", "bc", "ac", "abc"], 3)
    quotas = {source: rng.randrange(40) for source in "abc"}
    flows = solve_min_cost_flow(
        dict.fromkeys(patterns, size), {p: p for p in patterns}, quotas, max_repeats=2
    )
    for source, quota in quotas.items():
        assert (
            sum(amount for (_, dst), amount in flows.items() if dst == source) <= quota
        )

    def objective(allocation):
        return sum(allocation), -sum(amount**2 for amount in allocation)

    subsets = [subset for n in (1, 2, 3) for subset in combinations(range(3), n)]
    capacities = [
        sum(quotas[s] for s in set("".join(patterns[i] for i in subset)))
        for subset in subsets
    ]
    feasible = (
        allocation
        for allocation in product(range(2 * size + 1), repeat=3)
        if all(
            sum(allocation[i] for i in subset) <= capacity
            for subset, capacity in zip(subsets, capacities)
        )
    )
    allocation = [
        sum(amount for (src, _), amount in flows.items() if src == p) for p in patterns
    ]
    assert objective(allocation) == max(map(objective, feasible))


@pytest.mark.parametrize(
    "budget, expected",
    [(900, [20, 200, 680, 0, 0]), (5000, [20, 200, 2000, 0, 0]), (0, [0] * 5)],
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(
    spark, budget, expected
):
    rows = [("a", 10, 3), ("b", 100, 1), ("c", 1000, 2), ("d", 0, 5), ("e", 50, None)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    actual = [
        row.target for row in sorted(compute_capped_targets(sources, budget).collect())
    ]
    assert actual == pytest.approx(expected)


def test_overlapping_sources_meet_their_targets_with_even_repetition(spark, many_tasks):
    rng = random.Random(12)
    patterns = [["web"]] * 4 + [
        ["web", "news"],
        ["news", None, "news"],
        [None],
        ["code"],
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randint(1, 200)) for doc_id in range(2000)
    ]
    target_sizes = {"web": 30_000.0, "news": 80_000.0, None: 40_000.0, "code": 1e9}
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    targets = spark.createDataFrame(target_sizes.items(), TARGETS_SCHEMA)
    planned = sorted(plan_mix(docs, targets).mark(docs).collect())

    sampled_sizes = Counter()
    for row in planned:
        assert set(row.drawn_for) <= set(row.sources) and len(row.drawn_for) <= 2
        sampled_sizes.update(
            {source: row.size * row.drawn_for.count(source) for source in row.drawn_for}
        )
    target_sizes["code"] = 2 * dict(compute_source_sizes(docs).collect())["code"]
    assert sampled_sizes == pytest.approx(target_sizes, abs=200)
    assert {len(row.drawn_for) for row in planned if row.sources == ["web"]} == {0, 1}
    assert {len(row.drawn_for) for row in planned if "news" in row.sources} == {1, 2}

    assert (
        sorted(plan_mix(docs.repartition(3), targets).mark(docs).collect()) == planned
    )
    assert sorted(plan_mix(docs, targets, seed=1).mark(docs).collect()) != planned


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, ["a"], 10),
        (1, ["a"], 10),
        (None, ["a"], 5),
        (2, ["a"], None),
        (3, ["a"], -1),
    ]
    rows += [(4, None, 9), (5, [], 9), (6, ["untargeted"], 9), (7, ["wordless"], 0)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "source", "drawn_for", "draw"
    )
    plan = plan_mix(
        docs, spark.createDataFrame([("a", 50.0), ("wordless", 5.0)], TARGETS_SCHEMA)
    )
    assert plan.mark(docs).columns == docs.columns and plan.mark(docs).count() == len(
        rows
    )
    sample_counts = Counter(
        (row.doc_id, row.drawn_for) for row in plan.draw(docs).collect()
    )
    assert sample_counts == {(1, "a"): 4, (None, "a"): 2, (2, "a"): 2, (3, "a"): 2}


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    targets = compute_capped_targets(
        compute_source_sizes(docs).withColumn("weight", lit(1)), 10
    )
    assert plan_mix(docs, targets).mark(docs).collect() == []
