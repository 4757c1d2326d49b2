"""Weighted PageRank with a guaranteed relative error bound for every node.

Scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``. If an iteration
changes no node's mass by more than ``e``, every mass is within relative error ``e`` of the fixed
point, which gives an exact convergence criterion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import ceil_div
from tallymill.operators.aggregates import salt_bucket
from tallymill.runtime.scratch import (
    write_scratch_table_with_metrics,
    release,
    write_scratch_table,
)
from tallymill.runtime.session import parallelism

EDGES_PER_GROUP = 100_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 500,
    edges_per_group: int = EDGES_PER_GROUP,
) -> DataFrame:
    """Return each ``node`` with its ``score``, given edges with ``src``, ``dst`` and ``weight``.

    The random walk follows an edge with probability ``damping``; otherwise, or from a dangling
    node, it teleports to a random node. Edges are shuffled and sorted once, then cached. Edges of
    high-degree nodes are salted into groups of about ``edges_per_group``.
    """
    n_tasks = parallelism(nodes.sparkSession)
    source_stats = write_scratch_table(
        edges.groupBy("src").agg(
            F.sum("weight").alias("total"),
            ceil_div(count("*"), edges_per_group).alias("n_groups"),
        )
    )
    links = (
        edges.join(source_stats, "src")
        .select(
            col("src").alias("node"),
            salt_bucket("dst", col("n_groups")).alias("group"),
            "dst",
            (damping * col("weight") / col("total")).alias("share"),
        )
        .repartition(n_tasks, "node", "group")
        .sortWithinPartitions("node", "group")
        .persist()
    )
    initial_state = nodes.join(
        source_stats.withColumnRenamed("src", "node"), "node", "left"
    ).select("node", "n_groups", lit(1.0).alias("mass"), lit(0.0).alias("before"))
    try:
        state, metrics = _checkpoint(initial_state, damping)
        for _ in range(max_steps):
            # Normalization can double the relative error of the masses.
            if metrics["change"] <= tolerance / (2 + tolerance):
                total_mass = state.agg(F.sum("mass")).scalar()
                return state.select("node", (col("mass") / total_mass).alias("score"))
            previous_state = state
            state, metrics = _checkpoint(_step(state, links, metrics["scale"]), damping)
            release(previous_state)
        raise RuntimeError(f"the scores did not settle within {max_steps} steps")
    finally:
        links.unpersist()


def _step(state: DataFrame, links: DataFrame, scale: float) -> DataFrame:
    scaled = state.select("node", "n_groups", (col("mass") * scale).alias("before"))
    salted = scaled.withColumn("group", explode(sequence(lit(0), col("n_groups") - 1)))
    contributions = links.join(salted, ["node", "group"]).select(
        col("dst").alias("node"), (col("share") * col("before")).alias("inflow")
    )
    return (
        scaled.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("n_groups").alias("n_groups"),
            (1 + zeroifnull(F.sum("inflow"))).alias("mass"),
            F.max("before").alias("before"),
        )
    )


def _checkpoint(state: DataFrame, damping: float) -> tuple[DataFrame, dict]:
    """Checkpoint the state and compute its maximum ``change`` and the next iteration's ``scale``.

    At convergence, the average mass lost per node equals the unit mass gained by teleportation.
    Rescaling to enforce that balance removes the slowest-decaying error component.
    """
    lost_mass = when(col("n_groups").isNull(), 1.0).otherwise(1 - damping) * col("mass")
    max_change = zeroifnull(F.max(F.abs(col("mass") - col("before"))))
    return write_scratch_table_with_metrics(
        state, change=max_change, scale=1 / avg(lost_mass)
    )
