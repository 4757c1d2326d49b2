"""Connected components by randomized graph contraction.

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. With a new hash seed, any graph, even a long chain, loses a constant fraction of its
nodes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each seed is
reused for a few iterations so that the minimum label propagates one more hop each time, which
quickly resolves the common case of small-diameter components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallymill.runtime.scratch import release, write_scratch_table

_ITERATIONS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a scratch table of ``node`` and ``component`` for undirected ``src``-``dst`` edges.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    High-degree nodes do not cause skew: minima are computed map-side, and the joins split hot keys.
    """
    remaining = write_scratch_table(_simplify_edges(edges))
    mappings = []
    while not remaining.isEmpty():
        mapping = write_scratch_table(
            _choose_merge_targets(remaining, seed=len(mappings) // _ITERATIONS_PER_SEED)
        )
        contracted = write_scratch_table(
            _simplify_edges(
                relabel_nodes(relabel_nodes(remaining, "src", mapping), "dst", mapping)
            )
        )
        release(remaining)
        remaining = contracted
        mappings.append(mapping)

    labels = mappings[-1] if mappings else remaining.toDF("node", "component")
    for mapping in reversed(mappings[:-1]):
        labels = relabel_nodes(mapping, "component", labels)
    labels = write_scratch_table(labels.select("node", "component"))
    release(remaining, *mappings)
    return labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    targets = labels.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = df.join(targets, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("node"))
        for column in ("src", "dst")
    )
    node = explode(array("src", "dst")).alias("node")
    candidates = edges.select(node, least(*endpoints).alias("to"))
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("component"))
