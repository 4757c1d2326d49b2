"""K-means clustering of texts by vocabulary.

Word counts stay partitioned in their tiles across iterations, and each text caches its dot product
with each cluster's vector sum. An iteration propagates only the deltas caused by reassigned texts.
The deltas are a table with one row per word, applied by a join, so vocabulary size is unbounded.
"""

from collections.abc import Callable, Iterator
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    ln,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.analysis.search import Corpus, build_corpus
from tallymill.models.text_matrix import tile_counts
from tallymill.operators.tiles import TiledMatrix
from tallymill.runtime.scratch import (
    write_scratch_table_with_metrics,
    release,
    write_scratch_table,
)

# Number of initial iterations that exclude a text's own contribution to its cluster's centroid.
EXPLORATION_STEPS = 4
_DISTANCE_TOLERANCE = 1e-12


class Clustering(NamedTuple):
    """Assignments after one iteration, and the fraction of texts closer to another centroid."""

    texts: DataFrame  # text_id, cluster_no, distance, next_cluster_no
    misplaced: float


def cluster_texts(
    lines: DataFrame,
    k: int = 8,
    *,
    min_texts: int = 5,
    max_misplaced: float = 0.015,
    max_steps: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Assign each text a ``cluster_no`` below ``k`` and its squared ``distance`` to the centroid.

    Texts are represented as L2-normalized TF-IDF vectors over the words that occur in at least
    ``min_texts`` texts; texts without such words are dropped. Iteration stops once the fraction of
    texts closer to another cluster's centroid is at most ``max_misplaced``.
    """
    corpus = build_corpus(lines)
    with tile_counts(corpus) as counts:
        iterations = refine_clusters(corpus, counts, k, min_texts, seed)
        for assignments, misplaced_rate in islice(
            iterations, EXPLORATION_STEPS, max_steps
        ):
            if misplaced_rate <= max_misplaced:
                return assignments.select("text_id", "cluster_no", "distance")
    raise RuntimeError(f"the clusters did not settle within {max_steps} steps")


def refine_clusters(
    corpus: Corpus, counts: TiledMatrix, k: int, min_texts: int, seed: int
) -> Iterator[Clustering]:
    """Yield successively refined clusterings. Each table is valid until the next is requested.

    Centroids are initialized from single texts. With sparse vectors, a text's own contribution to
    the centroid would keep it in its initial cluster, so early iterations assign it to the cluster
    where it adds least to the total distance (Hartigan's rule). Later iterations assign it to the
    nearest centroid, which is guaranteed to converge.
    """
    vocabulary = corpus.words.where(col("n_texts").between(min_texts, corpus.size - 1))
    idf = vocabulary.select("word", ln(corpus.size / col("n_texts")).alias("weight"))
    idf = counts.locate("word", idf)
    norm = sqrt(F.sum((col("n") * col("weight")) ** 2)).alias("length")
    norms = counts.locate("text_id", counts.join(word=idf).groupBy("text_id").agg(norm))

    id_hash = xxhash64("text_id", lit(seed))
    seed_cluster = (row_number().over(Window.orderBy(id_hash)) - 1).alias(
        "next_cluster_no"
    )
    seeds = norms.orderBy(id_hash).limit(k).select("text_id", seed_cluster)

    def per_cluster(aggregate: Callable[[int], Column]) -> Column:
        return array(*(zeroifnull(aggregate(cluster)) for cluster in range(k)))

    # Reuse these expressions across iterations so Spark can reuse their generated code.
    current = col("cluster_no")
    target = col("next_cluster_no")
    scaled_tf = col("n") / col("length")
    tfidf = col("n") * col("weight")
    tf_delta = per_cluster(
        lambda i: F.sum(when(target == i, scaled_tf).when(current == i, -scaled_tf))
    )
    tfidf_delta = per_cluster(lambda i: col("unweighted")[i] * col("weight")).alias(
        "change"
    )
    squared_delta = per_cluster(lambda i: F.sum(col("change")[i] ** 2))
    dot_delta = per_cluster(lambda i: F.sum(tfidf * col("change")[i])).alias("gain")
    new_products = per_cluster(
        lambda i: col("products")[i] + zeroifnull(col("gain")[i])
    )
    update_cols = coalesce(target, current).alias("cluster_no"), new_products.alias(
        "products"
    )
    # A long text is split into chunks across tiles; its dot products are the sums over its chunks.
    is_first_chunk = col("tile") == col("tiles")[0]
    is_unsplit = array_size("tiles") == 1
    products = per_cluster(lambda i: F.sum(col("products")[i])).alias("products")
    sizes = per_cluster(lambda i: count_if(is_first_chunk & (current == i)))
    # The squared norm of a cluster's vector sum is the total of its dot products with its members.
    member_product = col("products")[current] / col("length")
    squared_norms = per_cluster(lambda i: F.sum(when(current == i, member_product)))
    distances = _centroid_distances()
    hartigan_cols = _assignment_columns(_with_marginal_cost)
    lloyd_cols = _assignment_columns(lambda option: option)
    misplaced_rate = zeroifnull(avg(col("misplaced").cast("int")))
    text_cols = ["text_id", "tiles", "length"]
    chunk_key = ["tile", "text_id"]

    unassigned = norms.withColumn("cluster_no", lit(None).cast("int"))
    chunks = counts.keep(unassigned.withColumn("products", lit([0.0] * k)))
    assignments = write_scratch_table(unassigned.join(seeds, "text_id", "left"))
    for step in count():
        reassigned = assignments.where(current.isNull() | (current != target))
        deltas = (
            counts.join(text_id=reassigned)
            .groupBy("word")
            .agg(tf_delta.alias("unweighted"))
        )
        deltas = deltas.join(idf, "word").select("word", "tiles", "weight", tfidf_delta)
        deltas, delta_metrics = write_scratch_table_with_metrics(
            deltas, squares=squared_delta
        )
        chunks.adopt(assignments, deltas)

        dot_deltas = (
            counts.join(word=deltas)
            .groupBy(chunk_key)
            .agg(dot_delta)
            .hint("shuffle_hash")
        )
        targets = (
            counts.send(reassigned).select(*chunk_key, target).hint("shuffle_hash")
        )
        joined = dot_deltas.join(chunks.rows, chunk_key, "right").join(
            targets, chunk_key, "left"
        )
        totals = chunks.update(
            joined.select("tile", *text_cols, *update_cols),
            sizes=sizes,
            squares=squared_norms,
        )
        if step == 0:
            totals |= delta_metrics  # The first deltas equal the cluster sums.

        scored = (
            chunks.rows.where(is_unsplit)
            .drop("tile")
            .unionByName(
                chunks.rows.where(~is_unsplit)
                .groupBy(*text_cols, current)
                .agg(products)
            )
            .withColumns({name: lit(values) for name, values in totals.items()})
            .withColumn("options", distances)
            .select(
                *text_cols,
                current,
                *(hartigan_cols if step < EXPLORATION_STEPS else lloyd_cols),
            )
        )
        assignments, metrics = write_scratch_table_with_metrics(
            scored, misplaced=misplaced_rate
        )
        yield Clustering(assignments, metrics["misplaced"])


def _centroid_distances() -> Column:
    """Compute a text's exact squared ``distance`` to the centroid of each non-empty cluster.

    For a unit vector ``x`` and the sum ``s`` of ``n`` text vectors, this is
    ``1 + dot(s, s) / n**2 - 2 * dot(x, s) / n``.
    """

    def build_option(product: Column, cluster: Column) -> Column:
        n = greatest(col("sizes")[cluster], lit(1))
        distance = 1 + col("squares")[cluster] / n**2 - 2 * product / col("length") / n
        distance = greatest(distance, lit(0))
        return struct(distance.alias("distance"), cluster.alias("cluster_no"))

    return F.filter(
        transform("products", build_option), lambda option: _cluster_size(option) > 0
    )


def _assignment_columns(cost_fn: Callable[[Column], Column]) -> list[Column]:
    """Build columns for the current ``distance``, ``misplaced`` flag and lowest-cost cluster."""
    current = F.filter(
        "options", lambda option: option["cluster_no"] == col("cluster_no")
    )
    distance = get(current, 0)["distance"]
    return [
        distance.alias("distance"),
        (array_min("options")["distance"] < distance - _DISTANCE_TOLERANCE).alias(
            "misplaced"
        ),
        array_min(transform("options", cost_fn))["cluster_no"].alias("next_cluster_no"),
    ]


def _with_marginal_cost(option: Column) -> Column:
    """Replace an option's distance with the amount the text adds to the cluster's total."""
    adjusted_size = _cluster_size(option) + when(
        option["cluster_no"] == col("cluster_no"), -1
    ).otherwise(1)
    cost = option["distance"] * zeroifnull(
        try_divide(_cluster_size(option), adjusted_size)
    )
    return option.withField("distance", cost)


def _cluster_size(option: Column) -> Column:
    return col("sizes")[option["cluster_no"]]
