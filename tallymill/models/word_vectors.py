"""Word embeddings from a factorized co-occurrence matrix (Levy and Goldberg, 2014).

The matrix and the vectors are DataFrames, multiplied with a join. The driver only holds a small
``dimensions`` x ``dimensions`` matrix, so its memory does not limit the vocabulary size. Word pair
counts are partitioned into tiles once and are not shuffled again.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.numbers import floor_div
from tallymill.functions.text import extract_words
from tallymill.models.neighbours import as_lists, as_matrix, nearest_in_blocks
from tallymill.operators.tiles import (
    TiledMatrix,
    choose_tile_count,
    partition_into_tiles,
)
from tallymill.operators.words import count_words
from tallymill.runtime.scratch import (
    write_scratch_table_with_metrics,
    release,
    write_scratch_table,
)
from tallymill.runtime.session import settings, task_settings

_PAIRS_PER_TASK = 30_000_000
_POWER_STEPS = 5
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_NOISE_THRESHOLD = 1e-10


def learn_word_vectors(
    lines: DataFrame,
    *,
    dimensions: int = 32,
    window: int = 5,
    n_neighbours: int = 5,
    min_count: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Compute a unit ``vector`` and ``neighbours`` for words seen at least ``min_count`` times.

    A word's context is the ``window`` words on either side of it in the same line. A word with no
    positive pointwise mutual information (PMI) gets a zero vector and no neighbours.
    """
    word_counts, metrics = write_scratch_table_with_metrics(
        count_words(lines), total=zeroifnull(F.sum("n"))
    )
    vocabulary = word_counts.where(col("n") >= min_count).withColumn(
        "id", xxhash64("word")
    )
    spark = lines.sparkSession
    ids = vocabulary.select("id")
    with settings(
        spark, task_settings(spark, metrics["total"] * window // _PAIRS_PER_TASK)
    ):
        pairs = write_scratch_table(_count_cooccurrences(lines, window))
    cells, n_tiles = _tile_pairs(
        pairs, choose_tile_count(spark, pairs.count(), ids.count())
    )
    with TiledMatrix(cells, n_tiles) as counts:
        totals = write_scratch_table(_totals(counts, ids))
        with TiledMatrix(
            _compute_positive_pmi(counts, totals), n_tiles, _symmetrize
        ) as matrix:
            projected = _project(matrix, ids, dimensions, seed)

    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform(
        "vector", lambda x: (x / col("length")).cast("float")
    ).alias("vector")
    nonzero = (
        projected.withColumn("length", norm)
        .where(col("length") > 0)
        .join(vocabulary, "id")
    )
    vectors = write_scratch_table(nonzero.select("word", unit_vector))
    release(pairs, totals, projected)

    zero_vector = array_repeat(lit(0).cast("float"), dimensions)
    neighbours = nearest_in_blocks(vectors, "word", dimensions, n_neighbours, seed=seed)
    return (
        vocabulary.join(vectors, "word", "left")
        .join(neighbours, "word", "left")
        .select(
            "word",
            "n",
            coalesce("vector", zero_vector).alias("vector"),
            coalesce("neighbours", array()).alias("neighbours"),
            coalesce("cosines", array()).alias("cosines"),
        )
    )


def _count_cooccurrences(lines: DataFrame, window: int) -> DataFrame:
    """Count word pairs within ``window``, with ``id`` <= ``other``, sorted to compress well."""
    context_cols = [f"later_{distance}" for distance in range(1, window + 1)]
    shifted = (
        F.slice("id", i, array_size("id")).alias(name)
        for i, name in enumerate(context_cols, 2)
    )
    return (
        lines.select(
            transform(extract_words("line"), lambda word: xxhash64(word)).alias("id")
        )
        .select(inline(arrays_zip("id", *shifted)))
        .select("id", explode(array(*context_cols)).alias("other"))
        .dropna()
        .groupBy(
            least("id", "other").alias("id"), greatest("id", "other").alias("other")
        )
        .agg(count("*").alias("n"))
        .sortWithinPartitions("id")
    )


def _tile_pairs(pairs: DataFrame, min_tiles: int) -> tuple[DataFrame, int]:
    """Partition word pairs into tiles and return them with the tile count.

    Words are hashed into buckets. A tile holds either the pairs spanning two buckets or the
    within-bucket pairs of two buckets, so a word's vector is needed in only one tile per bucket.
    """
    n_buckets = isqrt(2 * min_tiles - 1) + 1
    n_cross_tiles = n_buckets * (n_buckets - 1) // 2
    buckets = [pmod(column, lit(n_buckets)) for column in ("id", "other")]
    low = least(*buckets)
    high = greatest(*buckets)
    cross_tile = floor_div(high * (high - 1), 2) + low
    diagonal_tile = n_cross_tiles + floor_div(low, 2)
    n_tiles = n_cross_tiles + (n_buckets + 1) // 2
    return (
        partition_into_tiles(
            pairs, when(low < high, cross_tile).otherwise(diagonal_tile), n_tiles
        ),
        n_tiles,
    )


def _symmetrize(cells: DataFrame) -> DataFrame:
    """Expand an upper triangle, including the diagonal, into the full symmetric matrix."""
    transposed = struct(col("other").alias("id"), col("id").alias("other"))
    coords = array(struct("id", "other"), when(col("id") != col("other"), transposed))
    return cells.select(inline(coords), *cells.drop("id", "other").columns).dropna()


def _totals(counts: TiledMatrix, ids: DataFrame) -> DataFrame:
    """Sum co-occurrence counts per word, using only pairs with both words in ``ids``."""
    pairs = _symmetrize(counts.join(id=ids, other=ids.toDF("other")))
    return pairs.groupBy("id").agg(F.sum("n").cast("double").alias("n_id"))


def _compute_positive_pmi(counts: TiledMatrix, totals: DataFrame) -> DataFrame:
    """Return the pairs of words in ``totals`` with positive pointwise mutual information, ``pmi``."""
    expected = col("n_id") * col("n_other") / lit(totals.agg(F.sum("n_id")).first()[0])
    return (
        counts.join(id=totals, other=totals.toDF("other", "n_other"))
        .select(
            "tile", "id", "other", ln(col("n") / expected).cast("float").alias("pmi")
        )
        .where(col("pmi") > 0)
    )


def _project(
    matrix: TiledMatrix, ids: DataFrame, dimensions: int, seed: int
) -> DataFrame:
    """Project each row onto the matrix's dominant subspace and return a scratch table.

    The subspace is found by randomized subspace iteration (Halko, Martinsson and Tropp, 2011).
    """
    axes = sequence(lit(0), lit(dimensions - 1))
    random_vector = transform(
        axes, lambda axis: F.hash("id", axis, lit(seed)).cast("float")
    )
    sums = array(
        *(F.sum(col("pmi") * col("vector")[axis]) for axis in range(dimensions))
    )
    vectors = write_scratch_table(ids.withColumn("vector", random_vector))
    for _ in range(_POWER_STEPS):
        basis = write_scratch_table(
            _orthonormalize(vectors, dimensions).toDF("other", "vector")
        )
        release(vectors)
        product = matrix.join(other=basis).groupBy("id")
        vectors = write_scratch_table(
            product.agg(sums.cast("array<float>").alias("vector"))
        )
        release(basis)
    return vectors


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalize the matrix columns using the eigendecomposition of their Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            rows = as_matrix(batch["vector"], dimensions).astype(float)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    gram = np.zeros(dimensions * dimensions)
    partials = vectors.mapInArrow(compute_partial_gram, "cell long, value double")
    for cell, value in partials.groupBy("cell").sum("value").collect():
        gram[cell] = value
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    scaling = eigvecs / np.sqrt(
        np.where(eigvals > _NOISE_THRESHOLD * eigvals[-1], eigvals, np.inf)
    )

    @arrow_udf("array<float>")
    def rescale(rows: pa.Array) -> pa.Array:
        return as_lists(as_matrix(rows, dimensions) @ scaling)

    return vectors.select("id", rescale("vector"))
