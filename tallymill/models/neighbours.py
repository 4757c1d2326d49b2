"""Approximate nearest neighbour search without an all-pairs comparison.

Vectors are sorted by their random-hyperplane LSH signatures, so that similar ones tend to be close
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). The ordering is split
into equal-sized blocks, so dense groups of similar vectors cause no skew, and vectors are compared
within each block. Multiple independent orderings recover neighbours that any single one separates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from tallymill.functions.numbers import floor_div
from tallymill.operators.ordering import add_row_numbers
from tallymill.runtime.scratch import write_scratch_table
from tallymill.runtime.session import parallelism

BLOCK_ROWS = 1024
_N_HYPERPLANES = 48
# Extra orderings to offset the recall lost each time the number of blocks doubles.
_ORDERS_PER_DOUBLING = 3


def nearest_in_blocks(
    vectors: DataFrame,
    key: str,
    dimensions: int,
    k: int,
    *,
    block_rows: int = BLOCK_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Find ``neighbours`` and ``cosines`` for each ``key``'s unit ``vector``, nearest first."""
    means = (zeroifnull(avg(col("vector")[axis])) for axis in range(dimensions))
    n_rows, *centroid = vectors.agg(count("*"), *means).first()
    n_blocks = max(-(-n_rows // block_rows), 1)
    n_orders = 1 + _ORDERS_PER_DOUBLING * (n_blocks - 1).bit_length()
    planes = np.random.default_rng(seed).standard_normal(
        (n_orders, dimensions, _N_HYPERPLANES)
    )

    @arrow_udf("array<long>")
    def hash_vectors(rows: pa.Array) -> pa.Array:
        centred = as_matrix(rows, dimensions) - centroid
        bits = 1 << np.arange(_N_HYPERPLANES)
        return as_lists(
            np.stack([(centred @ p > 0) @ bits for p in planes], axis=1), np.int64
        )

    def find_neighbours(block: pa.Table) -> pa.Table:
        rows = as_matrix(block["vector"], dimensions)
        keys = block[key].combine_chunks()
        cosines = rows @ rows.T
        n_neighbours = min(k, len(rows) - 1)
        np.fill_diagonal(cosines, -np.inf)
        src = np.repeat(np.arange(len(rows)), n_neighbours)
        dst = np.argpartition(-cosines, n_neighbours, axis=1)[:, :n_neighbours].ravel()
        return pa.table(
            [keys.take(src), keys.take(dst), cosines[src, dst]], schema.names
        )

    schema = vectors.select(key, col(key).alias("other")).schema.add("cosine", "float")
    # Sort without the vectors, and join them back only once blocks are assigned.
    row_id = monotonically_increasing_id().alias("_row")
    indexed = write_scratch_table(vectors.select(key, "vector", row_id))
    signatures = indexed.select(
        key, "_row", posexplode(hash_vectors("vector")).alias("order", "code")
    )
    block_id = floor_div((col("place") - 1) * n_blocks, max(n_rows, 1))
    ranked = sort_array(collect_list(struct(-col("cosine"), "other", "cosine")))
    top_k = F.slice(ranked, 1, k)
    return (
        add_row_numbers(signatures, ["order"], ["code", key])
        .select("_row", "order", block_id.alias("block"))
        .join(indexed, "_row")
        .drop("_row")
        .repartition(parallelism(vectors.sparkSession), "order", "block")
        .groupBy("order", "block")
        .applyInArrow(find_neighbours, schema)
        .repartition(key)
        .groupBy(key, "other")
        .agg(F.max("cosine").alias("cosine"))
        .groupBy(key)
        .agg(top_k["other"].alias("neighbours"), top_k["cosine"].alias("cosines"))
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def as_lists(matrix: np.ndarray, dtype: type = np.float32) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype).ravel())
