"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Rows are hash-partitioned into shards by id, so many identical vectors do not cause skew. Each block
of queries probes each shard's hash tables (:mod:`tallymill.llm.multi_index`), and only the top
matches per query and shard are shuffled.

Input tables have ``vec_id`` and ``embedding``. Rows are dropped if their id or vector is null, if
the vector is zero, or if it has a null or non-finite component. Shorter vectors are zero-padded.
Matches for rows that share an id are deduplicated, keeping the highest score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymill.llm.multi_index import Coder, Shard
from tallymill.operators.ordering import top_per_key
from tallymill.runtime.scratch import write_scratch_table
from tallymill.runtime.session import parallelism

_ENCODED_SCHEMA = "vec_id long, vector array<double>, code binary"


class HashIndex(NamedTuple):
    coder: Coder
    rows: DataFrame  # vec_id, vector, code
    n_rows: int


def build_index(
    vectors_df: DataFrame,
    *,
    n_tables: int = 20,
    width: int = 12,
    sample_rows: int = 4096,
    seed: int = 0,
) -> HashIndex:
    """Build an index by encoding each vector as ``n_tables`` substrings of ``width`` bits.

    The rotations are fitted on at most ``sample_rows`` vectors, sampled by the hash of their id.
    """
    if not 0 < width <= 16:
        raise ValueError("a substring has 1 to 16 bits")
    valid_df = _filter_valid_vectors(vectors_df)
    n_rows, n_dims = valid_df.agg(count("*"), F.max(size("vector"))).first()
    sampling_hash = xxhash64("vec_id", lit(seed))
    downsampled_df = valid_df.where(
        pmod(sampling_hash, lit(max(n_rows // sample_rows, 1))) == 0
    )
    sample = (
        downsampled_df.orderBy(sampling_hash, "vector").limit(sample_rows).toArrow()
    )
    coder = Coder.learn(
        _to_scaled_matrix(sample["vector"], n_dims or 1), n_tables, width, seed
    )
    return HashIndex(
        coder, write_scratch_table(_encode_vectors(valid_df, coder)), n_rows
    )


def search(
    index: HashIndex,
    queries_df: DataFrame,
    k: int,
    *,
    min_score: float | None = None,
    margin: float = 1.5,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    The query's own id is excluded. The score is the exact cosine similarity, and ties go to the
    smaller id. A true neighbour is missed only if its Hamming distance is more than ``margin``
    standard deviations above that expected for its angle. Shards and query blocks have about
    ``block_rows`` rows, ideally close to ``2 ** width``. A query with more dimensions than any
    indexed vector raises an error.

    If ``min_score`` is set, only matches with at least that score are returned. This also bounds
    the initial Hamming radius, so a shard with no such matches finishes after a few probes.
    """
    coder = index.coder
    valid_df = _filter_valid_vectors(queries_df)
    n_shards, n_blocks = (
        max(-(-n // block_rows), 1) for n in (index.n_rows, valid_df.count())
    )
    search_args = (
        k,
        margin,
        coder.radius(-1 if min_score is None else min_score, margin),
    )

    def search_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        shard = Shard(coder, *_to_numpy_arrays(shard_rows, coder))
        query_ids, vectors, codes = _to_numpy_arrays(query_block, coder)
        matches = [
            shard.nearest(*query, *search_args)
            for query in zip(query_ids, vectors, codes)
        ]
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, np.array([len(ids) for ids, _ in matches], int)
                ),
                "vec_id": np.concatenate([query_ids[:0], *(ids for ids, _ in matches)]),
                "score": np.concatenate(
                    [np.zeros(0), *(scores for _, scores in matches)]
                ),
            }
        )

    def replicate_and_group(
        df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
    ):
        hashed_df = df.withColumn(
            hash_axis[0], pmod(xxhash64("vec_id"), lit(hash_axis[1])).cast("int")
        )
        replicated_df = hashed_df.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )
        partitioned_df = replicated_df.repartition(
            parallelism(df.sparkSession), "shard", "block"
        )
        return partitioned_df.groupBy("shard", "block")

    shard_axis = ("shard", n_shards)
    block_axis = ("block", n_blocks)
    matches_df = (
        replicate_and_group(_encode_vectors(valid_df, coder), block_axis, shard_axis)
        .cogroup(replicate_and_group(index.rows, shard_axis, block_axis))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    if min_score is not None:
        matches_df = matches_df.where(col("score") >= min_score)
    top_k_df = top_per_key(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>").alias("vector")
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    typed_df = vectors_df.select(col("vec_id").cast("long"), vector)
    return typed_df.where(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _encode_vectors(valid_df: DataFrame, coder: Coder) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = coder.encode(_to_scaled_matrix(batch["vector"], len(coder.planes)))
            yield batch.append_column(
                "code", pa.array(map(np.ndarray.tobytes, codes), pa.binary())
            )

    return valid_df.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _to_numpy_arrays(
    encoded: pa.Table, coder: Coder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint16)
    vectors = _to_scaled_matrix(encoded["vector"], len(coder.planes))
    return encoded["vec_id"].to_numpy(), vectors, codes.reshape(-1, coder.n_tables)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector.

    Each row is scaled by a power of two, which prevents overflow and preserves cosine similarity.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_dims:
        raise ValueError(
            f"a query has {lengths.max()} components, the index only {n_dims}"
        )
    matrix = np.zeros((len(lengths), n_dims))
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
