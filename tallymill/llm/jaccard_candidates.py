"""Candidate generation for the Jaccard join, using PartEnum signatures of shingle sets.

1. A prefilter counts how many of each document's signatures occur elsewhere. Most documents have
   too few and are pruned, at a cost of a few shuffled bytes per signature.
2. The remaining documents are deduplicated into distinct shingle sets, the *nodes*.
3. Prefix filtering: a node that requires ``n`` shared signatures drops its ``n - 1`` most frequent.
   Two similar nodes both keep their rarest shared signature, while boilerplate ones are dropped.
4. Nodes that share a signature are assigned to the *cell* of the most central one. Signatures with
   mostly the same nodes thus form one cell, and any two similar nodes share at least one cell.

No step enumerates pairs, and each is exact: none introduces false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tallymill.llm.batches import Ragged, counts_to_offsets, mix64, slice_batches
from tallymill.llm.columns import sanitize_text
from tallymill.llm.partenum import PartEnum, shingle_sets
from tallymill.runtime.scratch import release, write_scratch_table
from tallymill.runtime.session import parallelism

_SHINGLES_PER_BUCKET = 2_000_000


class Candidates(NamedTuple):
    """Candidate scratch tables. ``digest`` identifies a shingle set and is null if it is empty."""

    documents: DataFrame  # doc_id, n_shingles, digest
    nodes: DataFrame  # node, n_shingles, digest, shingles
    members: (
        DataFrame  # cell, node, n_shingles; a cell's id is that of its central node
    )


def find_candidates(docs_df: DataFrame, width: int, scheme: PartEnum) -> Candidates:
    """Group the documents' sets of ``width``-word shingles into candidate cells."""
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    digests_df = write_scratch_table(
        _compute_shingle_digests(texts_df, width, with_shingles=False)
    )
    n_shingles = digests_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        parallelism(docs_df.sparkSession), -(-n_shingles // _SHINGLES_PER_BUCKET)
    )

    # The prefilter combines the counts of rows with the same id, which can only add false positives.
    texts_df = texts_df.withColumn("doc_id", coalesce("doc_id", xxhash64("text")))
    candidate_ids_df = write_scratch_table(
        _prefilter_candidates(texts_df, width, scheme, n_buckets)
    )
    nodes_df = write_scratch_table(
        _compute_shingle_digests(
            texts_df.join(candidate_ids_df, "doc_id", "semi"), width, with_shingles=True
        )
        .drop("doc_id")
        .dropDuplicates(["digest"])
        .withColumn("node", monotonically_increasing_id())
    )
    release(candidate_ids_df)
    return Candidates(
        digests_df, nodes_df, _cells(_select_rarest_signatures(nodes_df, scheme))
    )


def unpack_shingle_sets(shingles: list[bytes]) -> Ragged:
    """Deserialize values of the binary ``shingles`` column into a ragged array."""
    sizes = np.fromiter(map(len, shingles), np.int64, len(shingles)) // 8
    return Ragged(np.frombuffer(b"".join(shingles), np.uint64), sizes)


def _compute_shingle_digests(
    texts_df: DataFrame, width: int, *, with_shingles: bool
) -> DataFrame:
    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            packed = [row.tobytes() for row in sets.rows()]
            digests = [xxhash.xxh3_128_digest(row) if row else None for row in packed]
            columns = {"doc_id": batch["doc_id"], "n_shingles": sets.counts}
            columns["digest"] = pa.array(digests, pa.binary())
            if with_shingles:
                columns["shingles"] = pa.array(packed, pa.binary())
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary"
    return texts_df.mapInArrow(
        compute_digests, f"{schema}, shingles binary" if with_shingles else schema
    )


def _prefilter_candidates(
    texts_df: DataFrame, width: int, scheme: PartEnum, n_buckets: int
) -> DataFrame:
    """Return the ids of documents with enough repeated signatures to possibly have a match.

    Signatures are shuffled as one array per batch and bucket. The bucket replaces their upper 32 bits.
    """

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signatures = scheme.sign(shingle_sets(batch["text"], width))
            doc_ids = batch["doc_id"].to_numpy()
            salted = _salt_hot_signatures(
                signatures.value, xxhash.xxh3_64_intdigest(doc_ids.tobytes())
            )
            bucket_ids = ((salted >> 32) * n_buckets >> 32).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            distinct_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
            columns = {
                "key": salted.astype(np.uint32).view(np.int32),
                "doc_id": doc_ids[signatures.owner],
                "needed": signatures.needed.astype(np.int32),
            }
            offsets = pa.array(counts_to_offsets(bucket_sizes), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in columns.values()
            ]
            yield pa.record_batch(
                [distinct_buckets.astype(np.int32), *list_arrays], ["bucket", *columns]
            )

    def select_repeated_signatures(bucket: pa.Table) -> pa.Table:
        def flatten_column(name: str) -> pa.Array:
            return bucket[name].combine_chunks().flatten()

        order, run_lengths = _runs(flatten_column("key").to_numpy())
        repeated_indices = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
        return pa.table(
            {
                name: flatten_column(name).take(repeated_indices)
                for name in ("doc_id", "needed")
            }
        )

    bucket_schema = "bucket int, key array<int>, doc_id array<long>, needed array<int>"
    return (
        texts_df.mapInArrow(bucket_signatures, bucket_schema)
        .repartitionById(parallelism(texts_df.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(select_repeated_signatures, "doc_id long, needed int")
        .groupBy("doc_id", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("doc_id")
        .distinct()
        .sortWithinPartitions("doc_id")
    )


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``values`` and the run lengths of the sorted values."""
    order = np.argsort(values)
    sorted_values = values[order]
    boundaries = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return order, np.diff(boundaries, prepend=0, append=len(values))


def _salt_hot_signatures(signatures: np.ndarray, salt: int) -> np.ndarray:
    """Reduce skew by salting all but two copies of any signature seen four or more times in a batch.

    Both the salted and unsalted values still repeat, which is all the prefilter checks.
    """
    order, run_lengths = _runs(signatures)
    index_in_run = np.arange(len(signatures)) - np.repeat(
        counts_to_offsets(run_lengths)[:-1], run_lengths
    )
    indices_to_salt = order[
        (index_in_run >= 2) & np.repeat(run_lengths >= 4, run_lengths)
    ]
    signatures[indices_to_salt] = mix64(signatures[indices_to_salt] ^ np.uint64(salt))
    return signatures


def _select_rarest_signatures(nodes_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return a scratch table of each node's rarest shared signatures and its ``centrality``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            sets = unpack_shingle_sets(batch["shingles"].to_pylist())
            row_indices, bands, min_matches, signatures = scheme.sign(sets)
            columns = (
                batch["node"].take(row_indices),
                sets.counts[row_indices],
                bands,
                min_matches,
                signatures.view("i8"),
            )
            yield pa.record_batch(list(columns), column_names)

    column_names = ["node", "n_shingles", "band", "needed", "signature"]
    schema = ", ".join(f"{name} long" for name in column_names)
    postings_df = write_scratch_table(
        nodes_df.select("node", "shingles").mapInArrow(compute_signatures, schema)
    )
    shared_df = write_scratch_table(
        postings_df.groupBy("signature").count().where(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "signature"
    )
    rarest_df = write_scratch_table(
        postings_df.join(shared_df, "signature")
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") >= col("needed"))
        .select("signature", "node", "n_shingles", "centrality")
    )
    release(postings_df, shared_df)
    return rarest_df


def _cells(signatures_df: DataFrame) -> DataFrame:
    central_node = F.max(struct("centrality", "node"))["node"].alias("cell")
    cells_df = signatures_df.groupBy("signature").agg(
        central_node, count("*").alias("n")
    )
    cells_df = write_scratch_table(cells_df.where(col("n") > 1).drop("n"))
    members_df = signatures_df.join(cells_df, "signature").select(
        "cell", "node", "n_shingles"
    )
    members_df = write_scratch_table(members_df.distinct())
    release(signatures_df, cells_df)
    return members_df
