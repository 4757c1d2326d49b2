"""Packing documents into as few fixed-length training sequences as possible.

Chunks of equal length are interchangeable, so the packing is planned on a *histogram* of lengths.
It has at most ``capacity`` entries regardless of corpus size, and the plan is as good as one built
from the individual chunks. Chunks are then numbered within each length, in parallel even if the
lengths are skewed, and a chunk's row number determines its slot in the plan.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.llm.batches import slice_batches
from tallymill.llm.columns import sanitize_text
from tallymill.llm.packing_plan import Layout, plan_layouts
from tallymill.llm.tokens import ENCODE_BYTES, Encoder
from tallymill.operators.ordering import add_row_numbers
from tallymill.runtime.scratch import write_scratch_table
from tallymill.runtime.tasks import to_struct_type, rows_to_batches

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first long, last long, times long, first_sequence long, first_offset long"


def chunk_documents(
    docs_df: DataFrame, encoder: Encoder, capacity: int, *, with_ids: bool = True
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` offset in the
    document, its ``length``, the ``ids_crc32`` checksum of its token ids as little-endian 32-bit
    integers and, if ``with_ids`` is true, the ``ids`` (not needed for planning). A null or empty
    text yields one chunk containing the end token. Duplicate rows are each chunked separately.
    Other columns are dropped.
    """
    schema = to_struct_type(
        f"{_CHUNKS_SCHEMA}, ids array<int>" if with_ids else _CHUNKS_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, max_bytes=ENCODE_BYTES):
            encoded = encoder.encode(batch["text"]).rows()
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
                    chunk = token_ids[start : start + capacity]
                    row = doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)
                    yield (*row, chunk.astype("i4")) if with_ids else row

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        lambda batches: rows_to_batches(generate_chunks(batches), arrow_schema, 256),
        schema,
    )


def pack_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to rows with ``doc_id, piece, length``.

    Each sequence holds at most ``capacity`` tokens, with its chunks contiguous from offset 0.
    Chunks of equal length are assigned in id order, so the result is deterministic. Lengths that
    are null or outside 1 to ``capacity`` raise ``ValueError``. Other columns, such as the token
    ids, are materialized once and shuffled at most once.
    """
    nested_df = chunks_df.select(col("length").cast("long"), struct("*").alias("row"))
    staged_df = write_scratch_table(
        nested_df.withColumn("row_no", monotonically_increasing_id())
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces are not between 1 and {capacity} tokens long"
        )
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(counts, capacity)), _SLOTS_SCHEMA
    )

    keys_df = staged_df.select("length", "row.doc_id", "row.piece", "row_no")
    numbered_df = add_row_numbers(keys_df, ["length"], ["doc_id", "piece", "row_no"])
    # Safe to broadcast: the plan's size depends only on the capacity.
    candidates_df = numbered_df.join(broadcast(slots_df), "length")
    assigned_df = candidates_df.where(
        col("place").between(col("first"), col("last"))
    ).drop("length")
    slot_index = col("place") - col("first")
    passthrough_cols = [
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return staged_df.join(assigned_df, "row_no").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        (col("first_sequence") + call_function("div", slot_index, "times")).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("times") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence with ``ids, doc_ids, offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Map ranges of chunk row numbers to sequences and offsets, one row per layout and length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, n_sequences in layouts:
        offset = 0
        for length, n_chunks in lengths.items():
            first_row = assigned_counts[length] + 1
            assigned_counts[length] += n_chunks * n_sequences
            rows.append(
                (
                    length,
                    first_row,
                    assigned_counts[length],
                    n_chunks,
                    first_sequence,
                    offset,
                )
            )
            offset += n_chunks * length
        first_sequence += n_sequences
    schema = to_arrow_schema(to_struct_type(_SLOTS_SCHEMA))
    return pa.Table.from_batches(rows_to_batches(rows, schema), schema)
