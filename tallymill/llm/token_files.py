"""Compact binary storage for a tokenized corpus, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent take a single byte
in the :mod:`tallymill.llm.varbyte` encoding. A corpus is a folder of numbered shards and a
``manifest`` Parquet table, which is written last. Each shard is self-contained, with this layout:

1. for each document, its control bytes followed by its data bytes;
2. the index, one ``_ENTRY_FORMAT`` record per document;
3. the rank-to-token-id lookup table, as unsigned 32-bit integers;
4. the footer (``_FOOTER_FORMAT``): document count, rank count and magic bytes.

All numbers are little-endian.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallymill.llm import varbyte
from tallymill.llm.batches import slice_batches
from tallymill.llm.columns import sanitize_text
from tallymill.llm.tokens import ENCODE_BYTES, Encoder
from tallymill.runtime import storage
from tallymill.runtime.scratch import (
    release,
    temporary_folder,
    require_empty_location,
    write_scratch_table,
    write_table,
)
from tallymill.runtime.session import parallelism
from tallymill.runtime.tasks import map_partitions

SHARD_TOKENS = 1 << 27
_MAGIC = b"RANKVB01"
_FOOTER_FORMAT = "<QQ8s"
# Index entry: doc_id non-null flag, doc_id, token count, byte length, CRC-32 of the encoded bytes.
_ENTRY_FORMAT = "<?qIII"
_SHARDS_SCHEMA = "shard int, file_name string, n_docs long, n_tokens long"
_BUFFER_BYTES = 1 << 20
_BATCH_DOCS = 512


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    folder: storage.Location,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents into a new corpus at ``folder`` and return its manifest.

    The manifest has ``shard, file_name, n_docs, n_tokens`` and ``start``, the shard's global token
    offset. Shards average ``shard_tokens`` tokens, or fewer if needed to use all cores. Null or
    empty text is stored as just the EOS token. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all stored, ordered by content hash. Other columns are not stored.
    """
    spark = docs.sparkSession
    uri = require_empty_location(spark, folder)
    id_dtype = np.min_scalar_type(encoder.n_ids - 1).newbyteorder("<")
    tokenized = write_scratch_table(_tokenize(docs, encoder, id_dtype))
    frequencies = _count_token_frequencies(tokenized, encoder.n_ids, id_dtype)
    by_rank = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    n_shards = max(parallelism(spark), -(-int(frequencies.sum()) // shard_tokens))

    sort_keys = "doc_id", xxhash64("ids")
    sorted_docs = tokenized.repartitionByRange(
        n_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with temporary_folder(uri, "unfinished") as staging_dir:

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            if first := next(rows, None):
                shard = TaskContext.get().partitionId()
                file_name = f"shard-{shard:06d}.tokens"
                temp_uri = f"{staging_dir}/{uuid.uuid4().hex}"
                records = (
                    (doc_id, np.frombuffer(raw, id_dtype))
                    for doc_id, raw in chain([first], rows)
                )
                counts = _write_shard(temp_uri, records, by_rank)
                storage.rename(temp_uri, f"{uri}/{file_name}")
                yield shard, file_name, *counts

        shards = write_scratch_table(
            map_partitions(sorted_docs, write_partition, _SHARDS_SCHEMA)
        )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = write_table(shards.withColumn("start", start), f"{uri}/manifest")
    release(tokenized, shards)
    return manifest


def read_tokens(spark: SparkSession, folder: storage.Location) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    return _read_corpus(spark, folder, "ids array<int>", lambda ids: ids.astype("i4"))


def read_checksums(spark: SparkSession, folder: storage.Location) -> DataFrame:
    """Decode a corpus like :func:`read_tokens`, but return ``ids_crc32`` instead of ``ids``."""
    return _read_corpus(spark, folder, "ids_crc32 long", zlib.crc32)


def read_shard(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's ``doc_id`` and token ids, raising an error if the shard is corrupt."""
    with storage.open_file(uri) as file:
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0 or not (
            footer := file.read_at(file.size() - footer_offset, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError(f"{uri} is not a whole shard of tokens")
        n_docs, n_ranks, _ = struct.unpack(_FOOTER_FORMAT, footer)
        ranks_offset = footer_offset - 4 * n_ranks
        index_bytes = struct.calcsize(_ENTRY_FORMAT) * n_docs
        by_rank = np.frombuffer(
            file.read_at(footer_offset - ranks_offset, ranks_offset), "<u4"
        )
        index = file.read_at(index_bytes, ranks_offset - index_bytes)
        file.seek(0)
        stream = pa.BufferedInputStream(file, _BUFFER_BYTES)
        for has_id, doc_id, n_tokens, n_bytes, checksum in struct.iter_unpack(
            _ENTRY_FORMAT, index
        ):
            encoded = stream.read(n_bytes)
            if zlib.crc32(encoded) != checksum:
                raise ValueError(f"document {doc_id} in {uri} is damaged")
            yield doc_id if has_id else None, by_rank.take(
                varbyte.decode(encoded, n_tokens)
            )


def _tokenize(docs: DataFrame, encoder: Encoder, id_dtype: np.dtype) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=ENCODE_BYTES):
            ids = [
                row.astype(id_dtype).tobytes()
                for row in encoder.encode(batch["text"]).rows()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize, "doc_id long, ids binary")


def _count_token_frequencies(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype)
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(count_tokens, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _write_shard(
    uri: str, docs: Iterable[tuple[int | None, np.ndarray]], by_rank: np.ndarray
) -> tuple[int, int]:
    """Write one shard and return its document and token counts."""
    id_to_rank = np.zeros(by_rank.max() + 1, "<u4")
    id_to_rank[by_rank] = np.arange(len(by_rank))
    index, n_tokens = bytearray(), 0
    with pa.BufferedOutputStream(storage.create_file(uri), _BUFFER_BYTES) as file:
        for doc_id, ids in docs:
            encoded = varbyte.encode(id_to_rank.take(ids))
            file.write(encoded)
            metadata = len(ids), len(encoded), zlib.crc32(encoded)
            index += struct.pack(
                _ENTRY_FORMAT, doc_id is not None, doc_id or 0, *metadata
            )
            n_tokens += len(ids)
        n_docs = len(index) // struct.calcsize(_ENTRY_FORMAT)
        file.write(index)
        file.write(by_rank.astype("<u4").tobytes())
        file.write(struct.pack(_FOOTER_FORMAT, n_docs, len(by_rank), _MAGIC))
    return n_docs, n_tokens


def _read_corpus(
    spark: SparkSession,
    folder: storage.Location,
    field: str,
    convert: Callable[[np.ndarray], object],
) -> DataFrame:
    uri = storage.qualify_uri(spark, folder)

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, start in shards:
            for doc_id, ids in read_shard(f"{uri}/{file_name}"):
                yield doc_id, start, len(ids), convert(ids)
                start += len(ids)

    reader = spark.read.schema(f"{_SHARDS_SCHEMA}, start long")
    manifest = reader.parquet(storage.escape_glob(f"{uri}/manifest"))
    shards = manifest.repartitionById(parallelism(spark), "shard").select(
        "file_name", "start"
    )
    schema = f"doc_id long, start long, n_tokens long, {field}"
    return map_partitions(shards, read_partition, schema, _BATCH_DOCS)
