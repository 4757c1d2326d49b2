"""Tests for the built-in corpus queries on sample and empty tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.tables import SCHEMAS
from tallymill.runtime.tasks import to_struct_type
from tests.llm.support import (
    assert_gapless,
    pattern_spans,
    compute_recall,
    token_ids,
    split_words,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def docs(tables):
    return pq.read_table(tables / "documents.parquet").sort_by("doc_id").to_pylist()


def result(query, spark, tables):
    return sorted(query(spark, str(tables)).collect())


def assign_fold(doc, n_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.similar_document_groups, queries.SIMILAR_DOCUMENT_GROUPS_SQL),
        (queries.page_verdicts, queries.PAGE_VERDICTS_SQL),
    ],
    ids=["groups", "verdicts"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        assert result(query, spark, tables) == sorted(connection.sql(sql).fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, tables, docs):
    predictions = result(queries.document_languages, spark, tables)
    assert [row.held_out for row in predictions] == [
        assign_fold(doc, 3) == 1 for doc in docs
    ]
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row.held_out
    ]
    assert np.mean(correct) >= 0.98


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    tables = data_root / "sf0.1"
    labels = pq.read_table(tables / "labels.parquet").to_pylist()
    predictions = {
        row.doc_id: row for row in result(queries.document_toxicity, spark, tables)
    }
    assert all(
        predictions[label["doc_id"]].held_out == (assign_fold(label, 5) == 0)
        for label in labels
    )
    held_out = (label for label in labels if assign_fold(label, 5) == 0)
    confusion_matrix = Counter(
        (label["toxic"], predictions[label["doc_id"]].predicted) for label in held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_document_secrets_match_reference_spans(spark, tables, docs):
    for row, doc in zip(
        result(queries.document_secrets, spark, tables), docs, strict=True
    ):
        spans = pattern_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_nearest_embeddings_recall(spark, tables):
    embeddings = pq.read_table(tables / "embeddings.parquet").sort_by("vec_id")
    neighbors = result(queries.nearest_embeddings, spark, tables)
    assert (
        compute_recall(neighbors, np.array(embeddings["embedding"].to_pylist()), 50, 5)
        >= 0.95
    )


def test_packing_and_token_files(spark, tables, docs):
    ids = token_ids([doc["text"] for doc in docs], queries.TOKENIZER, 2)
    offsets = accumulate(map(len, ids), initial=0)
    assert result(queries.stored_token_checksums, spark, tables) == [
        (
            doc["doc_id"],
            offset,
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, "<u4")),
        )
        for doc, offset, doc_tokens in zip(docs, offsets, ids)
    ]
    sequence_lengths = assert_gapless(
        result(queries.packed_documents, spark, tables), 2048
    )
    assert sequence_lengths.total() == sum(map(len, ids))
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_source_mix_meets_target_sizes(spark, tables, docs):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights, targets = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            break
        targets |= {source: 2 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    targets |= {
        source: budget_per_weight * weight for source, weight in weights.items()
    }

    for row, doc in zip(result(queries.source_mix, spark, tables), docs, strict=True):
        assert (row.size, row.source_size) == (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[doc["source"]] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        empty_table = to_arrow_schema(to_struct_type(schema)).empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    all_queries = (
        queries.document_languages,
        queries.document_secrets,
        queries.nearest_embeddings,
        queries.similar_document_groups,
        queries.packed_documents,
        queries.stored_token_checksums,
        queries.document_toxicity,
        queries.source_mix,
        queries.page_verdicts,
        corpus_pipeline.run,
    )
    with ThreadPoolExecutor() as pool:
        assert not any(
            pool.map(lambda query: result(query, spark, tmp_path), all_queries)
        )
