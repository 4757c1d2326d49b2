import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from tallymill.llm.packing_plan import plan_layouts
from tallymill.llm.tokens import Encoder, tokenizer_file
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, assert_gapless, make_keyed_documents

PIECES_SCHEMA = "doc_id long, piece int, length long"


def n_sequences(counts, capacity):
    return sum(layout.n_sequences for layout in plan_layouts(counts, capacity))


@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 1, 2, 3, 7, 10**12])))
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned = Counter()
    for lengths, repeats in plan_layouts(counts, 40):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= 40
        assigned.update({length: count * repeats for length, count in lengths.items()})
    assert assigned == counts


def test_exact_complement_matching_outperforms_best_fit():
    assert n_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100) == 9


def test_chunks_without_complement_fall_back_to_best_fit():
    assert n_sequences({60: 5, 38: 5, 48: 4}, 101) == 7


@pytest.mark.parametrize("n_pieces", [300, 100_000])
def test_plan_is_within_half_percent_of_lower_bound(n_pieces):
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, n_pieces).astype(int) % 2048 + 1
    )
    assert n_sequences(Counter(lengths.tolist()), 2048) <= math.ceil(
        1.005 * lengths.sum() / 2048
    )


def test_packed_sequences_preserve_document_tokens(spark):
    rng = random.Random(10)
    words = support.generate_vocabulary(rng, 500)
    texts = EDGE_CASE_TEXTS + ["a " * 63, "a " * 64]
    texts += [support.generate_text(rng, words, rng.randrange(60)) for _ in range(100)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    encoder = Encoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=0)
    docs = support.with_conflicting_columns(make_keyed_documents(spark, rows), "length")
    packed_df = pack_sequences(chunk_documents(docs, encoder, 64), 64)
    placements = packed_df.collect()
    sequences = {row[0]: row.ids for row in assemble_sequences(packed_df).collect()}
    assert_gapless(placements, 64)

    expected = Counter()
    all_ids = support.token_ids([text for _, text in rows], "word_bpe_49k.json", 0)
    for (doc_id, _), ids in zip(rows, all_ids):
        expected.update(
            (doc_id, i // 64, i, *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    for row in placements:
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        expected[row.doc_id, row.piece, row.start, *ids] -= 1
    assert not any(expected.values())


def test_packing_is_deterministic_with_skewed_lengths(spark, many_tasks):
    rows = [(i, 0, 30 if i % 3 else 1 + i % 100) for i in range(900)]
    chunks_df = support.with_conflicting_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "place"
    )
    placements = sorted(pack_sequences(chunks_df, 100).collect())
    assert placements == sorted(pack_sequences(chunks_df.repartition(3), 100).collect())
    assert [row[:3] for row in placements] == rows
    assert {row.place for row in placements} == {"theirs"}
    assert_gapless(placements, 100)


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert pack_sequences(spark.createDataFrame([], PIECES_SCHEMA), 10).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            spark.createDataFrame([(1, 0, 11), (2, 0, 0), (3, 0, None)], PIECES_SCHEMA),
            10,
        )
