import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import token_files, tokens, varbyte
from tallymill.llm.token_files import (
    read_checksums,
    read_shard,
    read_tokens,
    write_tokens,
)
from tallymill.llm.tokens import Encoder, tokenizer_file
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_keyed_documents,
    token_ids,
)
from tests.support import fail_first_attempt

WORD_BPE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, tokenizer_file(WORD_BPE), end_id=2)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(8)
    fragments = [
        *"aSİßéΣ1.,!?;:-' \t\n\x0b\x1c\x85\xa0\u0301\u0958😀",
        "'s",
        "'LL",
        "word",
        " ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = Encoder(spark, tokenizer_file(name), end_id=0)
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
        ]
        actual = [row.tolist() for row in encoder.encode(pa.array(texts)).rows()]
        assert actual == token_ids(texts, name, 0)


def test_encoder_respects_alphabetic_added_token(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_BPE)))
    tokenizer.add_tokens(["qzqz"])
    tokenizer.save(str(tmp_path / "extended.json"))
    actual = Encoder(spark, tmp_path / "extended.json", 0).encode(pa.array(["xqzqzx"]))
    assert actual.values.tolist() == [*tokenizer.encode("xqzqzx").ids, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(encoded, len(values)).tolist() == values


def test_control_bytes_precede_data_bytes():
    encoded = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0B]))
    assert encoded == bytes([0b11_10_01_00, 0, *range(1, 12), 0, 0, 0])


def test_token_files_round_trip_in_doc_id_order(spark, encoder, tmp_path):
    rng = random.Random(9)
    words = support.generate_vocabulary(rng, 2000)
    texts = EDGE_CASE_TEXTS + [
        support.generate_text(rng, words, rng.randrange(200)) for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows = [(None, "no id"), *sorted(rows + rows[-1:])]
    docs = make_keyed_documents(spark, rng.sample(rows, len(rows)))
    manifest = write_tokens(
        support.with_conflicting_columns(docs, "ids"), encoder, tmp_path, 10_000
    )

    all_ids = token_ids([text for _, text in rows], WORD_BPE, 2)
    offsets = np.cumsum([0, *map(len, all_ids)]).tolist()
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, all_ids)
    ]
    assert (
        sorted(read_tokens(spark, tmp_path).collect(), key=lambda row: row.start)
        == expected
    )
    checksums = dict(
        read_checksums(spark, tmp_path).select("start", "ids_crc32").collect()
    )
    assert checksums == {
        offset: zlib.crc32(np.array(ids, "<u4"))
        for offset, ids in zip(offsets, all_ids)
    }
    shard_names = [row.file_name for row in manifest.collect()]
    assert len(shard_names) > 8
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "manifest",
        *sorted(shard_names),
    ]


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, encoder, tmp_path):
    write_tokens(documents(spark, ["elephant " * 40_000]), encoder, tmp_path)
    (shard,) = tmp_path.glob("*.tokens")
    content = shard.read_bytes()
    assert 50_000 < len(content) < 50_100
    for corrupted in (content[:20_000] + b"\x01" + content[20_001:], content[:-1]):
        shard.write_bytes(corrupted)
        with pytest.raises(ValueError, match="damaged|not a whole"):
            list(read_shard(shard.as_uri()))


def test_task_retry_after_write_leaves_no_orphan_files(
    spark, encoder, tmp_path, monkeypatch
):
    def write_then_fail_once(*args, write=token_files._write_shard):
        sizes = write(*args)
        fail_first_attempt()
        return sizes

    monkeypatch.setattr(token_files, "_write_shard", write_then_fail_once)
    manifest = write_tokens(documents(spark, ["a", "b c"]), encoder, tmp_path)
    assert sorted(read_tokens(spark, tmp_path).drop("ids").collect()) == [
        (0, 0, 2),
        (1, 2, 3),
    ]
    assert len(list(tmp_path.iterdir())) == manifest.count() + 1


def test_accepts_empty_corpus_and_rejects_existing_output(spark, encoder, tmp_path):
    assert write_tokens(documents(spark, []), encoder, tmp_path).isEmpty()
    assert read_tokens(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), encoder, tmp_path)
