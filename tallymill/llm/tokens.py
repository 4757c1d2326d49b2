"""Encode text as token ids with a pretrained tokenizer from the ``tokenizers`` library.

Most words in a corpus are repeats. If the tokenizer encodes each word independently, each worker
caches token ids per word and tokenizes only cache misses, calling the tokenizer's model directly
for words made only of Latin-1 letters. This is several times faster. Other tokenizers fall back to
encoding full texts. Both paths produce the same ids.
"""

import os
import string
from collections.abc import Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.batches import Ragged, counts_to_offsets, split_words

ENCODE_BYTES = 4 << 20
_REMEMBERED_BYTES = 20 << 20
_TEXTS_PER_CALL = 2048
# Latin-1 letters, which normalization never merges or splits.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?)*#$%&"
# Detect tokenizers that are sensitive to whitespace or neighbouring words: for these texts, their
# full-text and word-by-word encodings differ.
_PROBE_TEXTS = [
    "One  two\tthree,\nfour. It's\r\n5,000 café?! (a.b;c:d)\x0b\x0c x ",
    " camelCase e.g., so",
    _LETTERS,
    *(f"word{mark}" for mark in _PUNCTUATION),
]


def tokenizer_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer broadcast to executors. Only the driver needs access to the tokenizer file.

    The EOS token ``end_id`` is appended to every text. No other special tokens are added.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, end_id: int
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _CachingTokenizer(worker_state["definition"])
        ids = worker_state["tokenizer"].encode(texts.cast(pa.string()))
        return Ragged(
            np.insert(ids.values, counts_to_offsets(ids.counts)[1:], self.end_id),
            ids.counts + 1,
        )


class _CachingTokenizer:
    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            [
                *_PROBE_TEXTS,
                *(f"{token.content} a{token.content}a" for token in added_tokens),
            ]
        )
        self._by_word = all(
            map(np.array_equal, self._whole(probes), self._word_by_word(probes))
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._whole(self._words)

    def _prepared(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(piece for piece, _ in pieces)

    def _whole(self, texts: pa.Array) -> Ragged:
        return _to_ragged(
            encoding.ids
            for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )

    def _plain(self, words: pa.Array) -> Ragged:
        tokenize = self._tokenizer.model.tokenize
        return _to_ragged(
            [token.id for token in tokenize(word.translate(self._spelling))]
            for word in words.to_numpy(zero_copy_only=False)
        )

    def _word_by_word(self, texts: pa.Array) -> Ragged:
        words = split_words(texts)
        distinct_parts, parts = split_words(_detach_punctuation(words.distinct))
        cache_indices = Ragged(
            self._remember(distinct_parts)[parts.values], parts.counts
        )
        return words.per_text.through(cache_indices.through(self._ids))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = (
            pc.binary_length(pc.utf8_ltrim(words.take(misses), _LETTERS)).to_numpy()
            == 0
        )
        for indices, encode in (
            (misses[is_alpha], self._plain),
            (misses[~is_alpha], self._whole),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.take(indices)
            ids = Ragged(
                *map(np.concatenate, zip(self._ids, encode(new_words), strict=True))
            )
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return cache_indices


def _to_ragged(rows: Iterable[list[int]]) -> Ragged:
    values, counts = [], []
    for row in rows:
        values += row
        counts.append(len(row))
    return Ragged(np.array(values, "<u4"), np.array(counts, np.int32))


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Split off trailing punctuation so ``word,`` and ``word.`` reuse the cached ``word`` ids."""
    ends_with_punct = pc.is_in(
        pc.utf8_slice_codeunits(words, -1), pa.array(list(_PUNCTUATION))
    )
    pattern = f"([{_LETTERS}])([{_PUNCTUATION}]+)$"
    detached = pc.replace_substring_regex(
        words.filter(ends_with_punct), pattern, r"\1 \2"
    )
    return pc.replace_with_mask(words, ends_with_punct, detached)
