"""Vectorized text processing on Arrow batches.

Texts are processed in slices of a few megabytes, and each distinct word only once per slice.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WINDOW_CHARS = 1 << 18
_SPACE = ord(" ")


class Ragged(NamedTuple):
    """A ragged array: variable-length rows stored contiguously in one flat array."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:end]
            for start, end in pairwise(counts_to_offsets(self.counts).tolist())
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers."""
        return np.diff(counts_to_offsets(self.values)[counts_to_offsets(self.counts)])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask."""
        return Ragged(self.values[mask], Ragged(mask, self.counts).sums())

    def through(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        lengths = lookup.counts[self.values]
        indices = concat_ranges(counts_to_offsets(lookup.counts)[self.values], lengths)
        return Ragged(lookup.values[indices], Ragged(lengths, self.counts).sums())


class Words(NamedTuple):
    """Dictionary-encoded texts: the distinct words, and each text's sequence of word indices."""

    distinct: pa.Array
    per_text: Ragged

    def resplit(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply ``transform`` to each distinct word and split on any whitespace it introduces."""
        parts = split_words(transform(self.distinct))
        return Words(parts.distinct, self.per_text.through(parts.per_text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    totals = np.cumsum(counts)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each sequence's polynomial hash with one more item."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + items


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a non-null column into slices of about ``max_bytes``, keeping each text whole."""
    slice_ids = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into slices based on the byte size of ``column``."""
    release_unused_memory()
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch[column], max_bytes)
    )
    release_unused_memory()


def release_unused_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and NumPy each retain memory they have allocated, so their peak usage would otherwise
    add up in a worker that is reused across stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    per_text = Ragged(
        encoded.indices.to_numpy(), pc.list_value_length(word_lists).to_numpy()
    )
    empty_word_index = pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary, per_text.where(per_text.values != empty_word_index)
    )


def letter_ngrams(
    words: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for character n-grams of up to ``max_n`` characters.

    Words are lowercased. Word boundaries, and characters other than letters and combining marks,
    are treated as spaces. An n-gram must contain a letter and may have spaces only at its ends.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    code_points = np.frombuffer((joined + " " * max_n).encode("utf-32-le"), "<u4")
    word_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    for start in range(0, len(word_ids), _WINDOW_CHARS):
        window_word_ids = word_ids[start : start + _WINDOW_CHARS]
        window, is_letter = _mask_non_letters(
            code_points[start : start + len(window_word_ids) + max_n]
        )
        hashes = np.zeros(len(window_word_ids), np.uint64)
        has_letter = np.zeros(len(window_word_ids), bool)
        no_inner_space = np.ones(len(window_word_ids), bool)
        for offset in range(max_n):
            shifted = slice(offset, offset + len(window_word_ids))
            hashes = extend_hash(hashes, window[shifted])
            has_letter |= is_letter[shifted]
            is_valid = has_letter & no_inner_space
            yield window_word_ids[is_valid], hashes[is_valid]
            if offset:
                no_inner_space &= window[shifted] != _SPACE


def _mask_non_letters(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace all but letters and marks with spaces; return the code points and a letter mask."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    category_lookup[distinct_code_points] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in distinct_code_points
    ]
    categories = category_lookup[code_points]
    is_letter = categories == ord("L")
    return (
        np.where(is_letter | (categories == ord("M")), code_points, _SPACE),
        is_letter,
    )
