"""Shingle sets and their PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006. Set sizes are
bucketed into *bands*. If the smaller of two similar sets is in a band, their Hamming distance is at
most ``k``, where ``k`` depends only on the band. For each band, the shingle hash space is
partitioned into *groups*, and each group into *parts*. A signature is the hash of a set's shingles
in a subset of one group's parts, and all subsets that omit a fixed number of parts are enumerated.
Differing shingles can change only a bounded number of signatures, so similar sets share the rest.

The scheme uses more groups than are required to guarantee one shared signature. Each set therefore
has a minimum signature overlap (``needed``), which lets the join skip its most frequent signatures
without missing any pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.batches import (
    Ragged,
    counts_to_offsets,
    extend_hash,
    mix64,
    split_words,
)

_MIN_BAND_RATIO = Fraction(5, 4)
_MIN_GROUPS = 16
_MAX_SET_SIZE = 1 << 31


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one but fewer
    than ``width`` words produces a single shingle.
    """
    vocab, words = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    word_hashes = np.append(vocab_hashes[words.values], np.zeros(width, np.uint64))
    n_words = len(words.values)
    n_remaining = np.repeat(
        counts_to_offsets(words.counts)[1:], words.counts
    ) - np.arange(n_words)

    shingles = np.zeros(n_words, np.uint64)
    for i in range(width):
        shingles = extend_hash(
            shingles, word_hashes[i : i + n_words] * (n_remaining > i)
        )
    is_complete = n_remaining >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    sets = Ragged(mix64(shingles), words.counts).where(is_complete)
    for row in sets.rows():
        row.sort()
    is_new = np.ones(len(sets.values) + 1, bool)
    is_new[1:-1] = sets.values[1:] != sets.values[:-1]
    is_new[counts_to_offsets(sets.counts)] = True
    return sets.where(is_new[:-1])


class Signatures(NamedTuple):
    """Parallel arrays of set index, band, minimum overlap in that band and signature hash."""

    owner: np.ndarray
    band: np.ndarray
    needed: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard ``threshold``. The other settings affect only performance.

    Each group has ``n_parts`` parts, of which a signature omits ``n_omitted``. ``surplus`` is a
    multiplier on the number of groups required to guarantee one shared signature.
    """

    threshold: Fraction
    n_parts: int = 3
    n_omitted: int = 1
    surplus: float = 1.4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 <= self.n_omitted <= self.n_parts - 2:
            raise ValueError("a signature must cover at least two parts")

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        ratio = max(1 / self.threshold, _MIN_BAND_RATIO)
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int((upper_bounds[-1] + 1) * ratio))
        return np.array(upper_bounds)

    def sign(self, sets: Ragged) -> Signatures:
        """Compute each non-empty set's signatures for its band and its smallest possible match's."""
        min_match_sizes = -(
            -sets.counts * self.threshold.numerator // self.threshold.denominator
        )
        own_band, lower_band = self.band_tops.searchsorted(
            [sets.counts, min_match_sizes]
        )
        signatures = [
            *self._sign_for(sets, own_band, sets.counts > 0),
            *self._sign_for(sets, lower_band, lower_band < own_band),
        ]
        return Signatures(*map(np.concatenate, zip(*signatures, strict=True)))

    def _sign_for(
        self, sets: Ragged, band: np.ndarray, mask: np.ndarray
    ) -> Iterator[Signatures]:
        set_ids = np.flatnonzero(mask)
        band, sizes = band[set_ids], sets.counts[set_ids]
        shingles = sets.values[np.repeat(mask, sets.counts)]
        numerator, denominator = self.threshold.as_integer_ratio()
        max_distance = self.band_tops[band] * (denominator - numerator) // numerator
        target_groups = np.ceil(
            self.surplus * (max_distance + 1) / (self.n_omitted + 1)
        )
        n_groups = np.maximum(target_groups.astype(np.int64), _MIN_GROUPS)

        # Parts are equal-width hash ranges, so a sorted set is already ordered by part.
        n_buckets = n_groups * self.n_parts
        bucket_ids = (shingles >> 33).view(np.int64) * np.repeat(n_buckets, sizes) >> 31
        bucket_ids += np.repeat(counts_to_offsets(n_buckets)[:-1], sizes)
        bucket_counts = np.bincount(bucket_ids, minlength=n_buckets.sum())
        digests = Ragged(shingles, bucket_counts).sums().reshape(-1, self.n_parts)
        occupied = bucket_counts.reshape(-1, self.n_parts) > 0

        # With d differing shingles, a group still shares at least (this - d) non-empty signatures.
        group_overlap = np.minimum(occupied.sum(axis=1), self.n_omitted + 1)
        min_overlap = Ragged(group_overlap, n_groups).sums() - max_distance

        subsets = list(combinations(range(self.n_parts), self.n_parts - self.n_omitted))
        group_to_set = np.repeat(np.arange(len(set_ids)), n_groups)
        salts = mix64(
            (band[:, None] * len(subsets) + np.arange(len(subsets))).view(np.uint64)
        )
        hashes = mix64(digests[:, subsets].sum(axis=2) + salts[group_to_set])
        non_empty = occupied[:, subsets].any(axis=2)
        idx = np.repeat(group_to_set, non_empty.sum(axis=1))
        yield Signatures(
            set_ids[idx], band[idx], np.maximum(min_overlap, 1)[idx], hashes[non_empty]
        )

        # Rarely, sets are concentrated in so few parts that they may match only on empty ones.
        # Emit a single signature to represent all of their empty subsets.
        idx = np.flatnonzero(min_overlap < 1)
        yield Signatures(
            set_ids[idx], band[idx], np.ones_like(idx), mix64(salts[idx, 0])
        )
