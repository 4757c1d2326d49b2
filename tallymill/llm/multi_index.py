"""Binary vector encoding and multi-index hash search within a single shard.

Codes are the signs of rotated vectors, with rotations learned by iterative quantization (Gong and
Lazebnik, 2011). A code is split into substrings that each get a hash table (Norouzi, Punjani and
Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014). By the pigeonhole
principle, a code within ``n_tables * f + t`` bits of a query is within ``f`` bits of it in one of
the first ``t + 1`` substrings, or within ``f - 1`` in one of the others.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.batches import counts_to_offsets, concat_ranges

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes.

    ``planes`` has one column per bit. Substrings have ``width`` bits, at most 16.
    """

    planes: np.ndarray
    width: int

    @classmethod
    def learn(cls, sample: np.ndarray, n_tables: int, width: int, seed: int) -> "Coder":
        """Fit enough independent rotations to produce ``n_tables * width`` bits."""
        n_bits, n_dims = n_tables * width, sample.shape[1]
        normalized = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centred = normalized - normalized.sum(axis=0) / max(len(normalized), 1)
        rng, rotations = np.random.default_rng(seed), []
        for bit_offset in range(0, n_bits, n_dims):
            rotation = np.linalg.qr(
                rng.normal(size=(n_dims, min(n_dims, n_bits - bit_offset)))
            ).Q
            for _ in range(_ROTATION_STEPS):
                # Adding the current rotation preserves directions that the sample does not span.
                cross_covariance = centred.T @ np.sign(centred @ rotation) + rotation
                u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
                rotation = u @ vt
            rotations.append(rotation)
        return cls(np.hstack(rotations), width)

    @property
    def n_bits(self) -> int:
        return self.planes.shape[1]

    @property
    def n_tables(self) -> int:
        return self.n_bits // self.width

    @cached_property
    def flips(self) -> list[np.ndarray]:
        """All XOR masks for a substring, grouped by the number of bits they flip."""
        masks = np.arange(1 << self.width)
        return [masks[np.bitwise_count(masks) == n] for n in range(self.width + 1)]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of code substrings."""
        bits = (vectors @ self.planes > 0).reshape(
            len(vectors), self.n_tables, self.width
        )
        return (bits @ (1 << np.arange(self.width))).astype(np.uint16)

    def radius(self, cosine: float, margin: float) -> int:
        """Return a Hamming radius ``margin`` standard deviations above the mean for ``cosine``."""
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        mean = self.n_bits * flip_prob
        return min(
            math.ceil(mean + margin * math.sqrt(mean * (1 - flip_prob))), self.n_bits
        )


class Shard:
    """Multi-index hash tables over one shard of encoded vectors."""

    def __init__(
        self, coder: Coder, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray
    ):
        self.coder = coder
        self.ids = ids
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.words = _to_uint64_words(codes)
        # All hash tables share one bucket array, each occupying its own range.
        self.first_slots = np.arange(coder.n_tables) << coder.width
        buckets = (codes + self.first_slots).ravel()
        self.sizes = np.bincount(buckets, minlength=coder.n_tables << coder.width)
        self.starts = counts_to_offsets(self.sizes)
        self.entries = np.argsort(buckets, kind="stable") // coder.n_tables

    def probe(self, code: np.ndarray, n_flips: int, radius: int) -> np.ndarray:
        """Return the indices of rows with a substring exactly ``n_flips`` bits from the query's.

        Only the tables needed to cover ``radius`` are probed.
        """
        tables = slice(max(radius + 1 - n_flips * self.coder.n_tables, 0))
        buckets = (
            (code + self.first_slots)[tables, None] ^ self.coder.flips[n_flips]
        ).ravel()
        return self.entries.take(
            concat_ranges(self.starts.take(buckets), self.sizes.take(buckets))
        )

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        code: np.ndarray,
        k: int,
        margin: float,
        radius: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` rows, excluding ``query_id``.

        The search expands in bands of Hamming distance up to ``radius``. Candidates in each band
        are reranked by exact cosine similarity, and the current ``k``-th best shrinks the radius.
        """
        n_tables = self.coder.n_tables
        query_words = _to_uint64_words(code[None])
        query_norm = math.sqrt((vector * vector).sum())
        distances = np.full(len(self.ids), -1)
        best_ids = self.ids[:0]
        best_scores = self.norms[:0]
        for n_flips in range(self.coder.width + 1):
            min_distance = n_flips * n_tables
            if min_distance > radius:
                break
            is_hit = np.zeros(len(self.ids), bool)
            is_hit[self.probe(code, n_flips, radius)] = True
            new_hits = np.flatnonzero(is_hit & (distances < 0))
            distances[new_hits] = np.bitwise_count(
                self.words.take(new_hits, axis=1) ^ query_words
            ).sum(axis=0)

            max_distance = min(radius, min_distance + n_tables - 1)
            candidates = np.flatnonzero(
                (distances >= min_distance) & (distances <= max_distance)
            )
            candidates = candidates[self.ids[candidates] != query_id]
            cosines = (self.vectors[candidates] * vector).sum(axis=1) / (
                self.norms[candidates] * query_norm
            )
            ids = np.append(best_ids, self.ids[candidates])
            scores = np.append(best_scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            best_ids, best_scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                radius = min(radius, self.coder.radius(best_scores[-1], margin))
        return best_ids, best_scores


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack each code into a column of 64-bit words for computing Hamming distances."""
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64).T.copy()
