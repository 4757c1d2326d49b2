"""Feature extraction and counterfactual sentence generation for the toxicity model.

A text's features are its distinct terms, such as ``idiots``, and their stems, such as ``idio*``.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import Ragged, Words, split_words

# Neutral terms for groups of people. Terms in the same tuple can be swapped for each other.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian", "japanese"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def text_features(texts: pa.Array, vocabulary: pa.Array | None = None) -> Words:
    """Extract each text's distinct features, limited to and indexed by ``vocabulary`` if given."""
    terms, term_ids = split_words(texts.cast(pa.string())).resplit(_normalize_terms)
    lengths = pc.utf8_length(terms).to_numpy()
    stems = (pc.utf8_slice_codeunits(terms, 0, length) for length in _STEM_LENGTHS)
    names = pa.concat_arrays(
        [terms, *(pc.binary_join_element_wise(s, "*", "") for s in stems)]
    )
    is_valid = lengths[:, None] >= (1, *_STEM_LENGTHS)
    vocabulary = (
        names.filter(is_valid.T.ravel()).unique() if vocabulary is None else vocabulary
    )
    indices = (
        pc.index_in(names, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(is_valid.T.shape)
        .T
    )
    is_valid &= indices >= 0
    term_features = Ragged(indices[is_valid], is_valid.sum(axis=1))
    matched = term_ids.where(term_features.counts[term_ids.values] > 0)
    return Words(
        vocabulary, _distinct_per_row(_distinct_per_row(matched).through(term_features))
    )


class IdentityTermSwapper:
    """Generates counterfactual sentences by swapping one identity term for another."""

    def __init__(self, groups: Sequence[Sequence[str]]) -> None:
        self._others = {
            term.lower(): [other.lower() for other in group if other != term]
            for group in groups
            for term in group
            if len(group) > 1
        }
        self._mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, self._others))})\b")

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield a (sentence, counterfactual) pair for each distinct identity term in a sentence."""
        terms, term_ids = split_words(texts.cast(pa.string())).resplit(_normalize_terms)
        is_identity = pc.is_in(terms, pa.array(self._others, pa.string()))
        mentions = term_ids.where(
            is_identity.to_numpy(zero_copy_only=False)[term_ids.values]
        )
        for text in texts.filter(mentions.counts > 0).to_pylist():
            for sentence in _SENTENCE_PATTERN.findall(text.lower()):
                for term in sorted(set(self._mention.findall(sentence))):
                    alternatives = self._others[term]
                    replacement = alternatives[
                        zlib.crc32(sentence.encode()) % len(alternatives)
                    ]
                    yield sentence, re.sub(
                        rf"\b{re.escape(term)}\b", replacement, sentence
                    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(words)
    needs_cleanup = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleanup), r"[^\pL\pM\pN]+", " "
    )
    return pc.replace_with_mask(lowercased, needs_cleanup, cleaned)


def _distinct_per_row(rows: Ragged) -> Ragged:
    """Deduplicate each row's values and sort them in ascending order."""
    keys = np.sort(rows.owners() << 32 | rows.values)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return Ragged(
        keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(rows.counts))
    )
