"""I-Match fingerprints with randomized lexicons, using only built-in DataFrame functions.

The *lexicon* holds the terms whose inverse document frequency is within a given range, excluding
both stop words and typos. A text's distinct lexicon terms are sorted and hashed (Chowdhury
et al., "Collection statistics for fast duplicate document detection", 2002). As one changed term
would change that hash, random subsets of the lexicon are hashed too (Kołcz et al., "Improved
robustness of signature-based near-replica detection via lexicon randomization", 2004).

Subsets are taken at several scales. Coarse subsets detect near duplicates: texts that differ in
fewer than four lexicon terms match on one of the four quarters. Fine subsets hold only a term or
two even of a long text, so the fraction of matching hashes also measures weaker similarity.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    from_json,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.columns import let, unique_column_name, sanitize_text
from tallymill.runtime.scratch import write_scratch_table

# A scale is the number of leading hash bits that select a term's subset. Up to 16 subsets are hashed.
SCALES = (0, 2, 4, 6, 8, 10)
_SUBSETS_PER_SCALE = 16
_HASH_DIGITS = 12
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# These two settings keep most terms out of the shuffle and do not affect results.
_MAX_INLINE_STOP_TERMS = 512
_MAX_BROADCAST_TERMS = 1 << 22


class Lexicon(NamedTuple):
    """An I-Match lexicon, with terms identified by their 64-bit hashes."""

    terms: DataFrame  # term, df (document frequency)
    frequent_df: (
        int  # at most _MAX_BROADCAST_TERMS terms have a document frequency above this
    )
    stop_terms: list[
        int
    ]  # the most frequent of the terms above the maximum document frequency


def build_lexicon(
    docs_df: DataFrame, idf_range: tuple[float, float] = (0.2, 0.9)
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` with ``log(N / df) / log(N)`` within ``idf_range``.

    Terms are lowercased runs of letters and digits. ``N`` is the row count, including duplicates.
    """
    n_docs = docs_df.count()
    max_doc_freq, min_doc_freq = (n_docs ** (1 - idf) for idf in idf_range)
    postings_df = docs_df.select(explode(_term_hashes(sanitize_text())).alias("term"))
    term_counts_df = postings_df.groupBy("term").agg(count("*").alias("df"))
    candidate_terms_df = write_scratch_table(
        term_counts_df.where(col("df") >= min_doc_freq)
    )

    stop_terms_df = candidate_terms_df.where(col("df") > max_doc_freq).orderBy(
        desc("df"), "term"
    )
    terms_df = candidate_terms_df.where(col("df") <= max_doc_freq)
    n_postings = terms_df.agg(F.sum("df")).first()[0] or 0
    return Lexicon(
        terms_df,
        math.floor(n_postings / _MAX_BROADCAST_TERMS),
        [row.term for row in stop_terms_df.take(_MAX_INLINE_STOP_TERMS)],
    )


def add_fingerprints(
    docs_df: DataFrame,
    lexicon: Lexicon,
    scales: Sequence[int] = SCALES,
    min_terms: int = 5,
) -> DataFrame:
    """Add a ``fingerprint`` column with one hash per lexicon subset that has terms in the text.

    Hashes are joined by ``-``, with the full-lexicon hash first. To keep short texts from
    colliding, a text with fewer than ``min_terms`` lexicon terms falls back to all its terms, and
    one with no terms falls back to its characters. Identical texts get identical fingerprints, even
    with duplicate ids. Rows with a null id get a null fingerprint. The lexicon may have been built
    from a different corpus.
    """
    stop_terms = from_json(lit(str(lexicon.stop_terms)), "array<long>")
    is_frequent = col("df") > lexicon.frequent_df
    # Few of a text's terms are out of vocabulary (OOV), so collect those instead of lexicon terms.
    oov_col = unique_column_name(docs_df, "outside")
    candidate_terms = explode(
        array_except(_term_hashes(sanitize_text()), stop_terms)
    ).alias("term")
    oov_terms_df = (
        docs_df.select("doc_id", candidate_terms)
        .join(
            broadcast(lexicon.terms.where(is_frequent).select("term")), "term", "anti"
        )
        .join(lexicon.terms.where(~is_frequent), "term", "anti")
        .where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(collect_set("term").alias(oov_col))
    )

    def select_terms(terms: Column) -> Column:
        lexicon_terms = array_except(
            terms, concat(stop_terms, coalesce(oov_col, array()))
        )
        fallback = when(size(terms) > 0, terms).otherwise(
            array(xxhash64(sanitize_text()))
        )
        return let(
            lexicon_terms,
            lambda matched: when(size(matched) >= min_terms, matched).otherwise(
                fallback
            ),
        )

    def build_fingerprint(terms: Column) -> Column:
        return array_join(
            concat(*(_subset_hashes(terms, scale) for scale in scales)), "-"
        )

    fingerprint = let(
        sort_array(let(_term_hashes(sanitize_text()), select_terms)), build_fingerprint
    )
    return (
        docs_df.join(oov_terms_df, "doc_id", "left")
        .withColumn("fingerprint", when(col("doc_id").isNotNull(), fingerprint))
        .drop(oov_col)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two fingerprints' hashes, from 0 to 1."""
    left_hashes = split(left, "-")
    right_hashes = split(right, "-")
    return (
        2
        * size(array_intersect(left_hashes, right_hashes))
        / (size(left_hashes) + size(right_hashes))
    )


def _term_hashes(text: Column) -> Column:
    tokens = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(tokens, lambda term: xxhash64(term)))


def _subset_hashes(terms: Column, scale: int) -> Column:
    """Hash each subset at the given scale. ``terms`` is sorted, so each subset is contiguous."""

    def get_subset_id(term: Column) -> Column:
        return shiftrightunsigned(term, 64 - scale) if scale else lit(0)

    def hash_subsets(sorted_terms: Column) -> Column:
        def hash_slice(start: Column, end: Column) -> Column:
            subset_terms = F.slice(
                sorted_terms, start, coalesce(end, size(sorted_terms) + 1) - start
            )
            hex_digest = lpad(F.hex(xxhash64(subset_terms, lit(scale))), 16, "0")
            return lower(F.left(hex_digest, lit(_HASH_DIGITS)))

        def find_start_positions(subset_ids: Column) -> Column:
            distinct_ids = array_distinct(subset_ids)
            return transform(
                distinct_ids,
                lambda subset_id: array_position(subset_ids, subset_id).cast("int"),
            )

        start_positions = let(
            transform(sorted_terms, get_subset_id), find_start_positions
        )
        return let(
            start_positions,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, _SUBSETS_PER_SCALE), hash_slice
            ),
        )

    if 1 << scale > _SUBSETS_PER_SCALE:
        # Use subsets 16 to 31 so that the fine scales do not share any terms.
        subset_range = _SUBSETS_PER_SCALE, 2 * _SUBSETS_PER_SCALE - 1
        terms = F.filter(terms, lambda term: get_subset_id(term).between(*subset_range))
    return let(terms, hash_subsets)
