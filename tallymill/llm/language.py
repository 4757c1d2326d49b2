"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash
functions and are interleaved so that each cell holds one bit per language. ANDing an n-gram's cells
therefore tests membership in *all* languages at once. A text's hits are counted per language and
corrected for that filter's false positive rate; the language with the highest hit rate is chosen.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from tallymill.llm.batches import (
    SLICE_BYTES,
    Ragged,
    letter_ngrams,
    mix64,
    slices,
    slice_batches,
    split_words,
)
from tallymill.llm.columns import sanitize_text, expand_struct
from tallymill.runtime.scratch import release, write_scratch_table, write_table
from tallymill.runtime.storage import Location, qualify_uri, escape_glob

UNDETERMINED = "und"
_N_PROBES = 3
# Matches ASCII words that look like identifiers, numbers, email addresses or URLs.
_CODE_PATTERN = "[0-9@]|://"
_FILTERS_SCHEMA = "lang string, bits binary, longest long"


@dataclass(frozen=True)
class LanguageFilters:
    """``cells[position]`` is a row of bytes with one bit per language, lowest bit first."""

    languages: tuple[str, ...]
    cells: np.ndarray
    longest: int

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        fill_ratios = [
            _get_language_bit(self.cells, i).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _N_PROBES

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that may contain each hashed n-gram."""
        probed_cells = (
            self.cells.take(pos, axis=0)
            for pos in _probe_positions(ngrams, len(self.cells))
        )
        return reduce(np.bitwise_and, probed_cells)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the corrected hit rate per language and text, or NaN for texts without n-grams."""
        vocab, text_word_ids = split_words(texts)
        # One row of hit counts per language, plus a final row for the total n-gram count.
        counts_by_word = np.zeros((len(self.languages) + 1, len(vocab)), np.int32)
        for word_ids, ngrams in letter_ngrams(vocab, self.longest):
            if len(word_ids):
                masks = self.masks(ngrams)
                starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
                for i, hits in enumerate(counts_by_word[:-1]):
                    hits[word_ids[starts]] += np.add.reduceat(
                        _get_language_bit(masks, i), starts, dtype=np.int32
                    )
                counts_by_word[-1, word_ids[starts]] += np.diff(
                    starts, append=len(word_ids)
                )

        def sum_by_text(words: Ragged) -> np.ndarray:
            return np.array(
                [
                    Ragged(row[words.values], words.counts).sums()
                    for row in counts_by_word
                ]
            )

        all_counts = sum_by_text(text_word_ids)
        prose_counts = all_counts - sum_by_text(
            text_word_ids.where(_is_code(vocab)[text_word_ids.values])
        )
        counts = np.where(prose_counts[-1] > 0, prose_counts, all_counts)
        hit_rates = counts[:-1] / np.where(counts[-1] > 0, counts[-1], np.nan)
        fp_rates = self.false_positive_rates[:, None]
        return (hit_rates - fp_rates) / (1 - fp_rates)

    def decide(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's language and score. Ties go to the language that sorts first."""
        hit_rates = np.nan_to_num(self.shares(texts), nan=-np.inf)
        fallback_scores = np.full(len(texts), np.finfo(float).min)
        hit_rates = np.vstack([hit_rates, fallback_scores])
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            hit_rates.argmax(axis=0)
        )
        scores = pa.array(hit_rates.max(axis=0).clip(0, 1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_filters(
    labelled_df: DataFrame,
    *,
    longest: int = 5,
    min_rate: float = 2e-6,
    min_contrast: float = 0.25,
    bits_per_ngram: int = 8,
) -> LanguageFilters:
    """Train the filters on every ``text`` with a non-null ``lang``.

    An n-gram of up to ``longest`` characters is added to a language's filter if its relative
    frequency in that language is at least ``min_rate``, and at least ``min_contrast`` times its
    highest relative frequency in any language. The second threshold excludes quotations and label
    noise. The first allows at most ``1 / min_rate`` n-grams per language, which bounds the filter
    size regardless of corpus size.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=2 * SLICE_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = _count_ngrams(texts, longest)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "ngram": ngrams.view(np.int64),
                        "n": counts,
                    }
                )

    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_counts_df = texts_df.mapInArrow(
        count_partition_ngrams, "lang string, ngram long, n long"
    )
    counts_df = write_scratch_table(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals_df = write_scratch_table(
        counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    )
    selected_ngrams_df = write_scratch_table(
        counts_df.join(totals_df, "lang")
        .withColumn("rate", col("n") / col("total"))
        .where(col("rate") >= min_rate)
        .withColumn("best", F.max("rate").over(Window.partitionBy("ngram")))
        .where(col("rate") >= min_contrast * col("best"))
        .select("lang", "ngram")
    )
    max_ngram_count = (
        selected_ngrams_df.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    )
    n_cells = max(
        1 << (max(bits_per_ngram, _N_PROBES) * max_ngram_count).bit_length(), 8
    )
    filters = _interleave_filters(_build_filters(selected_ngrams_df, n_cells, longest))
    release(counts_df, totals_df, selected_ngrams_df)
    return filters


def save_language_filters(
    spark: SparkSession, filters: LanguageFilters, location: Location
) -> None:
    """Write the filters to a new Parquet table with one row per language."""
    rows = [
        (
            lang,
            np.packbits(_get_language_bit(filters.cells, i)).tobytes(),
            filters.longest,
        )
        for i, lang in enumerate(filters.languages)
    ]
    write_table(spark.createDataFrame(rows, _FILTERS_SCHEMA), location)


def load_language_filters(spark: SparkSession, location: Location) -> LanguageFilters:
    """Load filters written by :func:`save_language_filters` to classify an unlabelled corpus."""
    uri = escape_glob(qualify_uri(spark, location))
    return _interleave_filters(spark.read.schema(_FILTERS_SCHEMA).parquet(uri))


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using the full text and no other columns.

    The score is the fraction of the text's n-grams that are characteristic of that language.
    Identifiers, email addresses and URLs are language-neutral, so they are ignored unless the text
    has no other letters. A text without letters is labelled ``und`` with score 0, as is every text
    if the filters contain no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [filters.decide(texts[row_slice]) for row_slice in slices(texts)]
        )

    return expand_struct(docs_df, predict_language(sanitize_text()))


def filter_by_language_score(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.7
) -> DataFrame:
    """Return the documents that score at least ``min_score`` in a trained language, unchanged.

    Texts in other languages, and even mixtures of two, score below the default threshold.
    """
    scored_df = identify_languages(
        docs_df.select("text", struct("*").alias("row")), filters
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.where(is_accepted).select("row.*")


def _is_code(words: pa.Array) -> np.ndarray:
    """Flag words that look like identifiers, numbers, email addresses or URLs.

    Only ASCII words qualify: in a script without spaces, a word can be a whole paragraph.
    """
    matches_pattern = pc.match_substring_regex(words, _CODE_PATTERN)
    return pc.and_(matches_pattern, pc.string_is_ascii(words)).to_numpy(
        zero_copy_only=False
    )


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[:, lang_index // 8] >> lang_index % 8 & 1


def _probe_positions(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    """Return each n-gram's cell indices by double hashing. ``n_cells`` must be a power of two."""
    hashes = mix64(ngrams)
    start = hashes.astype(np.uint32)
    stride = (hashes >> 32).astype(np.uint32) | 1
    return ((start + probe * stride) & (n_cells - 1) for probe in range(_N_PROBES))


def _count_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their counts. An n-gram may appear more than once."""
    vocab, text_word_ids = split_words(texts)
    word_counts = np.bincount(text_word_ids.values, minlength=len(vocab))
    hashes, counts = [], []
    for word_ids, ngrams in letter_ngrams(vocab, max_ngram_length):
        encoded = pa.array(ngrams).dictionary_encode()
        hashes.append(encoded.dictionary.to_numpy())
        counts.append(np.bincount(encoded.indices.to_numpy(), word_counts[word_ids]))
    return np.concatenate(hashes), np.concatenate(counts).astype(np.int64)


def _build_filters(
    ngrams_df: DataFrame, n_cells: int, max_ngram_length: int
) -> DataFrame:
    """Build the Bloom filters on the executors, returning one row per language."""

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_cells, bool)
        for positions in _probe_positions(
            ngrams["ngram"].to_numpy().view(np.uint64), n_cells
        ):
            bits[positions] = True
        packed = np.packbits(bits).tobytes()
        return pa.table(
            {
                "lang": ngrams["lang"][:1],
                "bits": [packed],
                "longest": [max_ngram_length],
            }
        )

    return ngrams_df.groupBy("lang").applyInArrow(build_bloom_filter, _FILTERS_SCHEMA)


def _interleave_filters(filters_df: DataFrame) -> LanguageFilters:
    """Collect the per-language filters and interleave them, one bit per language in each cell."""
    rows = sorted(filters_df.collect())
    n_cells, max_ngram_length = (
        (8 * len(rows[0].bits), rows[0].longest) if rows else (1, 1)
    )
    cells = np.zeros((n_cells, -(-len(rows) // 8)), np.uint8)
    for i, row in enumerate(rows):
        cells[:, i // 8] |= np.unpackbits(np.frombuffer(row.bits, np.uint8)) << i % 8
    return LanguageFilters(tuple(row.lang for row in rows), cells, max_ngram_length)
