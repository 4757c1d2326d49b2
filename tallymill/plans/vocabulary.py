"""Vocabulary analysis and search queries over the ``text_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analysis import phrases, search, vocabulary
from tallymill.analysis.text_search import SearchIndex
from tallymill.analysis.variants import cluster_word_variants
from tallymill.analysis.word_graph import compute_pagerank
from tallymill.jobs.archives import parse_archive
from tallymill.operators.words import count_words
from tallymill.plans.common_sql import (
    BIGRAMS_CTE,
    ARCHIVED_COUNTS_CTE,
    WORD_COUNTS_CTE,
    WORD_POSITIONS_CTE,
    WORDS_CTE,
)
from tallymill.runtime.scratch import unique_scratch_path, write_table
from tallymill.sources.tables import read_table, read_text_lines

_POSTINGS_CTE = f"""{WORDS_CTE},
postings AS (SELECT word, text_id, count(*) AS n FROM words GROUP BY word, text_id)"""

TOP_WORDS_SQL = f"""
WITH {WORD_COUNTS_CTE}
SELECT CAST(length(word) AS INTEGER) AS word_length,
       CAST(row_number() OVER (PARTITION BY length(word) ORDER BY n DESC, word) AS INTEGER)
         AS place, word, n
FROM counts QUALIFY place <= 10
"""


def top_words_per_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of each length."""
    counts = count_words(read_text_lines(spark, data_dir))
    return vocabulary.top_words_by_length(counts, k=10)


WORD_RANKS_SQL = f"""
WITH {WORD_COUNTS_CTE}
SELECT word, n, row_number() OVER ranking AS place,
       CAST(sum(n) OVER ranking AS BIGINT) AS n_cumulative,
       sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY n DESC, word)
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency rank and the cumulative token coverage at that rank."""
    return vocabulary.rank_words(count_words(read_text_lines(spark, data_dir)))


VOCABULARY_GROWTH_SQL = f"""
WITH {WORDS_CTE},
dated AS (
  SELECT word, CAST(timezone('UTC', written_at) AS DATE) AS written_day
  FROM words WHERE written_at IS NOT NULL),
days AS (
  SELECT written_day, count(*) AS n_words, count(DISTINCT word) AS n_distinct,
         count(DISTINCT word) FILTER (written_day = first_day) AS n_new
  FROM (SELECT *, min(written_day) OVER (PARTITION BY word) AS first_day FROM dated)
  GROUP BY written_day)
SELECT *, CAST(sum(n_new) OVER (ORDER BY written_day) AS BIGINT) AS n_vocabulary FROM days
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, distinct and new word counts per day, with the cumulative vocabulary size."""
    return vocabulary.compute_daily_vocabulary_growth(read_text_lines(spark, data_dir))


WORD_DRIFT_SQL = f"""
WITH {WORD_COUNTS_CTE}, {ARCHIVED_COUNTS_CTE},
sides AS (
  SELECT word, coalesce(counts.n, 0) AS n_now, CAST(coalesce(old.n, 0) AS BIGINT) AS n_archived
  FROM counts FULL JOIN (SELECT word, sum(n) AS n FROM archived GROUP BY word) old USING (word))
SELECT *, CASE WHEN n_archived = 0 THEN 'new' WHEN n_now = 0 THEN 'gone' ELSE 'kept' END AS status,
       CASE WHEN n_now > 0 AND n_archived > 0
            THEN (n_now / sum(n_now) OVER ()) / (n_archived / sum(n_archived) OVER ())
       END AS rate_ratio
FROM sides WHERE n_now > 0 OR n_archived > 0
"""


def word_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current word counts with those from archived runs."""
    current_counts = count_words(read_text_lines(spark, data_dir))
    archived_counts = parse_archive(read_table(spark, data_dir, "archived_counts"))
    return vocabulary.compare_counts(current_counts, archived_counts)


POWER_LAW_SQL = f"""
WITH {WORDS_CTE},
points AS (
  SELECT folder, ln(count(*)) AS y,
         ln(row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC)) AS x
  FROM words GROUP BY folder, word)
SELECT folder, count(*) AS n_distinct,
       CASE WHEN min(y) < max(y) THEN -regr_slope(y, x) END AS exponent,
       CASE WHEN min(y) < max(y) THEN exp(regr_intercept(y, x)) END AS top_count,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY folder
"""


def word_frequency_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-frequency power law (Zipf's law) for each folder to predict its key skew."""
    counts = count_words(read_text_lines(spark, data_dir), by=["folder"])
    return vocabulary.fit_power_law(counts, "folder")


INVERTED_INDEX_SQL = f"""
WITH {_POSTINGS_CTE}
SELECT word, block_no, list(text_id ORDER BY text_id) AS text_ids,
       list(n ORDER BY text_id) AS counts
FROM (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY text_id) - 1) // 100 AS block_no
      FROM postings)
GROUP BY word, block_no
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index from words to texts, in blocks of 100 postings."""
    index = search.build_inverted_index(
        read_text_lines(spark, data_dir), block_size=100
    )
    return write_table(index, unique_scratch_path(spark, "inverted-index"))


SEARCH_RESULTS_SQL = f"""
WITH {_POSTINGS_CTE},
lengths AS (SELECT text_id, sum(n) AS size FROM postings GROUP BY text_id),
held AS (SELECT *, count(*) OVER (PARTITION BY word) AS d FROM postings),
asked AS (
  SELECT DISTINCT list_pos, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word
  FROM inline_lines),
scored AS (
  SELECT list_pos, text_id, count(*) AS n_matched,
         sum(ln(1 + ((SELECT count(*) FROM lengths) - d + 0.5) / (d + 0.5)) * 2.2 * n
             / (n + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM lengths)))) AS score
  FROM asked JOIN held USING (word) JOIN lengths USING (text_id) GROUP BY list_pos, text_id)
SELECT list_pos,
       CAST(row_number() OVER (PARTITION BY list_pos ORDER BY round(score, 6) DESC, text_id)
            AS INTEGER) AS place, text_id, n_matched, score
FROM scored QUALIFY place <= 10
"""


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten texts by BM25 score for each search query, using a stored index."""
    index = SearchIndex.build(
        read_text_lines(spark, data_dir), unique_scratch_path(spark, "search")
    )
    return index.search(read_table(spark, data_dir, "inline_lines"), "list_pos", k=10)


KEYWORDS_SQL = f"""
WITH {_POSTINGS_CTE},
held AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_texts,
         (SELECT count(DISTINCT text_id) FROM postings) AS all_texts
  FROM postings),
scored AS (SELECT *, n * ln(all_texts / n_texts) AS score FROM held WHERE n_texts < all_texts)
SELECT text_id,
       CAST(row_number() OVER (PARTITION BY text_id ORDER BY round(score, 9) DESC, word)
            AS INTEGER) AS place, word, n, n_texts, score
FROM scored QUALIFY place <= 5
"""


def text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's top five keywords by TF-IDF score."""
    return search.find_keywords(read_text_lines(spark, data_dir), k=5)


CONCORDANCE_SQL = f"""
WITH {WORD_POSITIONS_CTE},
terms AS (SELECT lower(unnest(regexp_extract_all(line, '[a-zA-Z'']+'))) AS term FROM inline_lines)
SELECT line_id, word_no, text_id, lower(word) AS term,
       coalesce(array_to_string(line_words[greatest(word_no - 3, 1):word_no - 1], ' '), '')
         AS left_context,
       coalesce(array_to_string(line_words[word_no + 1:word_no + 3], ' '), '') AS right_context
FROM placed_words WHERE lower(word) IN (SELECT term FROM terms WHERE length(term) >= 5)
"""


def word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of the search terms with three words of context on each side.

    The search terms are the words in ``inline_lines`` with at least five characters.
    """
    terms = search.extract_search_terms(
        read_table(spark, data_dir, "inline_lines"), min_length=5
    )
    return search.build_concordance(read_text_lines(spark, data_dir), terms, width=3)


PHRASE_COUNTS_SQL = f"""
WITH {WORD_POSITIONS_CTE},
following AS (
  SELECT text_id, word || ' ' || lead(word) OVER text AS two, lead(word, 2) OVER text AS third
  FROM placed_words WINDOW text AS (PARTITION BY text_id ORDER BY line_no, line_id, word_no)),
phrases AS (
  SELECT text_id, two AS phrase, 2 AS n_words FROM following
  UNION ALL SELECT text_id, two || ' ' || third, 3 FROM following)
SELECT phrase, n_words, count(*) AS n, count(DISTINCT text_id) AS n_texts
FROM phrases WHERE phrase IS NOT NULL GROUP BY phrase, n_words HAVING count(*) >= 2
"""


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams that occur at least twice."""
    return phrases.count_phrases(
        read_text_lines(spark, data_dir), max_words=3, min_count=2
    )


COLLOCATIONS_SQL = f"""
WITH {BIGRAMS_CTE}
SELECT word AS first_word, next_word AS second_word, n,
       n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY next_word))
         AS lift
FROM (SELECT word, next_word, count(*) AS n FROM adjacent GROUP BY word, next_word)
QUALIFY n >= 5
"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each bigram that occurs at least five times."""
    return phrases.find_collocations(read_text_lines(spark, data_dir), min_count=5)


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the bigram graph, with a tolerance of 0.1%."""
    return compute_pagerank(
        read_text_lines(spark, data_dir), damping=0.85, tolerance=1e-3
    )


def word_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words of at least six characters that are linked by single-character edits."""
    return cluster_word_variants(
        count_words(read_text_lines(spark, data_dir)), min_length=6
    )
