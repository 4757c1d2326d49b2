"""Common table expressions (CTEs) shared by several SQL queries."""

# One row per word occurrence, with the columns of its ``text_lines`` row.
WORDS_CTE = """words AS (
  SELECT *, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM text_lines)"""

WORD_COUNTS_CTE = f"""{WORDS_CTE},
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"""

# Like WORDS_CTE, but counts each ``line_id`` once and adds each word's position in the line.
WORD_POSITIONS_CTE = """placed_words AS (
  SELECT *, unnest(line_words) AS word, generate_subscripts(line_words, 1) AS word_no
  FROM (SELECT DISTINCT *, regexp_extract_all(line, '[a-zA-Z'']+') AS line_words
        FROM text_lines))"""

BIGRAMS_CTE = """adjacent AS (
  SELECT * FROM (
    SELECT text_id, unnest(line_words) AS word, unnest(line_words[2:]) AS next_word
    FROM (SELECT text_id, regexp_extract_all(line, '[a-zA-Z'']+') AS line_words FROM text_lines))
  WHERE next_word IS NOT NULL)"""

ARCHIVED_COUNTS_CTE = r"""archived AS (
  SELECT count_run_id, split_part(line, ': ', 1) AS word,
         TRY_CAST(regexp_extract(line, '[0-9]+') AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM archived_counts)
  WHERE regexp_full_match(line, '[a-zA-Z'']+: [0-9]{1,15}\r?'))"""

CURRENT_SALES_CTE = """current_sales AS (
  SELECT *, CAST(timezone('UTC', sold_at) AS DATE) AS sale_day
  FROM (SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM person_sales)
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC,
    amount DESC NULLS LAST, person DESC NULLS LAST, sold_at DESC NULLS LAST) = 1)"""

IS_BLANK = r"NOT regexp_matches(line, '[^\x00-\x20]')"
