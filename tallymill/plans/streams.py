"""Queries that replay a table through a streaming job and return the job's final result.

The input is split into batches. The job stops after each batch and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental.loads import split_into_loads
from tallymill.jobs.words_by_length import LENGTH_NAMES
from tallymill.operators.aggregates import count_per_element
from tallymill.plans.common_sql import (
    CURRENT_SALES_CTE,
    IS_BLANK,
    WORD_POSITIONS_CTE,
    WORDS_CTE,
)
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.sources.exports import read_keyed
from tallymill.sources.tables import read_table
from tallymill.sources.uploads import restore_uploads
from tallymill.streaming.inputs import backfill, read_file_listing_stream
from tallymill.streaming.job import StreamJob
from tallymill.streaming.sales import DailySalesTotals
from tallymill.streaming.sessions import KeySessions
from tallymill.streaming.windows import BlankLineMonitor, TrendingWords, WindowWordCount
from tallymill.streaming.words import NewWords, RunningWordCount, WordsByLengthExport

N_DELIVERIES = 3


def _backfill_and_read(
    job: StreamJob, df: DataFrame, arrival: str = "received_at"
) -> DataFrame:
    input_dir = unique_scratch_path(df.sparkSession, "inbox")
    backfill(job, split_into_loads(df, arrival, N_DELIVERIES), input_dir)
    return job.read()


def stream_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads from a watched folder and return the cumulative word counts."""
    job = RunningWordCount(spark, unique_scratch_path(spark, "running-counts"))
    uploads = read_table(spark, data_dir, "text_files")
    input_dir = unique_scratch_path(spark, "inbox")
    for batch in split_into_loads(uploads, "uploaded_at", N_DELIVERIES):
        restore_uploads(batch, input_dir)
        job.run(read_file_listing_stream(spark, input_dir))
    return job.read()


HOURLY_WORD_COUNTS_SQL = f"""
WITH {WORD_POSITIONS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start, word, count(*) AS n
FROM placed_words WHERE received_at <= window_start + INTERVAL 3 HOUR GROUP BY window_start, word
"""


def stream_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in hourly event-time windows, dropping lines more than two hours late."""
    job = WindowWordCount(spark, unique_scratch_path(spark, "hourly-counts"))
    return _backfill_and_read(job, read_table(spark, data_dir, "text_lines"))


WORDS_BY_LENGTH_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(length(word) AS VARCHAR) AS data_key, word, count(*) AS n FROM words GROUP BY word
"""


def stream_words_by_length_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream words to files keyed by length and count the exported words across all batches."""
    work_dir = unique_scratch_path(spark, "continuous-export")
    job = WordsByLengthExport(spark, f"{work_dir}/state", f"{work_dir}/out")
    _backfill_and_read(job, read_table(spark, data_dir, "text_lines"))
    words = read_keyed(spark, f"{work_dir}/out", LENGTH_NAMES).withColumnRenamed(
        "line", "word"
    )
    return count_per_element(words, "data_key", "word")


DAILY_SALES_TOTALS_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT sale_day, person, count(*) AS n_sales, round(sum(amount), 2) AS total
FROM current_sales WHERE person IS NOT NULL AND amount IS NOT NULL AND sold_at IS NOT NULL
GROUP BY sale_day, person
"""


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per person after streaming all sales and corrections."""
    job = DailySalesTotals(spark, unique_scratch_path(spark, "daily-totals"))
    return _backfill_and_read(job, read_table(spark, data_dir, "person_sales"))


SLIDING_LINE_COUNTERS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, folder,
       count(*) AS total_lines, count(*) FILTER ({IS_BLANK}) AS empty_lines,
       empty_lines / total_lines AS empty_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM text_lines) GROUP BY window_start, folder
"""


def stream_blank_line_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's blank-line ratio over one-hour windows sliding every 15 minutes."""
    job = BlankLineMonitor(spark, unique_scratch_path(spark, "blank-lines"))
    return _backfill_and_read(job, read_table(spark, data_dir, "text_lines"))


FIRST_OCCURRENCES_SQL = f"""
WITH {WORDS_CTE}
SELECT word, line_id, text_id, received_at FROM words
QUALIFY row_number() OVER (PARTITION BY word ORDER BY received_at, line_id) = 1
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each word in the stream."""
    job = NewWords(spark, unique_scratch_path(spark, "new-words"))
    return _backfill_and_read(job, read_table(spark, data_dir, "text_lines"))


TRENDING_WORDS_SQL = f"""
WITH {WORD_POSITIONS_CTE},
daily AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_day, word, count(*) AS n
  FROM placed_words GROUP BY 1, 2),
rises AS (
  SELECT today.*, coalesce(eve.n, 0) AS n_before, today.n / (n_before + 1) AS rise
  FROM daily today
  LEFT JOIN daily eve ON eve.word = today.word AND eve.received_day = today.received_day - 1)
SELECT received_day,
       CAST(row_number() OVER (PARTITION BY received_day ORDER BY rise DESC, n DESC, word)
            AS INTEGER) AS place, word, n, n_before, rise
FROM rises WHERE n >= 5 QUALIFY place <= 10
"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten words by day-over-day growth in frequency."""
    job = TrendingWords(spark, unique_scratch_path(spark, "trending"))
    return _backfill_and_read(job, read_table(spark, data_dir, "text_lines"))


KEY_SESSIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT * FROM keyed_pairs WHERE data_key IS NOT NULL AND emitted_at IS NOT NULL),
marked AS (
  SELECT *, emitted_at - INTERVAL 30 MINUTE
            > lag(emitted_at) OVER (PARTITION BY data_key ORDER BY emitted_at) AS opens
  FROM pairs),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY data_key ORDER BY emitted_at) AS session
  FROM marked)
SELECT data_key, min(emitted_at) AS first_at, max(emitted_at) AS last_at, count(*) AS n_pairs,
       CAST(coalesce(sum(strlen(data_value)), 0) AS BIGINT) AS n_bytes
FROM numbered GROUP BY data_key, session
"""


def stream_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pairs by key, closing a session after more than 30 minutes of inactivity."""
    job = KeySessions(spark, unique_scratch_path(spark, "sessions"))
    return _backfill_and_read(
        job, read_table(spark, data_dir, "keyed_pairs"), arrival="batch_no"
    )
