"""Queries that backfill a stored aggregate through incremental loads and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental.file_counts import FileWordCounts
from tallymill.incremental.line_counts import LineWordCounts
from tallymill.incremental.loads import split_into_loads
from tallymill.incremental.sales import SalesTotals
from tallymill.plans.common_sql import CURRENT_SALES_CTE, WORD_POSITIONS_CTE
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.sources.tables import read_table

N_LOADS = 3


def _backfill_loads(
    target: LineWordCounts | FileWordCounts | SalesTotals,
    df: DataFrame,
    arrival_col: str,
) -> DataFrame:
    """Merge the loads in order, then replay the first to simulate at-least-once delivery."""
    loads = list(enumerate(split_into_loads(df, arrival_col, N_LOADS)))
    for load_id, load in [*loads, loads[0]]:
        target.merge(load_id, load)
    return target.read()


DISTINCT_LINE_WORD_COUNTS_SQL = f"""
WITH {WORD_POSITIONS_CTE}
SELECT word, count(*) AS n, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM placed_words GROUP BY word
"""


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word counts after incrementally merging all lines."""
    counts = LineWordCounts(spark, unique_scratch_path(spark, "line-counts"))
    return _backfill_loads(
        counts, read_table(spark, data_dir, "text_lines"), "received_at"
    )


def word_count_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word counts after incrementally merging all file uploads."""
    counts = FileWordCounts(spark, unique_scratch_path(spark, "file-counts"))
    return _backfill_loads(
        counts, read_table(spark, data_dir, "text_files"), "uploaded_at"
    )


CURRENT_SALES_TOTALS_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT person, count(*) AS n_sales, round(sum(amount), 2) AS total
FROM current_sales WHERE person IS NOT NULL AND amount IS NOT NULL GROUP BY person
"""


def sales_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals per person after incrementally merging all sales and corrections."""
    totals = SalesTotals(spark, unique_scratch_path(spark, "sales-totals"))
    return _backfill_loads(
        totals, read_table(spark, data_dir, "person_sales"), "received_at"
    )
