"""Word frequency analysis: ranks, vocabulary growth and comparison with archived counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    length,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.functions.times import utc_day
from tallymill.operators.ordering import add_running_totals, top_per_key
from tallymill.operators.words import count_words
from tallymill.runtime.scratch import materialize
from tallymill.sources.ranges import expand_ranges


def top_words_by_length(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words of each length, breaking ties by ascending byte order."""
    counts_with_length = counts.withColumn("word_length", length("word"))
    top_words = top_per_key(counts_with_length, ["word_length"], [desc("n"), "word"], k)
    return top_words.select("word_length", "place", "word", "n")


def rank_words(counts: DataFrame) -> DataFrame:
    """Rank all words by count and add the cumulative share of occurrences as ``coverage``."""
    totals = {"place": lit(1), "n_cumulative": col("n")}
    counts = materialize(counts)
    ranked = add_running_totals(counts, [], [desc("n"), "word"], totals)
    return ranked.withColumn(
        "coverage", col("n_cumulative") / counts.agg(F.sum("n")).scalar()
    )


def compute_daily_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute daily total, distinct and new word counts, and the cumulative vocabulary size.

    Days are the UTC dates of ``written_at``. In both windows, a partition has at most one row per
    day.
    """
    dated_lines = lines.where(col("written_at").isNotNull())
    daily_counts = count_words(
        dated_lines.withColumn("written_day", utc_day("written_at")), by=["written_day"]
    )
    first_seen_day = F.min("written_day").over(Window.partitionBy("word"))
    return (
        daily_counts.withColumn("new", col("written_day") == first_seen_day)
        .groupBy("written_day")
        .agg(
            F.sum("n").alias("n_words"),
            count("*").alias("n_distinct"),
            count_if("new").alias("n_new"),
        )
        .withColumn("n_vocabulary", F.sum("n_new").over(Window.orderBy("written_day")))
    )


def compare_counts(current: DataFrame, archived: DataFrame) -> DataFrame:
    """Label each word ``new``, ``gone`` or ``kept`` and compute its relative frequency ratio.

    Both inputs have ``word`` and ``n`` columns and may contain multiple rows per word.
    """
    n_current = col("n_now")
    n_archived = col("n_archived")
    combined = current.select("word", col("n").alias("n_now")).unionByName(
        archived.select("word", col("n").alias("n_archived")), allowMissingColumns=True
    )
    word_totals = materialize(
        combined.groupBy("word")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("n_now", "n_archived")))
        .where((n_current > 0) | (n_archived > 0))
    )
    scale = word_totals.agg(try_divide(avg(n_archived), avg(n_current))).scalar()
    return word_totals.withColumns(
        {
            "status": when(n_archived == 0, "new")
            .when(n_current == 0, "gone")
            .otherwise("kept"),
            "rate_ratio": when(
                (n_current > 0) & (n_archived > 0), n_current / n_archived * scale
            ),
        }
    )


def fit_power_law(counts: DataFrame, group_col: str) -> DataFrame:
    """Fit ``count = top_count / rank ** exponent`` per group using log-log least squares.

    This avoids sorting the vocabulary. Words with equal counts take consecutive ranks, so ranks are
    derived from the count histogram, which has fewer than ``sqrt(2 T)`` rows for ``T`` occurrences.
    """
    rank_window = Window.partitionBy(group_col).orderBy(desc("n"))
    histogram = (
        counts.groupBy(group_col, "n")
        .agg(count("*").alias("n_tied"))
        .withColumn("next_rank", F.sum("n_tied").over(rank_window) + 1)
    )
    points = expand_ranges(
        histogram, col("next_rank") - col("n_tied"), col("next_rank")
    )
    y, x = ln("n"), ln("element")
    has_variance = F.min("n") < F.max("n")
    return points.groupBy(group_col).agg(
        count("*").alias("n_distinct"),
        when(has_variance, -regr_slope(y, x)).alias("exponent"),
        when(has_variance, exp(regr_intercept(y, x))).alias("top_count"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )
