"""Time-windowed counts over a stream of lines that may arrive out of order.

Results are written as soon as they change, so no window waits for later input, and no window is
ever closed to out-of-order records.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from tallymill.functions.text import is_blank
from tallymill.functions.times import to_microseconds, utc_day, window_start
from tallymill.incremental.loads import deduplicate_new_lines
from tallymill.incremental.pruning import any_of, compute_covering_ranges
from tallymill.incremental.store import LatestTable, Load, SummedTable, Table
from tallymill.operators.ordering import top_per_key
from tallymill.operators.words import count_words
from tallymill.runtime.storage import Location
from tallymill.streaming.job import StreamJob

LINE_COUNTERS = LatestTable(
    "line_counters",
    "window_start timestamp, folder string",
    "total_lines bigint, empty_lines bigint",
)
WINDOW_COUNTS = SummedTable(
    "window_counts", "window_start timestamp, word string", "n bigint"
)
QUARANTINED_LINES = Table(
    "set_aside",
    "line_id bigint",
    "text_id bigint, line string, written_at timestamp, received_at timestamp, reason string",
)
DAILY_COUNTS = SummedTable("day_counts", "received_day date, word string", "n bigint")
DAILY_RANKINGS = LatestTable(
    "day_lists",
    "received_day date",
    "batch_id bigint, "
    "words array<struct<place: int, word: string, n: bigint, n_before: bigint, rise: double>>",
)


class BlankLineMonitor(StreamJob):
    """Tracks the fraction of blank lines per folder over sliding windows of ``received_at``.

    The state store holds one small row per window and folder, regardless of the number of lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(spark, root)
        self._window = window("received_at", length, slide)

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed = stream.select(
            self._window, "folder", is_blank("line").alias("blank")
        )
        grouped = windowed.groupBy(col("window.start").alias("window_start"), "folder")
        blank_count = count_if("blank").alias("empty_lines")
        return grouped.agg(count("*").alias("total_lines"), blank_count)

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        # Counters increase monotonically, so a window's maximum value is also its latest.
        load.add(LINE_COUNTERS, batch)

    def read(self) -> DataFrame:
        blank_ratio = col("empty_lines") / col("total_lines")
        return self.store.read(LINE_COUNTERS).withColumn("empty_share", blank_ratio)


class WindowWordCount(StreamJob):
    """Counts words per tumbling window of ``written_at``.

    A line is late if it was received more than ``allowed_lateness`` after its window ends. This
    depends only on the line itself, so the result is independent of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        length: timedelta = timedelta(hours=1),
        allowed_lateness: timedelta = timedelta(hours=2),
    ) -> None:
        super().__init__(spark, root)
        self._length = length
        self._lateness = allowed_lateness

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        start = window_start("written_at", self._length)
        delay = unix_micros("received_at") - unix_micros(start)
        is_late = delay > to_microseconds(self._length + self._lateness)
        reason = when(start.isNull(), "undated").when(is_late, "late")
        lines = deduplicate_new_lines(load, batch).withColumns(
            {"window_start": start, "reason": reason}
        )
        load.add(QUARANTINED_LINES, lines.where(col("reason").isNotNull()))
        on_time_lines = lines.where(col("reason").isNull())
        load.add(WINDOW_COUNTS, count_words(on_time_lines, by=["window_start"]))

    def read(self) -> DataFrame:
        return self.store.read(WINDOW_COUNTS)

    def set_aside(self) -> DataFrame:
        """Return the quarantined (late or undated) lines with their ``reason``."""
        return self.store.read(QUARANTINED_LINES)


class TrendingWords(StreamJob):
    """Ranks the top ``k`` words per UTC day by day-over-day growth in count.

    ``rise`` is ``n / (n_before + 1)``. A word needs at least ``min_count`` occurrences to rank.
    """

    def __init__(
        self, spark: SparkSession, root: Location, k: int = 10, min_count: int = 5
    ) -> None:
        super().__init__(spark, root)
        self._k = k
        self._min_count = min_count

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        day = col("received_day")
        lines = deduplicate_new_lines(
            load, batch.select("line_id", "received_at", "line")
        )
        dated_lines = lines.withColumn("received_day", utc_day("received_at"))
        new_counts = load.add(
            DAILY_COUNTS, count_words(dated_lines, by=["received_day"])
        )
        if not (changed_ranges := compute_covering_ranges(new_counts, unix_date(day))):
            return

        def day_filter(lookback_days: int) -> Column:
            template = "received_day BETWEEN date_from_unix_date({}) AND date_from_unix_date({})"
            return any_of(
                [
                    template.format(first - lookback_days, last + 1)
                    for first, last in changed_ranges
                ]
            )

        # A day's counts affect only its own ranking and the next day's.
        growth = _with_growth_ratio(
            load.read(DAILY_COUNTS, lambda df: df.where(day_filter(1)))
        )
        eligible = growth.where(day_filter(0) & (col("n") >= self._min_count))
        sort_order = [desc("rise"), desc("n"), "word"]
        top_words = top_per_key(eligible, ["received_day"], sort_order, self._k)
        entries = collect_list(struct("place", "word", "n", "n_before", "rise"))
        rankings = top_words.groupBy(day).agg(entries.alias("words"))
        load.add(DAILY_RANKINGS, rankings.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        return self.store.read(DAILY_RANKINGS).select("received_day", inline("words"))


def _with_growth_ratio(daily_counts: DataFrame) -> DataFrame:
    word_window = Window.partitionBy("word").orderBy(unix_date("received_day"))
    previous_day_count = F.sum("n").over(word_window.rangeBetween(-1, -1))
    counts = daily_counts.withColumn("n_before", zeroifnull(previous_day_count))
    return counts.withColumn("rise", col("n") / (col("n_before") + 1))
