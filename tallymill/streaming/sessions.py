"""Sessionize a stream of key-value pairs, accepting arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    unix_micros,
    when,
    zeroifnull,
)

from tallymill.functions.times import to_microseconds, window_start
from tallymill.incremental.loads import deduplicate_across_loads
from tallymill.incremental.pruning import any_of, compute_covering_ranges
from tallymill.incremental.store import Load, SummedTable, Table
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location
from tallymill.streaming.job import StreamJob

SEEN_PAIRS = Table(
    "seen_pairs", "pair_id bigint", "batch_no bigint", ordered_by="batch_no"
)
SESSIONS = SummedTable(
    "sessions",
    "data_key string, first_at timestamp, last_at timestamp",
    "n_pairs bigint, n_bytes bigint",
    ordered_by="last_at",
)
QUARANTINED_PAIRS = Table(
    "set_aside",
    "pair_id bigint",
    "data_key string, data_value string, emitted_at timestamp, reason string",
)


class KeySessions(StreamJob):
    """Builds per-key sessions, split by inactivity longer than ``gap``. Deduplicates on ``pair_id``.

    A late row can extend a session or merge two. Spark's ``session_window`` would drop such rows
    and sort all rows of a hot key in one task. This job first pre-aggregates rows into time buckets
    of length ``gap``, so a key has at most one row per bucket regardless of its number of pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, root)
        self._gap = gap

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        event_time = col("emitted_at")
        gap = to_microseconds(self._gap)
        reason = when(col("data_key").isNull(), "null_key").when(
            event_time.isNull(), "undated"
        )
        pairs = deduplicate_across_loads(load, SEEN_PAIRS, batch)
        load.add(
            QUARANTINED_PAIRS,
            pairs.withColumn("reason", reason).where(reason.isNotNull()),
        )

        n_bytes = zeroifnull(octet_length("data_value"))
        events = pairs.where(reason.isNull()).withColumns(
            {
                "first_at": event_time,
                "last_at": event_time,
                "n_pairs": lit(1),
                "n_bytes": n_bytes,
            }
        )
        buckets = materialize(
            _merge_spans(events.withColumn("span", window_start(event_time, self._gap)))
        )
        # A bucket spans less than one gap, so it affects sessions less than two gaps past its start.
        overlap_template = (
            "last_at >= timestamp_micros({}L) AND first_at <= timestamp_micros({}L)"
        )
        start_ranges = compute_covering_ranges(buckets, unix_micros("first_at"))
        time_filter = any_of(
            [
                overlap_template.format(first - gap, last + 2 * gap)
                for first, last in start_ranges
            ]
        )
        affected_sessions = load.read(
            SESSIONS, lambda df: df.where(time_filter).join(buckets, "data_key", "semi")
        )
        sessions = _sessionize(buckets.unionByName(affected_sessions), gap)
        load.add(
            SESSIONS, materialize(SESSIONS.difference(sessions, affected_sessions))
        )

    def read(self) -> DataFrame:
        return self.store.read(SESSIONS)

    def set_aside(self) -> DataFrame:
        """Return the pairs quarantined for a null key or timestamp, with their ``reason``."""
        return self.store.read(QUARANTINED_PAIRS)


def _sessionize(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``gap`` microseconds apart."""
    key_window = Window.partitionBy("data_key").orderBy("first_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_time = unix_micros("first_at") - unix_micros(
        F.max("last_at").over(preceding_window)
    )
    flagged_spans = spans.withColumn("opens", idle_time > gap)
    return _merge_spans(
        flagged_spans.withColumn("span", count_if("opens").over(key_window))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Aggregate to one row per key and ``span``."""
    merged = spans.groupBy("data_key", "span").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return merged.drop("span")
