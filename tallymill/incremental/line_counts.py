"""Incremental word counts over an append-only table of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.incremental.loads import deduplicate_new_lines
from tallymill.incremental.store import Load, Store, Table
from tallymill.operators.words import tokenize
from tallymill.runtime.storage import Location


class _WordTable(Table):
    """A table that sums counts per word and tracks the earliest and latest receipt times."""

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )


WORDS = _WordTable(
    "words",
    "word string",
    "n bigint, first_received_at timestamp, last_received_at timestamp",
)


class LineWordCounts:
    """Word counts with first and last receipt times. Lines are deduplicated by ``line_id``."""

    def __init__(self, spark: SparkSession, root: Location) -> None:
        self.store = Store(spark, root)

    def merge(self, load_id: str | int, lines: DataFrame) -> bool:
        """Merge a load of lines. Do nothing and return ``False`` if it was already applied."""

        def update_counts(load: Load) -> None:
            received_at = col("received_at")
            new_lines = deduplicate_new_lines(
                load, lines.select("line_id", "line", received_at)
            )
            occurrences = tokenize(new_lines).withColumns(
                {
                    "n": lit(1),
                    "first_received_at": received_at,
                    "last_received_at": received_at,
                }
            )
            load.add(WORDS, WORDS.merge(occurrences))

        return self.store.apply(load_id, update_counts)

    def read(self) -> DataFrame:
        """Return the current word counts."""
        return self.store.read(WORDS)
