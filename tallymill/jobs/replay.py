"""Repair rows quarantined by keyed exports and publish each exactly once.

Quarantine files are never rewritten. A write-ahead ledger stored alongside them records the rows a
replay releases *before* they are published, then records completion. If a replay is interrupted in
between, the next one completes it from the ledger, using the same file names.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from tallymill.functions.file_names import KeyedNames
from tallymill.incremental.store import Store, Table
from tallymill.runtime import storage
from tallymill.runtime.scratch import release, write_scratch_table
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sinks.keyed import KEYED_NAMES, key_value_checks
from tallymill.sinks.parts import partition_for_write, write_parts
from tallymill.sinks.publish import publishing
from tallymill.sinks.quarantine import first_rejection_reason, extract_run_uid

PUBLISHED = Table(
    "published",
    "file_path string",
    "source_uid string, data_key string, file_name string, n_lines bigint, n_bytes bigint",
)


class Quarantine:
    """Rows quarantined at ``location`` by exports of the ``key`` and ``value`` columns."""

    def __init__(
        self, spark: SparkSession, location: storage.Location, key: str, value: str
    ):
        self._uri = storage.qualify_uri(spark, location)
        self._key, self._value = key, value
        self._ledger = Store(spark, f"{self._uri}/_replays")
        self._released = Table(
            "released",
            "replay_no bigint",
            f"data_key string, data_value string, row struct<{self._rows().schema.toDDL()}>",
        )

    def held(self) -> DataFrame:
        """Return the rows not yet released by a replay, with their ``reason`` and ``run``."""
        return self._rows().exceptAll(self._ledger.read(self._released).select("row.*"))

    def published(self) -> DataFrame:
        """Return all replay output files. ``source_uid`` is the export that rejected their rows."""
        return self._ledger.read(PUBLISHED)

    def replay(
        self,
        repairs: Mapping[str, Column],
        folder: storage.Location,
        *,
        names: KeyedNames = KEYED_NAMES,
        frame: FileFraming = NO_FRAMING,
    ) -> None:
        """Apply the column ``repairs`` to unreleased rows and publish those that pass validation.

        One new file per export and key is written to ``folder``. Its uid is the export's uid plus
        ``_replay`` and the replay number. If no row passes, no new replay is recorded.
        """
        if self._ledger.n_loads() % 2:
            self._publish(folder, names, frame)
        replay_no = self._ledger.n_loads() // 2
        repaired = (
            self.held()
            .select("*", struct("*").alias("_row"))
            .withColumns(dict(repairs))
        )
        valid_rows = write_scratch_table(
            repaired.where(
                first_rejection_reason(
                    key_value_checks(self._key, self._value)
                ).isNull()
            ).select(
                lit(replay_no).alias("replay_no"),
                col(self._key).cast("string").alias("data_key"),
                col(self._value).cast("string").alias("data_value"),
                col("_row").alias("row"),
            )
        )
        if not valid_rows.isEmpty():
            self._ledger.apply(
                f"release-{replay_no}",
                lambda load: load.add(self._released, valid_rows),
            )
            self._publish(folder, names, frame)
        release(valid_rows)

    def _rows(self) -> DataFrame:
        return self._ledger.spark.read.parquet(storage.escape_glob(self._uri))

    def _publish(
        self, folder: storage.Location, names: KeyedNames, frame: FileFraming
    ) -> None:
        replay_no = self._ledger.n_loads() // 2
        released = self._ledger.read(self._released).where(
            col("replay_no") == replay_no
        )
        df = released.select(
            extract_run_uid("row.run").alias("source_uid"), "data_key", "data_value"
        )
        keys = ["source_uid", "data_key"]
        file_name = names.name(
            "data_key", concat("source_uid", lit(f"_replay{replay_no}"))
        )
        with publishing(df.sparkSession, folder) as publisher:
            parts = write_parts(
                partition_for_write(df, keys),
                keys,
                "data_value",
                publisher.staging,
                frame,
            )
            files = publisher.publish(parts.withColumn("file_name", file_name), frame)
        self._ledger.apply(
            f"publish-{replay_no}", lambda load: load.add(PUBLISHED, files)
        )
