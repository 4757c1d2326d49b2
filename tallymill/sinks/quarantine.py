"""Quarantine invalid rows so that none are dropped silently."""

import hashlib
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, substring_index, when

from tallymill.functions.file_names import MAX_KEY_BYTES, FileNames, KeyedNames
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize, write_table

RejectionChecks = Mapping[str, Column]


class RejectedRowError(ValueError):
    """Raised when a row fails validation and no quarantine is configured."""


class ExportRun(NamedTuple):
    """Identifies an export by its destination and file naming scheme."""

    destination: storage.Location
    names: FileNames

    def label(self, spark: SparkSession) -> str:
        """Return the uid (or ``export``), a hyphen, and a hash of the destination and names."""
        identity = f"{storage.qualify_uri(spark, self.destination)} {self.names!r}"
        uid = self.names.uid if isinstance(self.names, KeyedNames) else "export"
        return f"{uid}-x{hashlib.sha256(identity.encode()).hexdigest()[:16]}"


def extract_run_uid(run: Column | str) -> Column:
    """Extract the uid from the quarantine table's ``run`` column."""
    return substring_index(run, "-", 1)


def null_checks(*columns: str) -> RejectionChecks:
    """Build checks that reject a null in any of ``columns``, with reason ``null_<column>``."""
    return {f"null_{name}": col(name).isNull() for name in columns}


def key_checks(key: str) -> RejectionChecks:
    """Build checks that reject rows whose key cannot be used in a file name."""
    key_str = col(key).cast("string")
    return {
        "null_key": key_str.isNull(),
        "empty_key": key_str == "",
        "key_too_long": octet_length(key_str) > MAX_KEY_BYTES,
    }


def first_rejection_reason(checks: RejectionChecks) -> Column:
    """Return the name of the first check a row fails, or null if it passes all of them."""
    return coalesce(*(when(condition, name) for name, condition in checks.items()))


def quarantine_invalid_rows(
    df: DataFrame,
    checks: RejectionChecks,
    quarantine: storage.Location | None,
    run: ExportRun,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows with their first failed check as ``reason``.

    Rejected rows are written eagerly to this run's partition of the Parquet table at
    ``quarantine``. Without a quarantine, any rejected row raises :class:`RejectedRowError`.
    """
    spark = df.sparkSession
    reason = first_rejection_reason(checks)
    rejected = df.where(reduce(or_, checks.values())).withColumn("reason", reason)
    if quarantine is not None:
        rejected = _record(
            rejected, f"{storage.qualify_uri(spark, quarantine)}/run={run.label(spark)}"
        )
    elif example := rejected.select("reason").first():
        raise RejectedRowError(
            f"found a row with {example.reason}, and no quarantine was given"
        )
    return df.where(reason.isNull()), rejected


def _record(rejected: DataFrame, partition_path: str) -> DataFrame:
    """Write a run's rejected rows idempotently: a rerun appends only rows not already written."""
    if storage.is_missing_or_empty(rejected.sparkSession, partition_path):
        return write_table(rejected, partition_path)
    rejected = materialize(rejected)
    reader = rejected.sparkSession.read.schema(rejected.schema)
    new_rows = materialize(
        rejected.exceptAll(reader.parquet(storage.escape_glob(partition_path)))
    )
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(partition_path)
    return rejected
