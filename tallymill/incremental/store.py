"""Parquet tables that are updated together in one atomic commit per load.

A load writes only its changes to a new folder, then writes a small commit file listing the folders
that make up each table. Readers use the latest commit, so partial loads are never visible, and a
committed load ID is never applied again. A store supports only a single writer.

Commits are numbered and every load ID but the latest has a marker file, so a load never needs to
list the commit log.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tallymill.incremental.pruning import compute_covering_ranges, in_ranges
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize, write_table
from tallymill.runtime.session import settings
from tallymill.runtime.tasks import to_struct_type

Transform = Callable[[DataFrame], DataFrame]

# Tiered compaction: merge this many folders once each covers the same number of loads. This keeps
# the folder count low and rewrites each row O(log n) times instead of on every load.
MERGE_FACTOR = 4
# Spark's default timestamp encoding has no Parquet statistics.
_PARQUET_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is (the identity transform)."""
    return rows


@dataclass(frozen=True)
class Table:
    """An append-only table. ``keys`` and ``values`` declare columns in DDL.

    ``ordered_by`` is an optional sort column, for tables that loads query by range.
    """

    name: str
    keys: str
    values: str
    ordered_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The full schema: key columns followed by value columns."""
        return to_struct_type(f"{self.keys}, {self.values}")

    @property
    def key_names(self) -> list[str]:
        """The names of the key columns."""
        return to_struct_type(self.keys).names

    @property
    def value_names(self) -> list[str]:
        """The names of the value columns."""
        return to_struct_type(self.values).names

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge the changes from any number of loads into their net change."""
        return changes

    def visible(self, merged: DataFrame) -> DataFrame:
        """Return the rows visible to readers after all changes are merged."""
        return merged


class SummedTable(Table):
    """A table that sums changes per key. A key is deleted when its first value sums to zero."""

    def merge(self, changes: DataFrame) -> DataFrame:
        values = self.value_names
        sums = changes.groupBy(*self.key_names).agg(
            *(F.sum(name).alias(name) for name in values)
        )
        return sums.where(reduce(or_, (col(name) != 0 for name in values)))

    def visible(self, merged: DataFrame) -> DataFrame:
        return merged.where(col(self.value_names[0]) != 0)

    def difference(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        """Return the net change from applying ``added`` and retracting ``removed``."""
        columns = self.schema.names
        negated = removed.withColumns({name: -col(name) for name in self.value_names})
        return self.merge(added.select(columns).union(negated.select(columns)))


class LatestTable(Table):
    """A table that keeps the row with the greatest values per key, compared in column order."""

    def merge(self, changes: DataFrame) -> DataFrame:
        latest = F.max(struct(*self.value_names)).alias("latest")
        return (
            changes.groupBy(*self.key_names)
            .agg(latest)
            .select(*self.key_names, "latest.*")
        )


class Snapshot:
    """A view of the tables as of one commit."""

    def __init__(
        self, spark: SparkSession, root: str, folders: dict[str, list[dict]]
    ) -> None:
        self._spark = spark
        self._root = root
        self.folders = folders

    def read(self, table: Table, key_filter: Transform = unchanged) -> DataFrame:
        """Read a table. ``key_filter`` is applied before changes are merged, which saves work."""
        changes = self._changes(table, self.folders.get(table.name, []))
        return table.visible(table.merge(key_filter(changes)))

    def _changes(self, table: Table, folders: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(table.schema)
        root = storage.escape_glob(self._root)
        rows = reader.parquet(*(f"{root}/{folder['path']}" for folder in folders))
        return rows if folders else rows.limit(0)


class Load(Snapshot):
    """A load in progress. Its reads include its own uncommitted writes."""

    def add(self, table: Table, changes: DataFrame) -> DataFrame:
        """Eagerly write changes to a table and return the written rows."""
        folders = self.folders.setdefault(table.name, [])
        written = self._write(table, changes, folders, n_loads=1)
        while [folder["n_loads"] for folder in folders].count(
            folders[-1]["n_loads"]
        ) == MERGE_FACTOR:
            to_compact = [folders.pop() for _ in range(MERGE_FACTOR)]
            merged = table.merge(self._changes(table, to_compact))
            self._write(
                table, merged, folders, sum(folder["n_loads"] for folder in to_compact)
            )
        return written

    def upsert(self, table: LatestTable, rows: DataFrame) -> DataFrame:
        """Upsert rows that are new or newer than the stored version, and return both versions.

        The table must be sorted by an integer key; only the ranges that ``rows`` touch are read.
        The result has the keys and two structs: ``new``, and ``old``, which is null for an insert.
        """
        keys = table.key_names
        values = struct(*table.value_names)
        incoming = table.merge(rows).select(*keys, values.alias("new"))
        range_filter = in_ranges(
            table.ordered_by, compute_covering_ranges(rows, table.ordered_by)
        )
        existing = self.read(
            table, lambda df: df.where(range_filter).join(incoming, keys, "semi")
        )
        joined = incoming.join(
            existing.select(*keys, values.alias("old")), keys, "left"
        )
        upserts = materialize(
            joined.where(col("old").isNull() | (col("new") > col("old")))
        )
        self.add(table, upserts.select(*keys, "new.*"))
        return upserts

    def _write(
        self, table: Table, rows: DataFrame, folders: list[dict], n_loads: int
    ) -> DataFrame:
        path = f"{table.name}/{uuid.uuid4().hex}"
        folders.append({"path": path, "n_loads": n_loads})
        rows = rows.to(table.schema)
        if table.ordered_by:
            partition_cols = list(dict.fromkeys([table.ordered_by, *table.key_names]))
            rows = rows.repartitionByRange(*partition_cols).sortWithinPartitions(
                table.ordered_by
            )
        with settings(rows.sparkSession, _PARQUET_STATS_CONF):
            return write_table(rows, f"{self._root}/{path}")


class Store:
    """A set of tables that share a root folder and a commit log."""

    def __init__(self, spark: SparkSession, root: storage.Location) -> None:
        self.spark = spark
        self.root = storage.qualify_uri(spark, root)
        self._commits = f"{self.root}/_commits"

    def read(self, table: Table, key_filter: Transform = unchanged) -> DataFrame:
        """Read a table as of the latest commit."""
        folders = self._commit(self.n_loads())["folders"]
        return Snapshot(self.spark, self.root, folders).read(table, key_filter)

    def apply(self, load_id: str | int, load_fn: Callable[[Load], object]) -> bool:
        """Run ``load_fn`` and commit its writes. Return ``False`` if the ID was already applied."""
        n_loads = self.n_loads()
        marker = hashlib.sha256(str(load_id).encode()).hexdigest()
        latest_commit = self._commit(n_loads)
        if marker == latest_commit["marker"] or self._has(marker):
            return False

        load = Load(self.spark, self.root, latest_commit["folders"])
        load_fn(load)

        if self._has(f"{n_loads + 1}.json"):
            raise RuntimeError(f"another writer has changed {self.root}")
        storage.create_folder(self._commits)
        if n_loads:
            storage.create_file(f"{self._commits}/{latest_commit['marker']}").close()
        temp_path = f"{self._commits}/.{uuid.uuid4().hex}"
        with storage.create_file(temp_path) as file:
            commit = {
                "load_id": str(load_id),
                "marker": marker,
                "folders": load.folders,
            }
            file.write(json.dumps(commit).encode())
        storage.rename(temp_path, f"{self._commits}/{n_loads + 1}.json")
        return True

    def n_loads(self) -> int:
        """Return the number of committed loads, using binary search."""
        upper_bound = 1
        while self._has(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has(f"{n}.json")
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by compactions and interrupted loads.

        These are safe to delete only when no load is running and no older snapshot is being read.
        """
        table_folders = self._commit(self.n_loads())["folders"].values()
        referenced_paths = {
            folder["path"] for folders in table_folders for folder in folders
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in storage.list_subfolders(self.root)
            if not table.startswith("_")
            for name in storage.list_subfolders(f"{self.root}/{table}")
            if f"{table}/{name}" not in referenced_paths
        ]

    def _has(self, name: str) -> bool:
        return storage.file_size(f"{self._commits}/{name}") is not None

    def _commit(self, version: int) -> dict:
        if version == 0:
            return {"marker": None, "folders": {}}
        with storage.open_file(f"{self._commits}/{version}.json") as file:
            return json.loads(file.read())
