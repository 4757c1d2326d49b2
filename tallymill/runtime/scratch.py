"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on an executor's own disk, so losing an executor loses no finished work.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.runtime import storage
from tallymill.runtime.session import ApplicationState, is_local_mode, settings

log = logging.getLogger(__name__)

# Cleanup stacks for this run's folders: one that runs at exit, and one per scratch table.
_scratch_state = ApplicationState(until_exit=ExitStack(), by_table=WeakKeyDictionary())
atexit.register(_scratch_state.until_exit.close)

_WRITE_SETTINGS = {
    # Once a table is on shared storage, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python exists in several copies, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the URI of the shared scratch root, which may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tallymill-", ignore_cleanup_errors=True
        )
        root = _scratch_state.until_exit.enter_context(temp_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return storage.qualify_uri(spark, root)


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(parent: str, label: str) -> Iterator[str]:
    """Create a hidden folder under ``parent`` and delete it when the context exits."""
    folder = f"{parent}/_{label}-{uuid.uuid4().hex}"
    file_system, path = storage.locate(folder)
    file_system.create_dir(path)
    try:
        yield folder
    finally:
        try:
            file_system.delete_dir(path)
        except FileNotFoundError:
            pass
        except OSError:
            log.warning(
                "could not remove the temporary folder %s", folder, exc_info=True
            )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root that is deleted at application exit."""
    return _scratch_state.until_exit.enter_context(
        temporary_folder(get_shared_root(spark), "work")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a Parquet table, retained until :func:`release` or exit.

    Use this for join inputs. Spark knows a table's actual size, whereas a checkpoint keeps an
    estimate that ignores ``explode``, so only inputs that really are small get broadcast. Also,
    skew join optimization applies only if neither side is an aggregate sharing the join's shuffle.
    """
    cleanup = _scratch_state.until_exit.enter_context(ExitStack())
    folder = cleanup.enter_context(
        temporary_folder(get_shared_root(rows.sparkSession), "work")
    )
    with settings(rows.sparkSession, _WRITE_SETTINGS):
        table = write_table(rows, f"{folder}/table")
    _scratch_state.by_table[table] = cleanup
    return table


def write_scratch_table_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`write_scratch_table`, but also return ``aggregates`` without an extra scan.

    The metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return write_scratch_table(rows.observe(observation, *metrics)), observation.get


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`write_scratch_table`. They must not be read afterwards."""
    for table in tables:
        _scratch_state.by_table.pop(table).close()


def require_empty_location(spark: SparkSession, location: storage.Location) -> str:
    """Return the folder's URI. Raise unless it is missing or empty (as after a failed write)."""
    uri = storage.qualify_uri(spark, location)
    if not storage.is_missing_or_empty(spark, uri):
        raise FileExistsError(f"{uri} is not empty")
    return uri


def write_table(rows: DataFrame, location: storage.Location) -> DataFrame:
    """Write a new Parquet table and return it. Raise if ``location`` is not empty."""
    uri = require_empty_location(rows.sparkSession, location)
    rows.write.mode("append").parquet(uri, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(uri))
