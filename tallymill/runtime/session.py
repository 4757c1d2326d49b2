"""Spark session creation and configuration."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints of garbage-collected DataFrames; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs build many small query plans, and loops and micro-batches repeat them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


class ApplicationState(SimpleNamespace):
    """Driver-only state that pickles as an empty namespace when captured in a task closure."""

    def __reduce__(self) -> tuple:
        return SimpleNamespace, ()


# Maps (session, setting name) to the original value followed by the active overrides.
_changes = ApplicationState(lock=threading.Lock(), values={})


def get_or_create_session(app_name: str = "tallymill") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def parallelism(spark: SparkSession) -> int:
    """Return the task count to use when Spark cannot infer one, e.g. for small but costly rows.

    A cluster may still be scaling up, so there the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism. By default Spark runs a task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }


def task_settings(spark: SparkSession, n_tasks: int) -> dict[str, str]:
    """Return settings requesting at least ``n_tasks`` scan and shuffle tasks, for row fan-out."""
    cores = spark.sparkContext.defaultParallelism
    names = "spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"
    return {
        name: str(max(int(spark.conf.get(name) or cores), n_tasks)) for name in names
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _changes.lock:
        values = _changes.values.get((spark, name), [spark.conf.get(name, None)])
        spark.conf.set(name, value)
        _changes.values[spark, name] = [*values, value]
    try:
        yield
    finally:
        with _changes.lock:
            values = _changes.values.pop((spark, name))
            del values[-1 - values[::-1].index(value)]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) > 1:
                _changes.values[spark, name] = values
