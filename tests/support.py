"""Shared test helpers."""

import io
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SAMPLE_LINES = [
    "To be, or not to be: that is the question: ",
    "Whether 'tis nobler in the mind to suffer ",
    "The slings and arrows of outrageous fortune, ",
    "Or to take arms against a sea of troubles, ",
]


def on_all_tables(check: Callable[[SparkSession, str], None]) -> Callable:
    """Build a test that runs `check` on all datasets concurrently, as small jobs leave cores idle."""

    def test(spark, data_dirs):
        with ThreadPoolExecutor() as pool:
            for future in [
                pool.submit(check, spark, data_dir) for data_dir in data_dirs
            ]:
                future.result()

    return test


def read_files(directory: Path) -> dict[str, bytes]:
    """Read all files in a directory, including hidden ones. Raises on a leftover subdirectory."""
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def write_files(directory: Path, files: dict[str, bytes]) -> Path:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return directory


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def fail_first_attempt() -> None:
    """Simulate executor loss on the first attempt. Must be called inside a Spark task."""
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionError("lost")
