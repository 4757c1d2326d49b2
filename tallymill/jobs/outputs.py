"""Output path resolution and job result types."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.functions.file_names import FileNames
from tallymill.operators.words import LineCounters
from tallymill.runtime.storage import Location

# Output name used when only a staging location is given.
DEFAULT_OUTPUT = "counts.txt"


@dataclass(frozen=True)
class WordJobResult:
    """The published files, the line counters and, for file input, any corrupt files."""

    folder: str
    names: FileNames
    manifest: DataFrame
    counters: LineCounters
    damaged: DataFrame | None = None


def resolve_output(output: Location | None, staging: Location | None = None) -> str:
    """Return ``output``, or the default path under ``staging``. Raise if neither is given."""
    if output:
        return os.fspath(output)
    if staging:
        return f"{os.fspath(staging).rstrip('/')}/{DEFAULT_OUTPUT}"
    raise ValueError("no output location was given")


def split_output(output: Location) -> tuple[str, str]:
    """Split an output path into a folder and a possibly empty file name prefix."""
    folder, separator, prefix = os.fspath(output).rpartition("/")
    return (folder + separator) or ".", prefix
