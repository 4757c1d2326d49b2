"""The result type returned by exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ExportResult:
    """The result of a completed export.

    ``manifest`` has a row per published file, with its ``file_name``, ``file_path``, ``n_lines``
    and ``n_bytes``. ``quarantined`` holds the rejected rows, with their ``reason``.
    """

    folder: str
    manifest: DataFrame
    quarantined: DataFrame
