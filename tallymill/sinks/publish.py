"""Commit phase of an export: publish staged parts under their final file names.

Both steps run on the executors. First, every part is validated and multi-part files are
concatenated in the staging folder. Only then are files renamed into place, so readers never see a
partially written file, and a missing part fails the export before anything is visible.
"""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallymill.runtime import storage
from tallymill.runtime.scratch import get_shared_root, temporary_folder
from tallymill.runtime.tasks import for_each
from tallymill.sinks.assembly import assemble_files, require_size
from tallymill.sinks.checksums import file_checksums
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sources.files import list_folder

log = logging.getLogger(__name__)


class Publisher:
    """Publishes files from the ``staging`` folder to ``folder``. See :func:`publishing`."""

    def __init__(self, folder: str, staging: str) -> None:
        self.folder = folder
        self.staging = staging

    def publish(
        self,
        parts: DataFrame,
        frame: FileFraming = NO_FRAMING,
        *,
        keep_parts: bool = False,
    ) -> DataFrame:
        """Concatenate and publish each file's parts in ``part_no`` order, and return the manifest.

        The manifest has one row per file: ``file_name``, ``file_path``, ``n_parts``, ``n_lines``,
        ``n_bytes``, any extra columns of ``parts`` and, if ``parts`` has ``crc32``, ``checksums``.
        Existing files with the same name are overwritten; other files are left unchanged.
        """
        files = assemble_files(parts.drop("crc32"), frame, self.staging, keep_parts)
        files = files.withColumn(
            "file_path", concat(lit(f"{self.folder}/"), "file_name")
        )
        for_each(files.select("staged_path", "file_path", "n_bytes"), _move_into_place)
        if "crc32" in parts.columns:
            with_checksums = files.join(
                file_checksums(parts, frame), "file_name", "left"
            )
            files = with_checksums.select(*files.columns, "checksums")
        return files.drop("staged_path")

    def refuse_leftovers(
        self, parts: DataFrame, pattern: str, key: Column | None = None
    ) -> None:
        """Fail if a previous export left stale numbered files that this one would not overwrite.

        Readers would treat them as part of the new export, which does not own them and so must not
        delete them. If files are numbered per key, ``key`` extracts the key from ``file_name``.
        """
        if storage.is_missing_or_empty(parts.sparkSession, self.folder):
            return
        files = list_folder(parts.sparkSession, self.folder)
        stale_files = files.where(col("file_name").rlike(pattern)).join(
            parts, "file_name", "anti"
        )
        if key is not None:
            written_keys = parts.select(key.alias("key"))
            stale_files = stale_files.withColumn("key", key).join(
                written_keys, "key", "semi"
            )
        if stale_file := stale_files.first():
            raise FileExistsError(
                f"{stale_file.file_path} belongs to an export with another number of files"
            )


@contextmanager
def publishing(
    spark: SparkSession,
    folder: storage.Location,
    staging: storage.Location | None = None,
) -> Iterator[Publisher]:
    """Yield a publisher with a temporary staging folder that is deleted on exit, even on failure.

    Staging happens outside the output folder, so even a killed run leaves only final files there.
    The first location that supports renaming into the output is used: ``staging``, the shared
    checkpoint folder, or the output's parent. If none is usable, as for the root of a volume, the
    output folder itself is the fallback. Staging folders from killed runs are logged, not deleted.
    """
    output = storage.qualify_uri(spark, folder)
    storage.create_folder(output)
    label = f"staging-{hashlib.sha256(output.encode()).hexdigest()[:16]}"
    with ExitStack() as stack:
        for parent in _staging_parents(spark, output, staging):
            try:
                existing_names = [
                    name for name in storage.list_subfolders(parent) if label in name
                ]
                staging_folder = stack.enter_context(temporary_folder(parent, label))
                break
            except PermissionError:
                if parent == output:
                    raise
        for name in existing_names:
            log.warning(
                "%s/%s is another run's; remove it once that has ended", parent, name
            )
        yield Publisher(output, staging_folder)


def _staging_parents(
    spark: SparkSession, output: str, staging: storage.Location | None
) -> Iterator[str]:
    for candidate in (staging, get_shared_root(spark), f"{output}/.."):
        parent = output if candidate is None else storage.qualify_uri(spark, candidate)
        if not f"{parent}/".startswith(f"{output.rstrip('/')}/"):
            storage.create_folder(parent)
            if storage.can_rename_between(parent, output):
                yield parent
    yield output


def _move_into_place(staged: str, final: str, size: int) -> None:
    if TaskContext.get().attemptNumber() > 0 and storage.file_size(staged) is None:
        # A previous task attempt already renamed the file before its executor was lost.
        require_size(final, size)
    else:
        require_size(staged, size)
        storage.rename(staged, final)
