"""Incremental word counts over files that can be added, replaced and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, sha2, xxhash64

from tallymill.functions.text import extract_words
from tallymill.incremental.pruning import compute_covering_ranges, in_ranges
from tallymill.incremental.store import LatestTable, Load, Store, SummedTable, Table
from tallymill.operators.aggregates import count_per_element
from tallymill.runtime.scratch import materialize, release, write_scratch_table
from tallymill.runtime.storage import Location
from tallymill.sources.text_files import warn_about_corrupt_files
from tallymill.sources.uploads import upload_chunks

_PATH_COLUMNS = "path_hash bigint, file_path string"
VERSIONS = LatestTable(
    "versions",
    _PATH_COLUMNS,
    "uploaded_at timestamp, file_id bigint, digest string",
    "path_hash",
)
FILE_WORDS = SummedTable(
    "file_words",
    f"{_PATH_COLUMNS}, word string",
    "n bigint, n_files bigint",
    "path_hash",
)
WORDS = SummedTable("words", "word string", "n bigint, n_files bigint")
CORRUPT_FILES = Table("damaged", "file_id bigint", "file_path string, damage string")


class FileWordCounts:
    """Occurrence and file counts per word, over the latest version of each path.

    Per-file counts are also stored, so they can be retracted without the file's previous content.
    Only uploads that change a path's content are tokenized.
    """

    def __init__(self, spark: SparkSession, root: Location) -> None:
        self.store = Store(spark, root)

    def merge(self, load_id: str | int, uploads: DataFrame) -> bool:
        """Merge a load of uploads, in any order. Return ``False`` if it was already applied."""
        return self.store.apply(load_id, lambda load: _apply_uploads(load, uploads))

    def read(self) -> DataFrame:
        """Return the current word counts."""
        return self.store.read(WORDS)

    def damaged(self) -> DataFrame:
        """Return uploads that became the latest version but could not be decompressed."""
        return self.store.read(CORRUPT_FILES)


def _apply_uploads(load: Load, uploads: DataFrame) -> None:
    path_hash = xxhash64("file_path")
    versions = uploads.withColumns(
        {"path_hash": path_hash, "digest": sha2("raw_bytes", 256)}
    )
    upserted = load.upsert(VERSIONS, versions)
    changed = upserted.where(~col("new.digest").eqNullSafe(col("old.digest")))
    replaced = changed.where(col("old.digest").isNotNull())
    changed = changed.select("new.file_id")

    contents = uploads.select("file_id", "file_path", "raw_bytes").join(
        changed, "file_id", "semi"
    )
    tokens = upload_chunks(contents).withColumn(
        "word", explode_outer(extract_words("text"))
    )
    counts = materialize(
        count_per_element(tokens, "file_id", "file_path", "damage", "word")
    )
    warn_about_corrupt_files(
        load.add(CORRUPT_FILES, counts.where(col("damage").isNotNull()))
    )

    new_counts = counts.where(col("word").isNotNull())
    new_counts = new_counts.withColumns({"path_hash": path_hash, "n_files": lit(1)})
    range_filter = in_ranges(
        "path_hash", compute_covering_ranges(replaced, "path_hash")
    )
    old_counts = load.read(
        FILE_WORDS, lambda df: df[range_filter].join(replaced, "file_path", "semi")
    )
    changes = write_scratch_table(FILE_WORDS.difference(new_counts, old_counts))
    load.add(FILE_WORDS, changes)
    load.add(WORDS, WORDS.merge(changes))
    release(changes)
