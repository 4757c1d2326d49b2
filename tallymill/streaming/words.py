"""Streaming jobs for running word counts, new-word detection and continuous export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from tallymill.functions.file_names import KeyedNames
from tallymill.incremental.store import Load, SummedTable, Table
from tallymill.jobs.words_by_length import LENGTH_NAMES, write_occurrences
from tallymill.operators.words import count_words, tokenize
from tallymill.runtime.session import parallelism
from tallymill.runtime.storage import Location
from tallymill.sources.text_files import read_listed_files
from tallymill.streaming.job import StreamJob

COUNTS = SummedTable("counts", "word string", "n bigint")
CORRUPT_FILES = Table("damaged", "file_path string", "damage string")
FIRST_OCCURRENCES = Table(
    "announcements",
    "word string",
    "line_id bigint, text_id bigint, received_at timestamp",
)
MANIFEST = Table(
    "manifest",
    "export_uid string, data_key string",
    "file_name string, file_path string, n_lines bigint, n_bytes bigint",
)


class RunningWordCount(StreamJob):
    """Counts words in files from :func:`~tallymill.streaming.inputs.read_file_listing_stream`."""

    # The stream only lists file paths, so there is no need to fetch block locations.
    source_settings = {"spark.sql.sources.ignoreDataLocality": "true"}

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        # Coalesce because Spark plans tasks by file size, even though a listing reads no content.
        contents = read_listed_files(batch.coalesce(parallelism(batch.sparkSession)))
        load.add(CORRUPT_FILES, contents.damaged)
        load.add(COUNTS, count_words(contents.lines))

    def read(self) -> DataFrame:
        return self.store.read(COUNTS)

    def damaged(self) -> DataFrame:
        """Return the files that were skipped because they could not be decompressed."""
        return self.store.read(CORRUPT_FILES)


class NewWords(StreamJob):
    """Emits each word once, at its first occurrence by ``received_at`` and ``line_id``.

    The vocabulary is kept in the state store, so a batch looks up only its own words, with no scan.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        # current_timestamp() is constant within a micro-batch and stays the same on replay.
        words = tokenize(stream).withColumn("batch_at", current_timestamp())
        return words.groupBy("word").agg(
            F.min(struct("received_at", "line_id", "text_id")).alias("first"),
            (F.min("batch_at") == F.max("batch_at")).alias("is_new"),
        )

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        load.add(FIRST_OCCURRENCES, batch.where("is_new").select("word", "first.*"))

    def read(self) -> DataFrame:
        return self.store.read(FIRST_OCCURRENCES)


class WordsByLengthExport(StreamJob):
    """Writes one file per word length and batch to ``folder``; :meth:`read` returns the manifest.

    The uid is derived from the batch ID, so a replayed batch overwrites its own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        folder: Location,
        prefix: str = LENGTH_NAMES.prefix,
    ) -> None:
        super().__init__(spark, root)
        self._folder = folder
        self._prefix = prefix

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        file_names = KeyedNames(prefix=self._prefix, uid=f"b{batch_id:010d}")
        load.add(
            MANIFEST, write_occurrences(count_words(batch), self._folder, file_names)
        )

    def read(self) -> DataFrame:
        return self.store.read(MANIFEST)
