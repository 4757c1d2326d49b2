"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared directory before the next stage reads it. Every stage
except the last preserves its input columns. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.language import filter_by_language_score, train_language_filters
from tallymill.llm.queries import mix_for_training, pack_for_training
from tallymill.llm.secret_scan import calibrate_cutoffs, redact_secrets
from tallymill.llm.tables import read_documents
from tallymill.runtime.scratch import release, write_scratch_table, write_table
from tallymill.runtime.session import get_or_create_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no language.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` does not exclude
    a row, unless all labels are null and there is no training data. Duplicate rows are kept or
    dropped together.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingles, 0.8 similarity).

    Texts without words never count as near-duplicates. The result has one row per id, and rows
    with a null id are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped; null texts remain null."""
    redacted = redact_secrets(docs, calibrate_cutoffs(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    A null source is treated as a separate source, a null text counts as zero words, and duplicate
    rows are sampled together.
    """
    return mix_for_training(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk of every row with its token ``ids``, ``sequence_id`` and ``offset``.

    A document sampled twice is packed twice. A null or empty text yields only the end token.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    scratch_tables = []
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
        release(*scratch_tables)
        scratch_tables = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    write_table(
        run(get_or_create_session("corpus-pipeline"), arguments.tables),
        arguments.output,
    )
