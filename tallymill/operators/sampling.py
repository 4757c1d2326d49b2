"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tallymill.operators.ordering import top_per_key


def sample_per_key(
    df: DataFrame, key: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per non-null key, uniformly and without replacement.

    Rows are deduplicated, then ranked by a seeded hash of ``id_col``, so the sample does not depend
    on row order or partitioning. Adds ``n_rows``, the number of distinct rows for the key.
    """
    deduplicated = df.where(col(key).isNotNull()).distinct()
    sampled = top_per_key(
        deduplicated, [key], [xxhash64(lit(seed), id_col), id_col], size
    )
    group_sizes = deduplicated.groupBy(key).agg(count("*").alias("n_rows"))
    return sampled.join(group_sizes, key).select(*df.columns, "n_rows")
