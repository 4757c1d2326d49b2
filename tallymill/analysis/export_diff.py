"""Line-level diff between two exports of the same keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, every, lit, some, when

from tallymill.functions.file_names import KeyedNames
from tallymill.runtime.storage import Location
from tallymill.sources.exports import list_current_keyed_files
from tallymill.sources.files import read_files


def diff_exports(
    spark: SparkSession, old_dir: Location, new_dir: Location, names: KeyedNames
) -> DataFrame:
    """Return each ``data_key`` and ``line`` pair whose count differs between the two exports.

    Adds ``n_old``, ``n_new``, ``change`` (``gained`` or ``lost``) and ``key_status`` (``added`` or
    ``removed`` if only one export has a file for the key, otherwise ``changed``). Line order is
    ignored, and neither directory is modified. Both are read in blocks and aggregated in a single
    shuffle on key and line, so a hot key is spread across all tasks.
    """
    old_files = list_current_keyed_files(spark, old_dir, names).withColumn(
        "is_new", lit(False)
    )
    files = old_files.union(
        list_current_keyed_files(spark, new_dir, names).withColumn("is_new", lit(True))
    )
    key_window = Window.partitionBy("data_key")
    key_status = (
        when(every("is_new").over(key_window), "added")
        .when(some("is_new").over(key_window), "changed")
        .otherwise("removed")
    )
    change = when(col("n_new") > col("n_old"), "gained").otherwise("lost")
    return (
        read_files(files.withColumn("key_status", key_status), verbatim=True)
        .groupBy("data_key", "line", "key_status")
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .where(col("n_old") != col("n_new"))
        .select(
            "data_key", "line", "n_old", "n_new", change.alias("change"), "key_status"
        )
    )
