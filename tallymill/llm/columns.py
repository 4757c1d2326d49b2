"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    zeroifnull,
)


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with the empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def word_count(column: Column | str = "text") -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, scan_step)

    return let(values, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode(F.array(struct_expr)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
