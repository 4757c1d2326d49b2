"""Deduplication and statistics for sales records that may be redelivered or corrected later."""

import math
import sys
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallymill.functions.amounts import finite_or_null
from tallymill.runtime.tasks import to_struct_type

# A sale's latest version is the row that sorts highest on these columns, with nulls sorting lowest.
VERSION_COLUMNS = (
    "received_at timestamp, amount double, person string, sold_at timestamp"
)


def current_sales(sales: DataFrame) -> DataFrame:
    """Return the latest record for each ``sale_id``. NaN and infinite amounts become null."""
    return (
        sales.withColumn("amount", finite_or_null("amount"))
        .groupBy("sale_id")
        .agg(F.max(struct(*to_struct_type(VERSION_COLUMNS).names)).alias("latest"))
        .select("sale_id", "latest.*")
    )


def filter_finite_amounts(sales: DataFrame) -> DataFrame:
    """Drop rows whose amount is null, NaN or infinite."""
    return sales.where(finite_or_null("amount").isNotNull())


class AmountStatistics:
    """Mergeable aggregate for the count, mean, sample variance, min and max of finite amounts.

    Every finite double is an integer divided by a power of two, so sums are kept as exact integers.
    The result is therefore bit-identical regardless of row order or partitioning. An accumulator is
    ``(scale, n, total, sum_sq, min_value, max_value)``, with amounts summed in units of
    ``1 / scale``.
    """

    schema = "n bigint, mean_amount double, var_amount double, min_amount double, max_amount double"

    def start(self) -> tuple:
        return 1, 0, 0, 0, math.inf, -math.inf

    def add(self, accumulator: tuple, value: float) -> tuple:
        numerator, scale = value.as_integer_ratio()
        return self.merge(
            accumulator, (scale, 1, numerator, numerator * numerator, value, value)
        )

    def merge(self, left: tuple, right: tuple) -> tuple:
        high_scale_acc, low_scale_acc = (
            (left, right) if left[0] >= right[0] else (right, left)
        )
        scale, n, total, sum_sq, min_value, max_value = high_scale_acc
        other_scale, other_n, other_total, other_sum_sq, other_min, other_max = (
            low_scale_acc
        )
        factor = scale // other_scale
        return (
            scale,
            n + other_n,
            total + other_total * factor,
            sum_sq + other_sum_sq * factor * factor,
            min(min_value, other_min),
            max(max_value, other_max),
        )

    def finish(self, accumulator: tuple) -> tuple:
        scale, n, total, sum_sq, min_value, max_value = accumulator
        variance = None
        if n > 1:
            exact_variance = Fraction(
                n * sum_sq - total * total, n * (n - 1) * scale * scale
            )
            variance = (
                float(exact_variance)
                if exact_variance <= sys.float_info.max
                else math.inf
            )
        return n, total / (n * scale), variance, min_value, max_value
