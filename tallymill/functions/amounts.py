"""Double-precision sums that do not depend on summation order.

Each amount is split into a *decimal* part, which adds and subtracts exactly, and a *residual* that
the decimal cannot represent. The residual is zero for ordinary monetary values, and the entire
amount for NaN, infinities and out-of-range values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, when

from tallymill.functions.text import as_column

DECIMAL_TYPE = "decimal(38,6)"
_DECIMAL_LIMIT = 1e18


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(amount) < math.inf, as_column(amount))


def decimal_part(amount: Column | str) -> Column:
    """Return the part of an amount that is summed as a decimal."""
    in_range = when(F.abs(amount) >= _DECIMAL_LIMIT, 0.0).otherwise(as_column(amount))
    return in_range.cast(DECIMAL_TYPE)


def residual_part(amount: Column | str) -> Column:
    """Return the part of an amount that is summed as a double."""
    return as_column(amount) - decimal_part(amount).cast("double")


def combine_amount_parts(decimal: Column | str, residual: Column | str) -> Column:
    """Combine the decimal and residual parts, or their sums, into a double."""
    return as_column(decimal).cast("double") + as_column(residual)


def stable_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, propagating NaN and infinities as ``sum`` does."""
    return combine_amount_parts(
        F.sum(decimal_part(amount)), F.sum(residual_part(amount))
    )


def format_amount(amount: Column | str) -> Column:
    """Format an amount to two decimal places, with no exponent, grouping or negative zero."""
    return format_string("%.2f", F.round(amount, 2) + 0.0)
