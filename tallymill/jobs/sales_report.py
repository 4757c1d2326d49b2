"""Daily text reports of sales totals per person."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from tallymill.analysis.sales import current_sales
from tallymill.functions.amounts import format_amount, stable_sum
from tallymill.functions.file_names import KeyedNames
from tallymill.functions.text import format_pair
from tallymill.functions.times import utc_day
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location
from tallymill.sinks.export import ExportResult
from tallymill.sinks.keyed import write_per_key
from tallymill.sinks.quarantine import ExportRun, null_checks, quarantine_invalid_rows

REPORT_NAMES = KeyedNames(prefix="sales-")
_HEADER, _BODY, _FOOTER = range(3)


def publish_daily_reports(
    sales: DataFrame,
    folder: Location,
    *,
    names: KeyedNames = REPORT_NAMES,
    quarantine: Location | None = None,
) -> ExportResult:
    """Write a file per UTC day: ``# <day>``, sorted ``person: total`` lines, ``# total: <sum>``.

    Uses the latest version of each sale. Sales with a null person, amount or time are quarantined.
    """
    latest_sales = materialize(current_sales(sales))
    checks = null_checks("person", "amount", "sold_at")
    valid_sales, rejected = quarantine_invalid_rows(
        latest_sales, checks, quarantine, ExportRun(folder, names)
    )
    totals = (
        valid_sales.withColumn("day", utc_day("sold_at").cast("string"))
        .groupingSets([["day", "person"], ["day"]], "day", "person")
        .agg(format_amount(stable_sum("amount")).alias("total"))
    )

    def build_entry(section: int, line: Column) -> Column:
        return struct(lit(section).alias("section"), line.alias("line"))

    header_and_footer = array(
        build_entry(_HEADER, concat(lit("# "), "day")),
        build_entry(_FOOTER, format_pair(lit("# total"), "total")),
    )
    body = array(build_entry(_BODY, format_pair("person", "total")))
    entries = when(col("person").isNull(), header_and_footer).otherwise(body)
    lines = materialize(totals.select("day", "person", inline(entries)))
    sort_cols = ["section", "person"]
    export = write_per_key(
        lines, "day", "line", folder, names=names, order_by=sort_cols
    )
    return replace(export, quarantined=rejected)
