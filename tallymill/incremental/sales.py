"""Incremental sales totals that handle new sales, redeliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.analysis.sales import VERSION_COLUMNS
from tallymill.functions.amounts import (
    DECIMAL_TYPE,
    finite_or_null,
    decimal_part,
    combine_amount_parts,
    residual_part,
)
from tallymill.functions.times import utc_day
from tallymill.incremental.store import LatestTable, Load, Store, SummedTable
from tallymill.runtime.storage import Location

SALES = LatestTable("sales", "sale_id bigint", VERSION_COLUMNS, ordered_by="sale_id")
_SUM_COLUMNS = f"n_sales bigint, fixed {DECIMAL_TYPE}, rest double"
PERSON_TOTALS = SummedTable("person_totals", "person string", _SUM_COLUMNS)
DAILY_TOTALS = SummedTable("daily_totals", "sale_day date, person string", _SUM_COLUMNS)


class SalesTotals:
    """The latest version of each sale, with totals per person or per UTC day and person.

    A correction retracts the sale's previous contribution, even if its person or day changed.
    Rows may arrive in any order.
    """

    def __init__(
        self, spark: SparkSession, root: Location, *, daily: bool = False
    ) -> None:
        self.store = Store(spark, root)
        self._totals = DAILY_TOTALS if daily else PERSON_TOTALS

    def merge(self, load_id: str | int, sales: DataFrame) -> bool:
        """Merge a load of sales. Do nothing and return ``False`` if it was already applied."""
        return self.store.apply(
            load_id, lambda load: upsert_sales(load, sales, self._totals)
        )

    def read(self) -> DataFrame:
        """Return the current ``n_sales`` and ``total``, rounded to two decimal places."""
        return round_totals(self.store.read(self._totals))

    def current_sales(self) -> DataFrame:
        """Return the latest version of each sale."""
        return self.store.read(SALES)


def upsert_sales(load: Load, sales: DataFrame, totals: SummedTable) -> None:
    """Upsert sales and adjust ``totals`` by the difference between the new and old versions."""
    upserted = load.upsert(SALES, sales.withColumn("amount", finite_or_null("amount")))

    def get_contributions(version: str) -> DataFrame:
        df = upserted.select(f"{version}.*").withColumn("sale_day", utc_day("sold_at"))
        return df.dropna(subset=[*totals.key_names, "amount"]).withColumns(
            {
                "n_sales": lit(1),
                "fixed": decimal_part("amount"),
                "rest": residual_part("amount"),
            }
        )

    load.add(
        totals, totals.difference(get_contributions("new"), get_contributions("old"))
    )


def round_totals(totals: DataFrame) -> DataFrame:
    """Combine the stored sums into a ``total`` rounded to two decimal places."""
    return totals.withColumn(
        "total", F.round(combine_amount_parts("fixed", "rest"), 2)
    ).drop("fixed", "rest")
