"""Streaming daily sales totals that accept arbitrarily late data."""

from pyspark.sql import DataFrame

from tallymill.incremental.sales import DAILY_TOTALS, upsert_sales, round_totals
from tallymill.incremental.store import Load
from tallymill.streaming.job import StreamJob


class DailySalesTotals(StreamJob):
    """Aggregates sales per person and UTC day, handling duplicates and corrections in any order.

    A sale can be corrected at any time, so no watermark could bound Spark's state. The latest
    version of each sale is stored in a table instead.
    """

    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        upsert_sales(load, batch, DAILY_TOTALS)

    def read(self) -> DataFrame:
        return round_totals(self.store.read(DAILY_TOTALS))
