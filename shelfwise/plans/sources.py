"""Named access to the source tables of one folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.calendar import checked_calendar
from shelfwise.operators.sales import union_channels
from shelfwise.sources.tables import read_source


class Sources:
    """The raw layer as a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def lines(self) -> DataFrame:
        """Sales lines of both channels in one shape."""
        return union_channels(self.table("catalog_sales"), self.table("web_sales"))

    def calendar(self, require_weeks: bool = True) -> DataFrame:
        """The calendar, proven small enough to broadcast and, by default, fault free."""
        return checked_calendar(self.table("date_dim"), require_weeks=require_weeks)

    def inventory(self) -> DataFrame:
        return self.table("inventory")
