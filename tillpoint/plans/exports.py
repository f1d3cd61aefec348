"""Export jobs: reports written as files for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.plans.sales import daily_profit
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import export_report

DAILY_PROFIT_SCHEMA = "sale_date date, revenue double, profit double"


def export_daily_profit(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the daily profit report as JSON records and Parquet.

    Written under ``path`` (by default a new folder below the session's
    checkpoint root) and returned as read back from the JSON records.
    """
    target = path or scratch_path(spark, "export-daily-profit")
    written = export_report(daily_profit(spark, tables_dir), target)
    return spark.read.schema(DAILY_PROFIT_SCHEMA).json(written["json"])
