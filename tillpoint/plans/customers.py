"""Customer analytics jobs: RFM, cohorts and approximate dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import customers
from tillpoint.plans.inputs import REPORT_AS_OF, receipts


def rfm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and segment of every client."""
    return customers.rfm_customers(receipts(spark, tables_dir), REPORT_AS_OF)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clients in each RFM segment."""
    return customers.rfm_segments(customers.rfm_customers(receipts(spark, tables_dir), REPORT_AS_OF))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active clients per first-purchase month and activity month."""
    return customers.cohort_activity(receipts(spark, tables_dir))


def approx_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort activity with approximate distinct counting."""
    return customers.approx_cohort_activity(receipts(spark, tables_dir))


def approx_daily_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and approximate distinct clients per sales day."""
    return customers.approx_daily_unique_clients(receipts(spark, tables_dir))


def approx_ticket_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate receipt amount percentiles per terminal."""
    return customers.approx_ticket_percentiles(receipts(spark, tables_dir))
