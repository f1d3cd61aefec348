"""Shared building blocks for jobs: ingested tables derived from the inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import ingest
from tillpoint.sources.tables import Tables

# Clock used by reports that need "now": the first instant after the data span.
REPORT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def receipts_and_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Receipts (R) and lines (L) ingested from the receipt feed.

    Both derive from one shared per-receipt aggregation; when a plan uses both,
    Spark reuses the aggregation's exchange instead of scanning twice.
    """
    return ingest.ingest_feed(Tables(spark, tables_dir).receipt_feed)


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts (R) ingested from the receipt feed."""
    return ingest.ingest_receipts(Tables(spark, tables_dir).receipt_feed)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines (L) ingested from the receipt feed."""
    return ingest.ingest_receipt_lines(Tables(spark, tables_dir).receipt_feed)
