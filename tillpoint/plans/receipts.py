"""Jobs that ingest the POS receipt feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import ingest
from tillpoint.plans.inputs import REPORT_AS_OF, receipts
from tillpoint.session import scratch_path
from tillpoint.sources.receipt_tables import ReceiptTables
from tillpoint.sources.sinks import store_table, stored
from tillpoint.sources.tables import Tables

# The stored tables hold what was fetched before; the batch is the rest.
BATCH_FROM = "2026-06-01 00:00:00"


def ingest_receipts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Deduplicated receipts table; the first valid delivery of each id wins.

    Receipts and their lines are stored by sale date, and beside them the deliveries
    that cannot be stored.
    """
    feed, folder = Tables(spark, tables_dir).receipt_feed, store_dir or scratch_path(spark, "ingest_receipts")
    store_table(ingest.receipt_rejects(feed), f"{folder}/quarantine")
    return ReceiptTables(spark, folder).create(*ingest.ingest_feed(feed)).receipts()


@stored("lines")
def ingest_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines; each receipt keeps the lines of its last valid delivery."""
    return ingest.ingest_receipt_lines(Tables(spark, tables_dir).receipt_feed)


@stored("quarantine")
def receipt_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed deliveries without a receipt id or a readable sale time."""
    return ingest.receipt_rejects(Tables(spark, tables_dir).receipt_feed)


def parse_receipt_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivery as a flat header, before deduplication by id."""
    return ingest.parse_receipt_deliveries(Tables(spark, tables_dir).receipt_feed)


def incremental_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next fetch window of the receipt poller at the report clock."""
    return ingest.incremental_window(receipts(spark, tables_dir), REPORT_AS_OF)


def merge_receipt_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """What merging the deliveries since ``BATCH_FROM`` changes in the stored tables.

    The merged receipts and lines, and the rejected deliveries, are stored.
    """
    feed, folder = Tables(spark, tables_dir).receipt_feed, store_dir or scratch_path(spark, "merge_receipt_batch")
    fetched = F.col("fetched_at") < F.lit(BATCH_FROM).cast("timestamp_ntz")
    tables = ReceiptTables(spark, folder).create(*ingest.ingest_feed(feed.where(fetched)))
    store_table(ingest.receipt_rejects(feed.where(~fetched)), f"{folder}/quarantine")
    batch, batch_lines = ingest.ingest_feed(feed.where(~fetched))
    replaced = store_table(tables.lines().join(batch, "receipt_id", "left_semi"), f"{folder}/replaced_lines")
    merged = tables.merge(batch, batch_lines)
    return ingest.merge_report(merged, replaced, tables.receipts(), tables.lines())


def audit_receipt_feed(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Receipts against their lines and deliveries, per terminal and sale date.

    Receipts whose amount differs from the total of their lines are stored with both.
    """
    folder = store_dir or scratch_path(spark, "audit_receipt_feed")
    checks = store_table(ingest.check_receipts(Tables(spark, tables_dir).receipt_feed), f"{folder}/checks")
    mismatched = checks.where("amount <> line_total").select("receipt_id", "terminal_id", "sale_date", "amount", "line_total")
    store_table(mismatched, f"{folder}/mismatched")
    return ingest.audit_report(checks)
