"""The stored receipts and their lines, filed by sale date.

Reports of some days read only the folders of those days. A merge adds files for new
receipts and rewrites the lines of the days that the batch touches; all other files
stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.scope import ALL, Scope, scope_receipts
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import store_table

RECEIPTS = (
    "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), terminal_id string, "
    "cashier_name string, client_id string, sale_date date"
)
LINES = (
    "receipt_id string, line_no int, item_name string, quantity decimal(18,2), price decimal(18,2), "
    "total decimal(18,2), sale_date date"
)


class ReceiptTables:
    """Receipts and lines below one folder, each in a subfolder per sale date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.receipts_path = f"{folder.rstrip('/')}/receipts"
        self.lines_path = f"{folder.rstrip('/')}/lines"

    def create(self, receipts: DataFrame, lines: DataFrame | None = None) -> ReceiptTables:
        """Write both tables, replacing earlier ones."""
        dated = receipts.withColumn("sale_date", F.to_date("transaction_time"))
        _write(dated, self.receipts_path, "overwrite")
        if lines is not None:
            days = self._open(self.receipts_path, RECEIPTS).select("receipt_id", "sale_date")
            _write(lines.join(days, "receipt_id"), self.lines_path, "overwrite")
        return self

    def receipts(self, scope: Scope = ALL) -> DataFrame:
        """Receipts inside the scope, read from the folders of its days alone."""
        stored = self._open(self.receipts_path, RECEIPTS)
        days = scope.day_predicate("sale_date")
        return scope_receipts(stored if days is None else stored.where(days), scope).drop("sale_date")

    def lines(self, days: list[dt.date] | None = None) -> DataFrame:
        """Receipt lines, of all receipts or of those sold on some days."""
        stored = self._open(self.lines_path, LINES).where("receipt_id IS NOT NULL")
        return (stored if days is None else stored.where(F.col("sale_date").isin(days))).drop("sale_date")

    def merge(self, batch: DataFrame, batch_lines: DataFrame) -> DataFrame:
        """Add new receipts, and replace the lines of every receipt in the batch.

        ``batch`` has one header per receipt id; stored headers win. Returns the ids of the
        batch with ``is_new`` and ``sale_date``. Merging a batch again changes nothing, so a
        merge that broke off is simply repeated.
        """
        staging = scratch_path(self.spark, "receipt-merge")
        stored = self._open(self.receipts_path, RECEIPTS).select("receipt_id", F.col("sale_date").alias("stored_date"))
        filed = batch.join(stored, "receipt_id", "left").select(
            *batch.columns,
            F.col("stored_date").isNull().alias("is_new"),
            F.coalesce("stored_date", F.to_date("transaction_time")).alias("sale_date"),
        )
        filed = store_table(filed, f"{staging}/receipts")
        ids = filed.select("receipt_id", "is_new", "sale_date")
        days = [r[0] for r in ids.select("sale_date").distinct().collect()]  # one value per calendar day
        kept = self._open(self.lines_path, LINES).where(F.col("sale_date").isin(days) & F.col("receipt_id").isNotNull())
        kept = kept.join(ids, "receipt_id", "left_anti")
        # a day is only replaced if it has a row, so each gets one without a receipt
        marks = ids.select("sale_date").distinct()
        changed = kept.unionByName(batch_lines.join(ids.drop("is_new"), "receipt_id")).unionByName(marks, allowMissingColumns=True)
        # written aside first: the days it replaces are also read
        _write(store_table(changed, f"{staging}/lines"), self.lines_path, "overwrite")
        _write(filed.where("is_new").drop("is_new"), self.receipts_path, "append")
        return ids

    def _open(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)


def _write(df: DataFrame, path: str, mode: str) -> None:
    """Write the days that ``df`` has rows of, large ones as several files."""
    writer = df.hint("rebalance", "sale_date").write.mode(mode).partitionBy("sale_date")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
