"""Landed POS receipt pages: JSON files of ``{"rows": [...]}`` to feed rows.

The POS service returns receipts in pages. A fetcher lands each page as one
JSON file whose name carries the page number (``page-000123.json``); this
reader turns the pages into the flat feed layout (one row per delivered
receipt, ordered by page and position). An empty page gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Page layout as sent by the POS service (camelCase, money in minor units).
PAGE_SCHEMA = (
    "rows array<struct<id:string, createdAt:string, info:struct<dateTime:string, "
    "sum:decimal(18,2), deviceSerialNumber:string, cashierInfo:struct<positionAndSurname:string>, "
    "customerInfo:struct<externalId:string>>, positions:array<struct<info:struct<name:string, "
    "quantity:decimal(18,6), finalPrice:decimal(18,2)>>>>>"
)


def pages_to_feed(pages: DataFrame) -> DataFrame:
    """Feed rows from page rows with ``page_id``, ``fetched_at`` and ``rows``."""
    exploded = pages.select("page_id", "fetched_at", F.posexplode("rows").alias("page_pos", "r"))
    return exploded.select(
        "page_id",
        F.col("page_pos").cast("int").alias("page_pos"),
        "fetched_at",
        F.col("r.id").alias("id"),
        F.col("r.createdAt").alias("created_at"),
        F.struct(
            F.col("r.info.dateTime").alias("date_time"),
            F.col("r.info.sum").alias("sum"),
            F.col("r.info.deviceSerialNumber").alias("device_serial_number"),
            F.struct(F.col("r.info.cashierInfo.positionAndSurname").alias("position_and_surname")).alias(
                "cashier_info"
            ),
            F.struct(F.col("r.info.customerInfo.externalId").alias("external_id")).alias("customer_info"),
        ).alias("info"),
        F.transform(
            "r.positions",
            lambda p: F.struct(
                p["info"]["name"].alias("name"),
                p["info"]["quantity"].alias("quantity"),
                p["info"]["finalPrice"].alias("final_price"),
            ),
        ).alias("positions"),
    )


def read_receipt_pages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read landed page files (batch or stream) as feed rows.

    ``page_id`` is the number in the file name and ``fetched_at`` the file's
    modification time, both taken from the file metadata column.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.schema(PAGE_SCHEMA).option("multiLine", "true").json(path)
    pages = raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"([0-9]+)", 1).cast("bigint").alias("page_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        "rows",
    )
    return pages_to_feed(pages)
