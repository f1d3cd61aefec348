"""Product analytics jobs over the ingested receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import products
from tillpoint.plans.inputs import lines, receipts_and_lines
from tillpoint.sources.tables import Tables

# Search term of the example cross-sell report.
CROSS_SELL_TERM = "latte"


def item_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per item name."""
    r, l = receipts_and_lines(spark, tables_dir)
    return products.item_revenue(r, l)


def categorize_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every distinct sold item name."""
    return products.categorize_items(
        lines(spark, tables_dir), Tables(spark, tables_dir).category_rules
    )


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per category in rule order."""
    r, l = receipts_and_lines(spark, tables_dir)
    return products.category_revenue(r, l, Tables(spark, tables_dir).category_rules)


def abc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 items with their cumulative revenue share."""
    r, l = receipts_and_lines(spark, tables_dir)
    return products.abc_curve(r, l, k=50)


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 item pairs bought together most often."""
    r, l = receipts_and_lines(spark, tables_dir)
    return products.basket_pairs(r, l, k=15)


def cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 items bought with an item matching the example term."""
    r, l = receipts_and_lines(spark, tables_dir)
    return products.cross_sell(r, l, CROSS_SELL_TERM, k=5)
