"""Sales report jobs over the ingested receipts and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import sales
from tillpoint.operators.scope import Scope
from tillpoint.plans.inputs import receipts, receipts_and_lines
from tillpoint.session import scratch_path
from tillpoint.sources.receipt_tables import ReceiptTables
from tillpoint.sources.sinks import store_table
from tillpoint.sources.tables import Tables

# Example report scope: one store terminal over one month.
EXAMPLE_SCOPE = Scope(dt.date(2026, 3, 1), dt.date(2026, 3, 31), "TRM463D3180")


def date_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sales date over all stored receipts."""
    return sales.date_limits(receipts(spark, tables_dir))


def report_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default dashboard period: the last 31 sales days, clamped to the data."""
    return sales.report_period(receipts(spark, tables_dir))


def scope_receipts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Receipts of the example terminal within the example month, from the stored table."""
    tables = ReceiptTables(spark, store_dir or scratch_path(spark, "scope_receipts"))
    return tables.create(receipts(spark, tables_dir)).receipts(EXAMPLE_SCOPE)


def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-receipt amount, line quantity and cost of goods."""
    r, l = receipts_and_lines(spark, tables_dir)
    return sales.receipt_totals(r, l)


def daily_opex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating cost charged to each sales day across all started stores."""
    return sales.daily_opex(receipts(spark, tables_dir), Tables(spark, tables_dir).store_terminals)


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline sales figures over all receipts."""
    r, l = receipts_and_lines(spark, tables_dir)
    return sales.sales_summary(r, l, Tables(spark, tables_dir).store_terminals)


def daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue and profit after opex for every day with sales."""
    r, l = receipts_and_lines(spark, tables_dir)
    return sales.daily_profit(r, l, Tables(spark, tables_dir).store_terminals)


def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and header revenue by hour of day."""
    return sales.hourly_load(receipts(spark, tables_dir))


def loyalty_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and revenue of loyalty clients versus anonymous buyers."""
    return sales.loyalty_split(receipts(spark, tables_dir))


def store_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals ranked by header revenue."""
    return sales.store_ranking(receipts(spark, tables_dir))


def cashier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, revenue and working days per cashier and terminal."""
    return sales.cashier_report(sales.cashier_stats(receipts(spark, tables_dir)))


def cashier_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cashiers ranked within each terminal, with their average ticket."""
    return sales.cashier_leaderboard(sales.cashier_stats(receipts(spark, tables_dir)))


def label_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store name of every receipt's terminal, falling back to the id."""
    labelled = sales.label_stores(
        receipts(spark, tables_dir), Tables(spark, tables_dir).store_terminals
    )
    return labelled.select("receipt_id", "terminal_id", "store_name")


def cashier_shift_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured shift length per cashier, terminal and day."""
    return sales.cashier_shift_hours(receipts(spark, tables_dir))


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the chain and each terminal for the default period.

    Daily profit, hourly load and loyalty split of the same scopes are stored beside
    them in the shared folder.
    """
    folder = scratch_path(spark, "refresh_dashboard")
    r, l = receipts_and_lines(spark, tables_dir)
    # the reports below share the period's receipts and daily sums
    recent = store_table(sales.in_report_period(r), f"{folder}/receipts")
    daily = store_table(sales.daily_scopes(recent, l, Tables(spark, tables_dir).store_terminals), f"{folder}/daily_sums")
    store_table(sales.dashboard_days(daily), f"{folder}/daily_profit")
    store_table(sales.dashboard_hours(recent), f"{folder}/hourly_load")
    store_table(sales.dashboard_loyalty(recent), f"{folder}/loyalty_split")
    return store_table(sales.dashboard_figures(daily), f"{folder}/summary")


def forecast_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily revenue of every terminal in June 2026, from earlier sales."""
    return sales.forecast_store_sales(receipts(spark, tables_dir), dt.date(2026, 6, 1))
