"""Pre-order and menu jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import menu, preorders
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import store_table, stored
from tillpoint.sources.tables import Tables


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return preorders.validate_preorders(t.preorder_payloads, t.guests, t.bot_events, t.menu_catalog)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preorders.ingest_preorders(_validated(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preorders.preorder_lines(_validated(spark, tables_dir))


def ingest_preorders(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Accepted pre-orders as order headers; their lines and the refused ones are stored too."""
    folder = store_dir or scratch_path(spark, "ingest_preorders")
    validated = store_table(_validated(spark, tables_dir), f"{folder}/validated")
    store_table(preorders.preorder_rejects(validated), f"{folder}/quarantine")
    store_table(preorders.preorder_lines(validated), f"{folder}/lines")
    return store_table(preorders.ingest_preorders(validated), f"{folder}/orders")


@stored("order_lines")
def preorder_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows of accepted pre-orders."""
    return _lines(spark, tables_dir)


@stored("quarantine")
def preorder_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused pre-orders with the reason."""
    return preorders.preorder_rejects(_validated(spark, tables_dir))


def order_status(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current status of every accepted pre-order; the orders with it are stored."""
    folder = store_dir or scratch_path(spark, "order_status")
    updated = preorders.order_status(_orders(spark, tables_dir), Tables(spark, tables_dir).bot_events)
    return store_table(updated, f"{folder}/orders").select("order_id", "status")


def active_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff currently on shift per terminal."""
    t = Tables(spark, tables_dir)
    return preorders.active_shifts(t.bot_events, t.guests)


def route_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients of each accepted pre-order."""
    t = Tables(spark, tables_dir)
    return preorders.route_orders(_orders(spark, tables_dir), t.bot_events, t.guests)


def order_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kitchen ticket per accepted pre-order."""
    t = Tables(spark, tables_dir)
    return preorders.order_tickets(
        _orders(spark, tables_dir), _lines(spark, tables_dir), t.menu_catalog, t.store_terminals
    )


def last_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's most recent pre-order with its lines."""
    return preorders.last_orders(_orders(spark, tables_dir), _lines(spark, tables_dir))


def reprice_last_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last orders rebuilt as carts at today's prices."""
    last = preorders.last_orders(_orders(spark, tables_dir), _lines(spark, tables_dir))
    return preorders.reprice_last_orders(last, Tables(spark, tables_dir).menu_catalog)


def conform_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid menu items with defaults filled in."""
    return menu.conform_menu_items(Tables(spark, tables_dir).menu_catalog)


@stored("menu")
def apply_menu_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu after applying all dashboard patches."""
    t = Tables(spark, tables_dir)
    return menu.apply_menu_changes(t.menu_catalog, t.menu_changes)


def menu_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available items grouped by category."""
    return menu.menu_by_category(Tables(spark, tables_dir).menu_catalog)


def menu_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price list per size with each item's lowest price."""
    return menu.menu_prices(Tables(spark, tables_dir).menu_catalog)


def default_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default size and modifier choices per available item."""
    t = Tables(spark, tables_dir)
    return menu.default_options(t.menu_catalog, t.modifier_options)


def price_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of every accepted pre-order line."""
    t = Tables(spark, tables_dir)
    return menu.price_cart_lines(_lines(spark, tables_dir), t.menu_catalog, t.modifier_options)


def cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed order totals compared with the submitted totals."""
    t = Tables(spark, tables_dir)
    priced = menu.price_cart_lines(_lines(spark, tables_dir), t.menu_catalog, t.modifier_options)
    return menu.cart_totals(_orders(spark, tables_dir), priced)


def add_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every menu item submitted once more as a new one; the longer menu is stored."""
    current = Tables(spark, tables_dir).menu_catalog
    folder = scratch_path(spark, "add_menu_items")
    added = menu.new_menu_items(current, current.withColumnRenamed("menu_item_id", "source_item_id"))
    added = store_table(added, f"{folder}/added")
    store_table(current.unionByName(added.drop("source_item_id")), f"{folder}/menu")
    return added


def preorder_service_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each terminal prepares pre-orders and how long they wait."""
    return preorders.service_times(_orders(spark, tables_dir), Tables(spark, tables_dir).bot_events)
