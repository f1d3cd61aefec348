"""Every job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck_connection, duck_rows, spark_rows
from table_folders import data_dir
from tillpoint.plans import (
    customers,
    customers_sql,
    members,
    members_sql,
    preorders,
    preorders_sql,
    products,
    products_sql,
    receipts,
    receipts_sql,
    sales,
    sales_sql,
    weather,
    weather_sql,
)

CASES = {
    "ingest_receipts": (receipts.ingest_receipts, receipts_sql.INGEST_RECEIPTS),
    "ingest_receipt_lines": (receipts.ingest_receipt_lines, receipts_sql.INGEST_RECEIPT_LINES),
    "receipt_rejects": (receipts.receipt_rejects, receipts_sql.RECEIPT_REJECTS),
    "parse_receipt_deliveries": (receipts.parse_receipt_deliveries, receipts_sql.PARSE_RECEIPT_DELIVERIES),
    "audit_receipt_feed": (receipts.audit_receipt_feed, receipts_sql.AUDIT_RECEIPT_FEED),
    "unify_customers": (members.unify_customers, members_sql.UNIFY_CUSTOMERS),
    "referral_results": (members.referral_results, members_sql.REFERRAL_RESULTS),
    "incremental_window": (receipts.incremental_window, receipts_sql.INCREMENTAL_WINDOW),
    "date_limits": (sales.date_limits, sales_sql.DATE_LIMITS),
    "report_period": (sales.report_period, sales_sql.REPORT_PERIOD),
    "scope_receipts": (sales.scope_receipts, sales_sql.SCOPE_RECEIPTS),
    "receipt_totals": (sales.receipt_totals, sales_sql.RECEIPT_TOTALS),
    "daily_opex": (sales.daily_opex, sales_sql.DAILY_OPEX),
    "sales_summary": (sales.sales_summary, sales_sql.SALES_SUMMARY),
    "daily_profit": (sales.daily_profit, sales_sql.DAILY_PROFIT),
    "hourly_load": (sales.hourly_load, sales_sql.HOURLY_LOAD),
    "loyalty_split": (sales.loyalty_split, sales_sql.LOYALTY_SPLIT),
    "store_ranking": (sales.store_ranking, sales_sql.STORE_RANKING),
    "cashier_stats": (sales.cashier_stats, sales_sql.CASHIER_STATS),
    "cashier_leaderboard": (sales.cashier_leaderboard, sales_sql.CASHIER_LEADERBOARD),
    "label_stores": (sales.label_stores, sales_sql.LABEL_STORES),
    "item_revenue": (products.item_revenue, products_sql.ITEM_REVENUE),
    "categorize_items": (products.categorize_items, products_sql.CATEGORIZE_ITEMS),
    "category_revenue": (products.category_revenue, products_sql.CATEGORY_REVENUE),
    "abc_curve": (products.abc_curve, products_sql.ABC_CURVE),
    "basket_pairs": (products.basket_pairs, products_sql.BASKET_PAIRS),
    "cross_sell": (products.cross_sell, products_sql.CROSS_SELL),
    "rfm_customers": (customers.rfm_customers, customers_sql.RFM_CUSTOMERS),
    "rfm_segments": (customers.rfm_segments, customers_sql.RFM_SEGMENTS),
    "cohort_activity": (customers.cohort_activity, customers_sql.COHORT_ACTIVITY),
    "conform_guests": (members.conform_guests, members_sql.CONFORM_GUESTS),
    "normalize_phones": (members.normalize_phones, members_sql.NORMALIZE_PHONES),
    "match_members_by_phone": (members.match_members_by_phone, members_sql.MATCH_MEMBERS_BY_PHONE),
    "resolve_pos_clients": (members.resolve_pos_clients, members_sql.RESOLVE_POS_CLIENTS),
    "referral_credits": (members.referral_credits, members_sql.REFERRAL_CREDITS),
    "register_members": (members.register_members, members_sql.REGISTER_MEMBERS),
    "member_eligibility": (members.member_eligibility, members_sql.MEMBER_ELIGIBILITY),
    "loyalty_cards": (members.loyalty_cards, members_sql.LOYALTY_CARDS),
    "migrate_cards": (members.migrate_cards, members_sql.MIGRATE_CARDS),
    "number_visits": (members.number_visits, members_sql.NUMBER_VISITS),
    "schedule_tasks": (members.schedule_tasks, members_sql.SCHEDULE_TASKS),
    "drain_due_tasks": (members.drain_due_tasks, members_sql.DRAIN_DUE_TASKS),
    "accrue_member_visits": (members.accrue_member_visits, members_sql.ACCRUE_MEMBER_VISITS),
    "grant_rewards": (members.grant_rewards, members_sql.GRANT_REWARDS),
    "credit_inventory": (members.credit_inventory, members_sql.CREDIT_INVENTORY),
    "available_rewards": (members.available_rewards, members_sql.AVAILABLE_REWARDS),
    "redeem_rewards": (members.redeem_rewards, members_sql.REDEEM_REWARDS),
    "record_feedback": (members.record_feedback, members_sql.RECORD_FEEDBACK),
    "low_rating_alerts": (members.low_rating_alerts, members_sql.LOW_RATING_ALERTS),
    "parse_weather": (weather.parse_weather, weather_sql.PARSE_WEATHER),
    "business_hours": (weather.business_hours, weather_sql.BUSINESS_HOURS),
    "hourly_weather_log": (weather.hourly_weather_log, weather_sql.HOURLY_WEATHER_LOG),
    "ingest_preorders": (preorders.ingest_preorders, preorders_sql.INGEST_PREORDERS),
    "preorder_lines": (preorders.preorder_lines, preorders_sql.PREORDER_LINES),
    "preorder_rejects": (preorders.preorder_rejects, preorders_sql.PREORDER_REJECTS),
    "order_status": (preorders.order_status, preorders_sql.ORDER_STATUS),
    "active_shifts": (preorders.active_shifts, preorders_sql.ACTIVE_SHIFTS),
    "route_orders": (preorders.route_orders, preorders_sql.ROUTE_ORDERS),
    "order_tickets": (preorders.order_tickets, preorders_sql.ORDER_TICKETS),
    "last_orders": (preorders.last_orders, preorders_sql.LAST_ORDERS),
    "reprice_last_orders": (preorders.reprice_last_orders, preorders_sql.REPRICE_LAST_ORDERS),
    "conform_menu_items": (preorders.conform_menu_items, preorders_sql.CONFORM_MENU_ITEMS),
    "menu_by_category": (preorders.menu_by_category, preorders_sql.MENU_BY_CATEGORY),
    "menu_prices": (preorders.menu_prices, preorders_sql.MENU_PRICES),
    "default_options": (preorders.default_options, preorders_sql.DEFAULT_OPTIONS),
    "price_cart_lines": (preorders.price_cart_lines, preorders_sql.PRICE_CART_LINES),
    "cart_totals": (preorders.cart_totals, preorders_sql.CART_TOTALS),
}

_CONNECTIONS: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.01")
    got = spark_rows(job(spark, folder))
    want = duck_rows(_duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["ingest_receipts", "ingest_receipt_lines", "daily_profit", "credit_inventory"])
def test_job_matches_reference_sql_on_smallest_tables(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.001")
    got = spark_rows(job(spark, folder))
    want = duck_rows(_duck(folder), sql)
    assert got == want, diff(got, want)
