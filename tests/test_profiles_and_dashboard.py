"""Dashboard, forecast, profiles and service times on small invented rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tillpoint.operators import customers, preorders, sales

RECEIPTS = "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), terminal_id string, client_id string"
LINES = "receipt_id string, item_name string, quantity decimal(18,2), total decimal(18,2)"
STORES = "terminal_id string, store_name string, monthly_opex decimal(18,2), opex_from date"


def _receipts(spark, rows):
    return spark.createDataFrame([(i, t, Decimal(a), s, c) for i, t, a, s, c in rows], RECEIPTS)


def test_dashboard_charges_each_scope_its_own_opex(spark):
    day = lambda d, h=9: dt.datetime(2026, 5, d, h)
    r = _receipts(spark, [("old", dt.datetime(2026, 3, 1), 999, "A", None), ("1", day(1), 100, "A", "c"), ("2", day(2), 50, "A", None), ("3", day(2, 23), 60, "X", "")])
    lines = spark.createDataFrame([("1", "tea", Decimal(3), Decimal(90)), ("3", "tea", Decimal(1), Decimal(60))], LINES)
    stores = spark.createDataFrame([("A", "a", Decimal(300), dt.date(2026, 5, 2)), ("B", "b", Decimal(600), None)], STORES)
    recent = sales.in_report_period(r)
    daily = sales.daily_scopes(recent, lines, stores)
    got = {row[0]: tuple(row)[1:] for row in sales.dashboard_figures(daily).collect()}
    # all stores cost 20 on the first day and 30 on the second
    assert got == {
        None: (3, 210.0, 160.0, 76.2, 1.3, 70.0),
        "A": (2, 150.0, 140.0, 93.3, 1.5, 75.0),
        "X": (1, 60.0, 30.0, 50.0, 1.0, 60.0),
    }
    days = {(row[0], row[1].day): tuple(row)[2:] for row in sales.dashboard_days(daily).collect()}
    assert days == {(None, 1): (90.0, 70.0), (None, 2): (60.0, 30.0), ("A", 1): (90.0, 90.0), ("A", 2): (0.0, -10.0), ("X", 2): (60.0, 30.0)}
    assert {tuple(x)[:3] for x in sales.dashboard_hours(recent).collect()} == {("A", 9, 2), ("X", 23, 1), (None, 9, 2), (None, 23, 1)}
    kinds = {tuple(x)[:3] for x in sales.dashboard_loyalty(recent).collect()}
    assert kinds == {("A", "Loyalty", 1), ("A", "Anonymous", 1), ("X", "Loyalty", 1), (None, "Loyalty", 2), (None, "Anonymous", 1)}


def test_dashboard_without_receipts_is_one_row_of_zeros(spark):
    none = _receipts(spark, [])
    daily = sales.daily_scopes(sales.in_report_period(none), spark.createDataFrame([], LINES), spark.createDataFrame([], STORES))
    assert [tuple(x) for x in sales.dashboard_figures(daily).collect()] == [(None, 0, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_forecast_follows_weekdays_and_ignores_later_sales(spark):
    first = dt.date(2026, 6, 1)  # a Monday
    past = [dt.datetime(2026, 6, 1, 12) - dt.timedelta(days=n) for n in range(1, 57)]
    rows = [(str(t), t, 200 if t.weekday() == 5 else 100, "A", None) for t in past]
    rows += [("late", dt.datetime(2026, 6, 1), 9999, "A", None), ("new", dt.datetime(2026, 6, 2), 1, "N", None), ("shut", dt.datetime(2026, 1, 5), 70, "S", None)]
    got = {(x.terminal_id, x.sale_date): x.predicted_revenue for x in sales.forecast_store_sales(_receipts(spark, rows), first, 7).collect()}
    assert len(got) == 14
    assert got["A", first] == pytest.approx(100) and got["A", dt.date(2026, 6, 6)] == pytest.approx(200)
    assert got["S", first] == 0


def test_profiles_share_clients_and_break_ties_by_text(spark):
    at = lambda d: dt.datetime(2026, 5, d)
    r = _receipts(spark, [("1", at(1), 10, "B", "c"), ("2", at(2), 20, "A", "c"), ("3", at(3), 5, "A", ""), ("4", at(4), 5, "A", None)])
    lines = [("1", "tea"), ("1", "tea"), ("1", "bun"), ("2", "tea"), ("3", "bun")]
    lines = spark.createDataFrame([(i, n, Decimal(1), Decimal(1)) for i, n in lines], LINES)
    members = spark.createDataFrame([(1, "c"), (2, "c"), (3, ""), (4, None)], "member_id long, client_id string")
    orders = spark.createDataFrame([(7, 4), (8, 4)], "order_id long, member_id long")
    rated = spark.createDataFrame([(1, 5), (1, 2), (3, None)], "member_id long, rating int")
    got = {x[0]: tuple(x)[1:] for x in customers.member_profiles(members, r, lines, orders, rated).collect()}
    shared = (2, Decimal("30.00"), at(2), "A", "tea", 0)
    nothing = (0, Decimal("0.00"), None, None, None)
    assert got == {1: (*shared, 3.5), 2: (*shared, None), 3: (*nothing, 0, None), 4: (*nothing, 2, None)}


def test_service_times_follow_the_order_of_events(spark):
    orders = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "order_id long, terminal_id string")
    minute = lambda m: dt.datetime(2026, 5, 1, 12, m)
    log = [(1, 0, 1, "ready"), (2, 1, 1, "accepted"), (3, 5, 1, "accepted"), (4, 11, 1, "ready"), (4, 11, 1, "ready"), (5, 10, 1, "completed"),
           (6, 14, 1, "completed"), (7, 2, 2, "accepted"), (8, 22, 2, "ready"), (9, 0, 3, "completed"), (10, 0, 99, "accepted")]
    events = spark.createDataFrame([(i, minute(m), "order_status", o, s) for i, m, o, s in log], "event_id long, event_time timestamp_ntz, action string, order_id long, argument string")
    got = {x[0]: tuple(x)[1:] for x in preorders.service_times(orders, events).collect()}
    assert got == {"A": (2, 2, 1, 15.0, 3.0), None: (1, 0, 0, None, None)}
