"""Hand-worked cases on small invented rows, including odd ones.

All rows here are made up for the tests: receipt ids, terminals, members,
phones and events are invented.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import customers, feedback, ingest, loyalty, members, menu, preorders, products, sales, weather
from tillpoint.operators.scope import Scope
from tillpoint.sources.tables import (
    BOT_EVENTS,
    CATEGORY_RULES,
    GUESTS,
    LOYALTY_PERKS,
    MENU_CATALOG,
    MENU_CHANGES,
    MODIFIER_OPTIONS,
    POS_CUSTOMERS,
    RECEIPT_FEED,
    STORE_TERMINALS,
    WEATHER_POLLS,
)

T = dt.datetime
D = dt.date

RECEIPTS = "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), terminal_id string, cashier_name string, client_id string"
LINES = "receipt_id string, line_no int, item_name string, quantity decimal(18,2), price decimal(18,2), total decimal(18,2), total_cost decimal(18,2)"


@pytest.fixture(scope="module")
def golden(spark):
    receipts = spark.createDataFrame(
        [
            ("r1", T(2026, 6, 30, 8, 15), Decimal("500.00"), "T1", "Anna", "c1"),
            ("r2", T(2026, 6, 30, 8, 45), Decimal("200.00"), "T2", "Boris", None),
            ("r3", T(2026, 7, 1, 10, 0), Decimal("750.00"), "T1", "Anna", "c1"),
            ("r4", T(2026, 7, 1, 23, 59, 59), Decimal("400.00"), "T2", "Boris", "c2"),
            ("r5", T(2026, 7, 3, 10, 30), Decimal("100.00"), "T1", "Vera", None),
        ],
        RECEIPTS,
    )
    m = Decimal
    lines = spark.createDataFrame(
        [
            ("r1", 1, "Latte", m("1"), m("300"), m("300"), m("100")),
            ("r1", 2, "Croissant", m("1"), m("200"), m("200"), m("80")),
            ("r2", 1, "Croissant", m("1"), m("200"), m("200"), m("80")),
            ("r3", 1, "Latte", m("1"), m("300"), m("300"), m("100")),
            ("r3", 2, "Latte", m("1"), m("250"), m("250"), m("100")),
            ("r3", 3, "Croissant", m("1"), m("200"), m("200"), None),
            ("r4", 1, "Iced Latte", m("1"), m("370"), m("370"), m("120")),
            ("r4", 2, "Latte syrup", m("2"), m("30"), m("60"), m("20")),
        ],
        LINES,
    )
    stores = spark.createDataFrame(
        [("T1", "One", Decimal("3000"), None), ("T2", "Two", Decimal("1500"), D(2026, 7, 1))],
        STORE_TERMINALS,
    )
    rules = spark.createDataFrame(
        [(1, "Food", ["croissant"]), (2, "Add-ons", ["syrup"]), (3, "Drinks", ["latte"])], CATEGORY_RULES
    )
    return receipts, lines, stores, rules


def test_sales_summary_all_and_one_terminal(golden):
    receipts, lines, stores, _ = golden
    row = sales.sales_summary(receipts, lines, stores, cogs_factor=0.971153).first()
    assert row.total_receipts == 5 and row.total_revenue == 1950.0
    assert row.total_profit == pytest.approx(967.3082, abs=1e-6)
    assert (row.margin_percent, row.upt, row.avg_ticket) == (49.6, 1.8, 390.0)
    t2 = sales.sales_summary(receipts, lines, stores, Scope(terminal_id="T2"), 0.971153).first()
    assert t2.total_receipts == 2 and t2.total_profit == pytest.approx(336.34634, abs=1e-6)
    assert (t2.margin_percent, t2.upt, t2.avg_ticket) == (56.1, 2.0, 300.0)


def test_daily_profit_keeps_days_without_lines(golden):
    receipts, lines, stores, _ = golden
    rows = sales.daily_profit(receipts, lines, stores, cogs_factor=0.971153).collect()
    got = [(r.sale_date, r.revenue, round(r.profit, 5)) for r in rows]
    assert got == [
        (D(2026, 6, 30), 700.0, 347.50022),
        (D(2026, 7, 1), 1180.0, 699.80798),
        (D(2026, 7, 3), 0.0, -150.0),
    ]


def test_empty_receipts_give_one_row_of_zeros(golden, spark):
    receipts, lines, stores, _ = golden
    row = sales.sales_summary(receipts.limit(0), lines.limit(0), stores).first()
    assert tuple(row) == (0, 0.0, 0.0, 0.0, 0.0, 0.0)
    limits = sales.date_limits(receipts.limit(0)).first()
    assert limits.min_date is None and limits.max_date is None


def test_hourly_loyalty_store_and_cashier_reports(golden):
    receipts, _, _, _ = golden
    hourly = [(r.hour_label, r.receipts_count, r.revenue) for r in sales.hourly_load(receipts).collect()]
    assert hourly == [("8:00", 2, 700.0), ("10:00", 2, 850.0), ("23:00", 1, 400.0)]
    split = {r.type: (r.receipts_count, r.total_revenue) for r in sales.loyalty_split(receipts).collect()}
    assert split == {"Loyalty": (3, 1650.0), "Anonymous": (2, 300.0)}
    ranking = [(r.terminal_id, r.rank) for r in sales.store_ranking(receipts).collect()]
    assert ranking == [("T1", 1), ("T2", 2)]
    stats = {(r.cashier_name, r.terminal_id): (r.receipts_count, r.total_revenue, r.shifts_count)
             for r in sales.cashier_report(sales.cashier_stats(receipts)).collect()}
    assert stats == {("Anna", "T1"): (2, 1250.0, 2), ("Boris", "T2"): (2, 600.0, 2), ("Vera", "T1"): (1, 100.0, 1)}


def test_scope_end_day_is_inclusive(golden):
    receipts, _, _, _ = golden
    ids = sorted(r.receipt_id for r in sales.scope_receipts(receipts, Scope("2026-07-01", "2026-07-01")).collect())
    assert ids == ["r3", "r4"]


def test_categories_abc_pairs_and_cross_sell(golden):
    receipts, lines, _, rules = golden
    cats = {r.category: r.revenue for r in products.category_revenue(receipts, lines, rules).collect()}
    assert cats == {"Food": 600.0, "Add-ons": 60.0, "Drinks": 1220.0}
    curve = [(r.item, r.revenue, r.cum_percent) for r in products.abc_curve(receipts, lines).collect()]
    assert curve == [("Latte", 850.0, 45.2), ("Croissant", 600.0, 77.1), ("Iced Latte", 370.0, 96.8), ("Latte syrup", 60.0, 100.0)]
    assert [r.cum_percent for r in products.abc_curve(receipts, lines, k=2).collect()] == [45.2, 77.1]
    pairs = [(r.item_a, r.item_b, r.frequency) for r in products.basket_pairs(receipts, lines).collect()]
    assert pairs == [("Croissant", "Latte", 2), ("Iced Latte", "Latte syrup", 1)]
    sell = [(r.item, r.frequency) for r in products.cross_sell(receipts, lines, "latte").collect()]
    assert sell == [("Croissant", 2), ("Iced Latte", 1), ("Latte syrup", 1)]
    assert products.cross_sell(receipts, lines, "").count() == 0


def test_rfm_uses_whole_days_and_cohorts(golden):
    receipts, _, _, _ = golden
    rfm = {r.client_id: (r.recency_days, r.frequency, r.segment)
           for r in customers.rfm_customers(receipts, T(2026, 7, 16, 12)).collect()}
    assert rfm == {"c1": (15, 2, "Loyal"), "c2": (14, 1, "New")}
    cohorts = [tuple(r) for r in customers.cohort_activity(receipts).collect()]
    assert cohorts == [("2026-06", "2026-06", 1), ("2026-06", "2026-07", 1), ("2026-07", "2026-07", 1)]


def _feed_row(page, pos, rid, date_time, created, total, cashier, positions):
    # Invented POS deliveries.
    info = None if total is None and cashier is None else (date_time, total, "T1", cashier, ("c1",))
    return (page, pos, T(2026, 7, 1, 12), rid, created, info, positions)


def test_feed_parsing_defaults_and_rejects(spark):
    m = Decimal
    feed = spark.createDataFrame(
        [
            _feed_row(1, 0, "a", "", "2026-07-01T10:00:00.9Z", m("12345"), None,
                      [(" \tLatte ", m("0.125"), m("80000")), (None, None, None)]),
            _feed_row(1, 1, "b", None, None, m("100"), ("Kim",), None),
            _feed_row(1, 2, None, "2026-07-01T10:00:00", None, m("100"), ("Kim",), None),
            _feed_row(1, 3, "c", "01.07.2026 10:00", None, m("100"), ("Kim",), None),
            _feed_row(2, 0, "a", "2026-07-02T11:00:00+03:00", None, m("1"), ("Kim",), []),
            _feed_row(2, 1, "d", "2026-07-02T11:00:00+03:00", None, m("1"), ("Kim",), None),
            _feed_row(2, 1, "d", "2026-07-02T11:00:00+03:00", None, m("1"), ("Kim",), None),
        ],
        RECEIPT_FEED,
    )
    heads = {r.receipt_id: r for r in ingest.ingest_receipts(feed).collect()}
    assert set(heads) == {"a", "d"}
    assert heads["a"].transaction_time == T(2026, 7, 1, 10, 0, 0)
    assert heads["a"].amount == m("123.45") and heads["a"].cashier_name == "Unknown"
    assert heads["d"].transaction_time == T(2026, 7, 2, 11, 0, 0)
    # The last delivery of "a" has no positions, so "a" ends without lines.
    assert ingest.ingest_receipt_lines(feed).count() == 0
    first_lines = ingest.explode_positions(
        feed.filter("page_id = 1 AND page_pos = 0").select(F.col("id").alias("receipt_id"), "positions")
    ).collect()
    assert (first_lines[0].item_name, first_lines[0].quantity, first_lines[0].price, first_lines[0].total) == (
        "Latte", m("0.13"), m("800.00"), m("100.00"))
    assert (first_lines[1].item_name, first_lines[1].quantity, first_lines[1].total) == ("Unknown item", m("0.00"), m("0.00"))
    rejects = {(r.page_pos, r.reason) for r in ingest.receipt_rejects(feed).collect()}
    assert rejects == {(1, "invalid_time"), (2, "missing_id"), (3, "invalid_time")}
    assert ingest.parse_receipt_deliveries(feed).count() == 3
    window = ingest.incremental_window(ingest.ingest_receipts(feed), T(2026, 7, 3)).first()
    assert window.window_begin == T(2026, 7, 2, 11, 0, 1) and window.window_end == T(2026, 7, 3, 3)
    empty = ingest.incremental_window(ingest.ingest_receipts(feed.limit(0)), T(2026, 7, 3)).first()
    assert empty.window_begin == T(2026, 4, 4)


def test_merges_keep_first_header_and_replace_lines(spark):
    m = Decimal
    current = spark.createDataFrame([("r1", T(2026, 6, 30, 8), m("500"), "T1", "A", "c1")], RECEIPTS)
    batch = spark.createDataFrame(
        [("r1", T(2026, 6, 30, 8), m("1"), "T1", "A", "c1"), ("r9", T(2026, 7, 1), m("5"), "T1", "A", None)], RECEIPTS
    )
    table, inserted = ingest.insert_new_receipts(current, batch)
    assert [r.receipt_id for r in inserted.collect()] == ["r9"]
    assert {r.receipt_id: r.amount for r in table.collect()}["r1"] == m("500.00")
    old_lines = spark.createDataFrame([("r1", 1, "X", m("1"), m("1"), m("1"), None)], LINES).drop("total_cost")
    replaced = ingest.replace_receipt_lines(old_lines, batch.select("receipt_id"), old_lines.limit(0))
    assert replaced.count() == 0


def _guest(member_id, phone=None, client_id=None, level=1, visits=0, role="client", inventory=None,
           referrer=None, migrated=False, terminal=None, last_visit=None):
    # Invented loyalty members.
    return (member_id, f"user{member_id}", phone, client_id, referrer, last_visit, role, level, visits,
            migrated, terminal, inventory)


def _event(event_id, minute, member_id, action, **fields):
    # Invented chat-bot events.
    return (
        event_id, T(2026, 7, 1, 10, minute), member_id, action, fields.get("argument"), fields.get("terminal_id"),
        fields.get("receipt_id"), fields.get("rating"), fields.get("loyalty_level"), fields.get("order_id"),
        fields.get("phone"), fields.get("username"), fields.get("first_name"),
    )


@pytest.fixture(scope="module")
def perks(spark):
    rows = []
    for level, name in enumerate(["Guest", "Regular", "Friend", "Insider", "Patron"], start=1):
        for checkpoint in (4, 7, 10):
            rows.append((level, name, False, checkpoint, f"L{level}-{checkpoint}"))
    rows.append((6, "Legend", True, None, None))
    return spark.createDataFrame(rows, LOYALTY_PERKS)


def test_phone_forms_and_matching(spark):
    guests = spark.createDataFrame(
        [_guest(1, "8 (900) 000-00-01"), _guest(2, "+7 900 000 00 01"), _guest(3, "55"), _guest(4, None)], GUESTS
    )
    forms = {r.member_id: (r.stored, r.canonical, r.suffix) for r in members.normalize_phones(guests).collect()}
    assert forms[1] == ("8(900)000-00-01", "79000000001", "9000000001")
    assert forms[2] == ("79000000001", "79000000001", "9000000001")
    assert forms[4] == (None, None, None)
    lookups = spark.createDataFrame(
        [("p1", "+7 (900) 000-00-01", T(2026, 1, 1)), ("p2", "5", T(2026, 1, 1)), ("p3", "no digits", T(2026, 1, 1))],
        POS_CUSTOMERS,
    )
    matched = {r.client_id: r.member_id for r in members.match_members_by_phone(lookups, guests).collect()}
    assert matched == {"p1": 2, "p2": 3, "p3": None}


def test_cards_visits_tasks_and_rewards(spark, perks):
    guests = spark.createDataFrame(
        [_guest(1, client_id="c1", visits=3), _guest(2, client_id="c2", level=6, visits=13),
         _guest(3, visits=0), _guest(4, visits=9, level=0), _guest(5, visits=10, level=None)],
        GUESTS,
    )
    cards = {r.member_id: (r.loyalty_level, r.visits_to_next, r.next_reward)
             for r in members.loyalty_cards(guests, perks).collect()}
    assert cards == {1: (1, 1, "L1-4"), 2: (6, 1, None), 3: (1, 4, "L1-4"), 4: (1, 1, "L1-10"), 5: (1, 4, "L1-4")}
    receipts = spark.createDataFrame(
        [(f"r{i}", T(2026, 7, 1 + i // 3, 9 + i), Decimal("1"), "T1", "A", "c1") for i in range(7)]
        + [("z", T(2026, 7, 9), Decimal("1"), "T1", "A", "c2")],
        RECEIPTS,
    )
    visits = loyalty.number_visits(receipts, guests)
    assert sorted(r.visit_no for r in visits.filter("member_id = 1").collect()) == list(range(4, 11))
    tasks = loyalty.schedule_tasks(visits, guests)
    feedback_receipts = sorted(r.receipt_id for r in tasks.filter("task_type = 'feedback'").collect())
    assert feedback_receipts == ["r1", "r6"]
    assert tasks.filter("task_type = 'visit' AND member_id = 1").count() == 7
    conformed = members.conform_guests(guests)
    due = loyalty.due_tasks(tasks, guests, T(2026, 8, 1))
    assert due.count() == tasks.count()
    batches = loyalty.task_batches(due)
    counters = loyalty.accrue_visits(receipts, conformed)
    grants = {(r.member_id, r.visit_no): r.reward
              for r in loyalty.grant_rewards(batches, counters, conformed, perks).collect()}
    assert grants == {(1, 4): "L1-4", (1, 7): "L1-7", (1, 10): "L1-10", (2, 14): "L1-4"}


def test_migration_referral_and_redemption(spark, perks):
    guests = spark.createDataFrame(
        [_guest(1, visits=8, inventory={"Gift": 0}), _guest(2, inventory={"Gift": 1, "Other": 2, "Gift ": 3})],
        GUESTS,
    )
    events = spark.createDataFrame(
        [
            _event(1, 1, 1, "migrate", loyalty_level=2, argument="3"),
            _event(2, 2, 1, "migrate", loyalty_level=3, argument="9"),
            _event(3, 3, 3, "referral_click", argument="1"),
            _event(4, 4, 3, "referral_click", argument="2"),
            _event(5, 5, 3, "referral_click", argument="3"),
            _event(6, 6, 3, "referral_click", argument="x"),
            _event(7, 7, 3, "register", phone="+7 900", username=None, first_name="Ann"),
            _event(8, 8, 1, "redeem", argument="Gift"),
            _event(9, 9, 1, "redeem", argument="Gift"),
            _event(9, 9, 1, "redeem", argument="Gift"),
        ],
        BOT_EVENTS,
    )
    conformed = members.conform_guests(guests)
    migrated = members.migrate_cards(events, conformed).collect()
    assert [(r.member_id, r.loyalty_level, r.visits_count) for r in migrated] == [(1, 2, 3)]
    credits = members.referral_credits(events, guests)
    got = sorted((r.role, r.member_id, r.referrer_id) for r in credits.collect())
    assert got == [("newcomer", 3, 2), ("referrer", 2, 2)]
    # Member 1 starts with 0 gifts: the first request is refused, the second too.
    gift = spark.createDataFrame([(1, "Gift", 1, T(2026, 7, 1, 10, 8, 30), 100)],
                                 "member_id bigint, reward string, count int, event_time timestamp_ntz, event_id bigint")
    decided = [(r.event_id, r.accepted, r.balance_after)
               for r in loyalty.redeem_rewards(events, conformed, gift).orderBy("event_id").collect()]
    assert decided == [(8, False, 0), (9, True, 0)]
    rewards = {(r.member_id, r.reward): r["count"] for r in loyalty.available_rewards(guests).collect()}
    assert rewards == {(2, "Gift"): 1, (2, "Other"): 2, (2, "Gift "): 3}


def test_feedback_comment_and_alert_rules(spark):
    events = spark.createDataFrame(
        [
            _event(1, 1, 7, "rate", receipt_id="r1", rating=3),
            _event(2, 2, 7, "comment", receipt_id="r1", argument="cold"),
            _event(3, 3, 8, "rate", receipt_id="r2", rating=2),
            _event(4, 4, 9, "rate", receipt_id="r3", rating=4),
            _event(5, 5, 9, "comment", receipt_id="r3", argument="fine"),
        ],
        BOT_EVENTS,
    )
    recorded = {r.feedback_id: r.comment for r in feedback.record_feedback(events).collect()}
    assert recorded == {1: "cold", 3: None, 4: "fine"}
    receipts = spark.createDataFrame([("r1", T(2026, 7, 1), Decimal("1"), "T9", "Kim", None)], RECEIPTS)
    lines = spark.createDataFrame([("r1", 1, "Latte", Decimal("2.75"), Decimal("1"), Decimal("1"), None)], LINES)
    stores = spark.createDataFrame([("T1", "One", Decimal("1"), None)], STORE_TERMINALS)
    alerts = feedback.low_rating_alerts(events, receipts, lines, stores).collect()
    assert [(a.event_id, a.store_name, a.cashier_name, a.lines) for a in alerts] == [(2, "T9", "Kim", ["Latte (x2)"])]


def test_weather_defaults_and_hourly_log(spark):
    def body(**current):
        return json.dumps({"current": current})

    polls = spark.createDataFrame(
        [
            ("S", T(2026, 7, 1, 5, 59), body(temperature_2m=1.0)),
            ("S", T(2026, 7, 1, 6, 10), body(temperature_2m=2.675, weather_code=None)),
            ("S", T(2026, 7, 1, 6, 50), body(temperature_2m=3.0, weather_code=81)),
            ("S", T(2026, 7, 1, 18, 59), body(weather_code=4, wind_speed_10m=None)),
            ("S", T(2026, 7, 1, 19, 0), "{\"current\": {\"temperature_2m\": 1"),
            ("S", T(2026, 7, 1, 19, 1), "{}"),
        ],
        WEATHER_POLLS,
    )
    parsed = {r.polled_at.hour * 60 + r.polled_at.minute: r for r in weather.parse_weather(polls).collect()}
    assert parsed[359].condition == "Clear" and parsed[359].wind_speed == 0.0 and parsed[359].humidity == 0
    assert parsed[370].code is None and parsed[370].condition == "Unknown"
    assert parsed[1139].condition == "Unknown" and parsed[1139].wind_speed is None
    assert len(parsed) == 4
    log = {r.recorded_at.hour: (r.temperature, r.condition) for r in weather.hourly_weather_log(polls).collect()}
    assert log == {8: (Decimal("2.68"), "Unknown"), 20: (None, "Unknown")}


def test_preorders_menu_and_routing(spark):
    m = Decimal
    guests = spark.createDataFrame([_guest(1, terminal="T1", role="barista"), _guest(2)], GUESTS)
    menu_rows = spark.createDataFrame(
        [(10, "Latte", None, {"250": m("200"), "1000": m("500")}, None, ["milk", "ghost"], True),
         (11, "Tea", "", {"250": m("0"), "350": m("150")}, "", None, False)],
        MENU_CATALOG,
    )
    options = spark.createDataFrame(
        [("milk", "Milk", 1, "m1", "Regular", m("0"), True), ("milk", "Milk", 2, "m2", "Oat", m("50"), False),
         ("syrup", "Syrup", 1, "s1", "Vanilla", m("30"), False)],
        MODIFIER_OPTIONS,
    )
    defaults = {r.menu_item_id: (r.default_size, r.choices) for r in menu.default_options(menu_rows, options).collect()}
    assert defaults == {10: ("1000", {"Milk": "Regular"})}
    payloads = spark.createDataFrame(
        [(100, 2, T(2026, 7, 1, 9), "T1", m("280"), [(10, None, {"Size": "250 ml", "Milk": "Oat", "Syrup": "Vanilla"})]),
         (100, 2, T(2026, 7, 1, 9), "T1", m("280"), [(10, None, {"Size": "250 ml", "Milk": "Oat", "Syrup": "Vanilla"})]),
         (101, None, T(2026, 7, 1, 9), "T1", None, []),
         (102, 2, T(2026, 7, 1, 9), "T1", None, [(99, 1, None)]),
         (103, 2, T(2026, 7, 2, 9), "T2", None, [(11, 2, {"Size": "250 ml"})])],
        "order_id bigint, member_id bigint, created_at timestamp_ntz, terminal_id string, total_amount decimal(18,2), "
        "items array<struct<menu_item_id:bigint, quantity:int, modifiers:map<string,string>>>",
    )
    events = spark.createDataFrame(
        [_event(1, 0, 1, "shift", terminal_id=None), _event(2, 1, 100, "order_status", order_id=100, argument="ready"),
         _event(3, 2, 100, "order_status", order_id=100, argument="accepted")],
        BOT_EVENTS,
    )
    validated = preorders.validate_preorders(payloads, guests, events, menu_rows)
    rejects = {r.order_id: r.reason for r in preorders.preorder_rejects(validated).collect()}
    assert rejects == {101: "missing_member", 102: "unknown_menu_item"}
    orders = preorders.ingest_preorders(validated)
    lines = preorders.preorder_lines(validated)
    priced = {r.order_id: r.unit_price for r in menu.price_cart_lines(lines, menu_rows, options).collect()}
    assert priced == {100: m("280.00"), 103: m("0.00")}
    status = {r.order_id: r.status for r in preorders.order_status(orders, events).collect()}
    assert status == {100: "accepted", 103: "new"}
    # Member 1 opened T1 in the snapshot but closed the shift at 10:00; the
    # 09:00 order still reaches them, the next-day order falls back.
    routes = {r.order_id: (r.recipient_id, r.is_fallback) for r in preorders.route_orders(orders, events, guests).collect()}
    assert routes == {100: (1, False), 103: (None, True)}
    repriced = {r.line_no: r.unit_price for r in preorders.reprice_last_orders(
        preorders.last_orders(orders, lines), menu_rows.withColumn("is_available", F.lit(True))).collect()}
    # The ordered size costs 0, so the cheapest price applies, which is also 0.
    assert repriced == {1: m("0.00")}
    tickets = {r.order_id: r.lines for r in preorders.order_tickets(orders, lines, menu_rows, spark.createDataFrame([], STORE_TERMINALS)).collect()}
    assert tickets[100] == ["Latte (Oat, 250 ml, Vanilla) x1"]


def test_menu_patches_apply_in_time_order(spark):
    m = Decimal
    catalog = spark.createDataFrame(
        [(1, "Latte", "old", {"250": m("200")}, "Coffee", ["milk"], True)], MENU_CATALOG
    )
    changes = spark.createDataFrame(
        [(3, T(2026, 7, 3), 1, "{}"),
         (2, T(2026, 7, 2), 1, '{"description": null, "name": null, "prices": {"250": 210.555}}'),
         (1, T(2026, 7, 1), 1, '{"description": "new", "is_available": false}'),
         (4, T(2026, 7, 4), 2, '{"name": "ghost"}'),
         (5, T(2026, 7, 5), 1, '{"category": "Seasonal"')],
        MENU_CHANGES,
    )
    row = menu.apply_menu_changes(catalog, changes).first()
    assert (row.name, row.description, row.prices, row.category, row.is_available) == (
        "Latte", None, {"250": m("210.56")}, "Coffee", False)


def test_landed_pages_become_feed_rows(spark, tmp_path):
    from tillpoint.sources.feed import read_receipt_pages

    # Invented POS pages: page 7 holds two receipts, page 8 is empty.
    page = {"rows": [
        {"id": "a", "createdAt": "2026-07-01T10:00:00Z", "info": {"dateTime": "2026-07-01T10:00:00Z", "sum": 12345,
         "deviceSerialNumber": "T1", "cashierInfo": {"positionAndSurname": "Kim"}, "customerInfo": {"externalId": "c1"}},
         "positions": [{"info": {"name": "Latte", "quantity": 1, "finalPrice": 30000}}]},
        {"id": "b", "info": {"dateTime": "2026-07-01T11:00:00"}},
    ]}
    (tmp_path / "page-000007.json").write_text(json.dumps(page))
    (tmp_path / "page-000008.json").write_text(json.dumps({"rows": []}))
    feed = read_receipt_pages(spark, str(tmp_path))
    rows = sorted((r.page_id, r.page_pos, r.id) for r in feed.collect())
    assert rows == [(7, 0, "a"), (7, 1, "b")]
    receipts = {r.receipt_id: r for r in ingest.ingest_receipts(feed).collect()}
    assert receipts["a"].amount == Decimal("123.45") and receipts["b"].terminal_id == "Unknown"


def test_conform_table_adds_absent_columns(spark):
    from tillpoint.sources.tables import conform_table

    df = spark.createDataFrame([(1, None)], "member_id bigint, role string")
    row = conform_table(df, "member_id bigint, role string, visits_count int", {"role": "client", "visits_count": 0}).first()
    assert tuple(row) == (1, "client", 0)


def test_floored_balances_carry_across_days_matches_a_loop(spark):
    import random

    rng = random.Random(7)
    rows = []
    for key in ("k1", "k2"):
        for i in range(120):
            # Invented ledger: mostly withdrawals of 1 with occasional credits.
            delta = rng.choice([-1, -1, -1, 1, 2, 3])
            rows.append((key, T(2026, 7, 1 + i // 10, i % 10), i, delta))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int, delta int")
    got = {
        (r.k, r.i): (r.previous, r.balance)
        for r in loyalty.floored_balances(df, ["k"], ["t", "i"], F.to_date("t")).collect()
    }
    for key in ("k1", "k2"):
        balance = 0
        for _, _, i, delta in (r for r in rows if r[0] == key):
            previous = balance
            balance = max(0, balance + delta)
            assert got[(key, i)] == (previous, balance)
