"""Rules, menu additions, order status and receipt merges on small invented rows."""

import datetime as dt
from decimal import Decimal

from tillpoint.operators import feedback, ingest, menu, preorders, products, sales
from tillpoint.sources.sinks import store_table


def test_more_keywords_than_fit_in_an_expression(spark):
    rules = [(2, "late", ["tea", None]), (1, "many", [f"word{i}" for i in range(6000)]), (3, "space", ["mil "]), (4, "none", None)]
    rules = spark.createDataFrame(rules, "priority int, category string, keywords array<string>")
    names = spark.createDataFrame([("TEA word5999",), ("Green Tea",), ("mil",), ("mil k",), ("mil k",), (None,)], "item_name string")
    got = {r.item_name: r.category for r in products.categorize_items(names, rules).collect()}
    assert got == {"TEA word5999": "many", "Green Tea": "late", "mil": "other", "mil k": "space", None: "other"}


def test_status_without_argument_is_not_new(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    at = dt.datetime(2026, 3, 1)
    events = [(1, at, "order_status", 1, "ready"), (2, at, "order_status", 1, None), (3, at, "order_status", 2, "accepted")]
    events = spark.createDataFrame(events, "event_id long, event_time timestamp_ntz, action string, order_id long, argument string")
    got = {r.order_id: r.status for r in preorders.order_status(orders, events).collect()}
    assert got == {1: None, 2: "accepted", 3: "new"}


def test_new_menu_items_continue_the_ids(spark):
    schema = "menu_item_id long, name string, description string, prices map<string,decimal(18,2)>, category string, allowed_modifiers array<string>, is_available boolean"
    current = spark.createDataFrame([(7, "a", None, {"S": Decimal(1)}, "", None, None), (3, "b", "", {}, None, ["x"], False)], schema)
    got = menu.new_menu_items(current, current.withColumnRenamed("menu_item_id", "source_item_id")).orderBy("menu_item_id").collect()
    assert [tuple(r) for r in got] == [(3, 8, "b", "", {}, "Other", ["x"], False), (7, 9, "a", "", {"S": Decimal(1)}, "", [], True)]


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    heads = "receipt_id string, amount decimal(18,2)"
    rows = "receipt_id string, total decimal(18,2)"
    receipts = spark.createDataFrame([("a", Decimal(5)), ("b", Decimal(6))], heads)
    lines = spark.createDataFrame([("a", Decimal(2)), ("a", Decimal(3)), ("b", Decimal(6))], rows)
    batch = spark.createDataFrame([("a", Decimal(9)), ("c", Decimal(1))], heads)
    batch_lines = spark.createDataFrame([("c", Decimal(1))], rows)

    def merge(receipts, lines, name):
        merged, _ = ingest.insert_new_receipts(receipts, batch)
        new_lines = ingest.replace_receipt_lines(lines, batch, batch_lines)
        return store_table(merged, str(tmp_path / name / "receipts")), store_table(new_lines, str(tmp_path / name / "lines"))

    merged, merged_lines = merge(receipts, lines, "one")
    ids = spark.createDataFrame([("a", False), ("c", True)], "receipt_id string, is_new boolean")
    report = ingest.merge_report(ids, lines.where("receipt_id = 'a'"), merged, merged_lines)
    assert sorted(map(tuple, report.collect())) == [("a", False, Decimal(5), 2, 0, Decimal(-5)), ("c", True, Decimal(1), 0, 1, Decimal(1))]
    again = merge(merged, merged_lines, "two")
    assert [sorted(t.collect()) for t in again] == [sorted(merged.collect()), sorted(merged_lines.collect())]


def test_cashier_reports(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    receipts = [("r1", "Ann", "t1", at(8)), ("r2", "Ann", "t1", at(9, 30)), ("r3", "Bo", "t1", at(23, 59))]
    receipts = spark.createDataFrame(receipts, "receipt_id string, cashier_name string, terminal_id string, transaction_time timestamp_ntz")
    hours = {r.cashier_name: (r.receipts_count, r.shift_hours) for r in sales.cashier_shift_hours(receipts).collect()}
    assert hours == {"Ann": (2, 1.5), "Bo": (1, 0.0)}
    rated = spark.createDataFrame([("r1", 5), ("r1", 2), ("r2", 3), ("zz", 1), (None, 4)], "receipt_id string, rating int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in feedback.cashier_ratings(rated, receipts).collect()}
    assert got == {("Ann", "t1"): (3, 10 / 3, 2), ("Unknown", "Unknown"): (2, 2.5, 1)}
