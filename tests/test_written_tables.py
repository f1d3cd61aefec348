"""The tables that jobs write, read back whole; a second run must not change them."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from oracle import spark_rows
from tillpoint.operators import members as member_tables
from tillpoint.operators import weather as weather_tables
from tillpoint.operators.scope import Scope
from tillpoint.plans import members, preorders, receipts, weather
from tillpoint.sources.receipt_tables import ReceiptTables

MEMBER_COLUMNS = (
    "member_id username phone client_id referrer_id last_visit role loyalty_level visits_count is_card_migrated active_terminal_id inventory"
).split()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (receipts.ingest_receipts, ["receipts", "lines", "quarantine"]),
        (preorders.ingest_preorders, ["orders", "lines", "quarantine"]),
        (preorders.order_status, ["orders"]),
        (members.register_members, ["members"]),
        (members.accrue_member_visits, ["members"]),
        (members.credit_inventory, ["members"]),
        (members.migrate_cards, ["members"]),
        (members.schedule_tasks, ["tasks"]),
        (members.drain_due_tasks, ["tasks"]),
        (weather.hourly_weather_log, ["weather_log"]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_second_run_changes_nothing(spark, sf0001, tmp_path, job, tables):
    read = lambda: {t: spark_rows(spark.read.parquet(str(tmp_path / t))) for t in tables}
    report = job(spark, sf0001, str(tmp_path))
    result, first = spark_rows(report), read()
    assert all(first.values())
    if tables == ["members"]:
        table = spark.read.parquet(str(tmp_path / "members"))
        assert table.columns == MEMBER_COLUMNS
        shared = [c for c in report.columns if c in MEMBER_COLUMNS]  # what the report says stands in the table
        assert set(spark_rows(report.select(*shared))) <= set(spark_rows(table.select(*shared)))
    assert spark_rows(job(spark, sf0001, str(tmp_path))) == result and read() == first


def test_only_listed_members_and_columns_change(spark):
    table = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "member_id long, role string, visits_count int")
    changes = spark.createDataFrame([(2, None), (3, 9)], "member_id long, visits_count int")
    assert sorted(map(tuple, member_tables.update_members(table, changes).collect())) == [(1, "a", 5), (2, "b", None)]


HEADERS = "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), terminal_id string, cashier_name string, client_id string"
LINES = "receipt_id string, line_no int, item_name string, quantity decimal(18,2), price decimal(18,2), total decimal(18,2)"


def head(id_, day):
    return (id_, dt.datetime(2026, 3, day, 12), Decimal(5), "t1", "Ann", None)


def line(id_, no=1):
    return (id_, no, "tea", Decimal(1), Decimal(5), Decimal(5))


def test_a_merge_touches_only_its_days(spark, tmp_path):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = ReceiptTables(spark, str(tmp_path))
    tables.create(frame([head("a", 1), head("b", 2), head("c", 3)], HEADERS), frame([line("a"), line("b"), line("c"), line("c", 2)], LINES))
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    # b returns under another time and without lines, d is new
    batch = frame([head("b", 9), head("d", 3)], HEADERS), frame([line("d")], LINES)
    for _ in range(2):
        merged = {r.receipt_id: (r.is_new, r.sale_date.day) for r in tables.merge(*batch).collect()}
        assert {r.receipt_id: r.transaction_time.day for r in tables.receipts().collect()} == {"a": 1, "b": 2, "c": 3, "d": 3}
        assert sorted((r.receipt_id, r.line_no) for r in tables.lines().collect()) == [("a", 1), ("c", 1), ("c", 2), ("d", 1)]
    assert merged == {"b": (False, 2), "d": (False, 3)}
    gone_or_changed = {f for f, t in before.items() if files().get(f) != t}
    assert {(f.parts[-3], f.parent.name) for f in gone_or_changed} == {("lines", "sale_date=2026-03-02"), ("lines", "sale_date=2026-03-03")}


def test_a_scope_reads_only_its_days(spark, tmp_path):
    tables = ReceiptTables(spark, str(tmp_path)).create(spark.createDataFrame([head(str(i), i) for i in range(1, 21)], HEADERS))
    scoped = tables.receipts(Scope("2026-03-05", "2026-03-06", "t1"))
    for f in (tmp_path / "receipts").rglob("*.parquet"):  # deliberately damaged: opening one of these fails
        if f.parent.name not in ("sale_date=2026-03-05", "sale_date=2026-03-06"):
            f.write_bytes(b"no longer a Parquet file")
            f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    assert sorted(r.receipt_id for r in scoped.collect()) == ["5", "6"]
    assert tables.receipts(Scope("2026-04-01")).count() == 0


def test_stations_get_the_sales_of_their_stores(spark):
    """Two stations, one with two stores, and a store without a station."""
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, hour, minute)
    sold = [("t1", at(9, 5), 3), ("t1", at(9, 50), 4), ("t2", at(9, 1), 5), ("t3", at(10), 7), ("t4", at(9), 100)]
    sold = spark.createDataFrame([(t, h, Decimal(a)) for t, h, a in sold], "terminal_id string, transaction_time timestamp_ntz, amount decimal(18,2)")
    log = [("s1", at(9), "Rain"), ("s1", at(10), "Rain"), ("s2", at(10), "Clear"), ("s3", at(9), "Clear")]
    log = spark.createDataFrame(log, "station_id string, recorded_at timestamp_ntz, condition string")
    stations = spark.createDataFrame([("t1", "s1"), ("t2", "s1"), ("t3", "s2"), ("t4", None)], "terminal_id string, station_id string")
    got = sorted(tuple(r) for r in weather_tables.weather_demand_effect(sold, log, stations).collect())
    assert got == [("s1", "Rain", 2, 3, 12.0, 1.5, 6.0), ("s2", "Clear", 1, 1, 7.0, 1.0, 7.0)]
