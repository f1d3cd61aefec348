"""Keyed stream state and visit notices, on small invented rows."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from tillpoint.operators import ingest, loyalty
from tillpoint.streaming.events import AlertBatch, AlertStore
from tillpoint.streaming.receipts import ReceiptIngestBatch, ReceiptStore, brought_receipts
from tillpoint.streaming.store import KeyedState


def test_latest_rows_through_merges_and_replays(spark, tmp_path):
    rng = random.Random(1)
    state = KeyedState(spark, str(tmp_path), "state", "k string, v int", ["k"], buckets=3, fan_in=2)
    want = {}
    assert state.read().count() == 0
    for batch in range(7):
        rows = {f"k{rng.randrange(9)}": rng.randrange(100) for _ in range(3)} if batch != 4 else {}
        frame = spark.createDataFrame(list(rows.items()), "k string, v int")
        before = dict(want)
        want |= rows
        for _ in range(2 if batch in (3, 5) else 1):  # some batches run again
            assert dict(map(tuple, state.read(before=batch).collect())) == before
            state.write(frame, batch)
    assert dict(map(tuple, state.read().collect())) == want
    assert len(state._folders(0, 7)) == 3


FEED = (
    "page_id bigint, page_pos int, fetched_at timestamp_ntz, id string, created_at string, info struct<date_time:string,sum:decimal(18,2),"
    "device_serial_number:string,cashier_info:struct<position_and_surname:string>,customer_info:struct<external_id:string>>, "
    "positions array<struct<name:string,quantity:decimal(18,6),final_price:decimal(18,2)>>"
)


def delivery(page, id_, day, client="c1", items=1):
    positions = [("tea", Decimal(1), Decimal(100))] * items
    info = (f"2026-03-{day:02}T10:00:00", Decimal(100), "t1", ("Ann",), (client,))
    return (page, 0, dt.datetime(2026, 4, 1), id_, None, info, positions)


def test_a_batch_reads_only_the_buckets_of_its_receipts(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path), buckets=16)
    store.create()
    ingest = ReceiptIngestBatch(store)
    ingest(spark.createDataFrame([delivery(i, f"r{i}", 1) for i in range(60)], FEED), 0)
    again = spark.createDataFrame([delivery(99, "r7", 2, items=3)], FEED)
    own = store.state.buckets_of(spark.createDataFrame([("r7",)], "receipt_id string"))
    files = {f: f.read_bytes() for f in Path(store.state.path).rglob("*.parquet")}
    spoilt = [f for f in files if f"bucket={own[0]}" not in f.parts]
    assert len(own) == 1 and len(spoilt) > 10
    for f in spoilt:  # deliberately damaged: opening one of these fails
        f.write_bytes(b"no longer a Parquet file")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    ingest(again, 1)
    for f in spoilt:
        f.write_bytes(files[f])
    receipts = {r.receipt_id: r.transaction_time.day for r in store.receipts().collect()}
    assert len(receipts) == 60 and receipts["r7"] == 1
    assert store.lines().where("receipt_id = 'r7'").count() == 3


def test_receipts_are_read_without_their_positions(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path), buckets=2)
    store.create()
    batch = ReceiptIngestBatch(store)
    batch(spark.createDataFrame([delivery(5, "r1", 2), delivery(6, "r2", 1)], FEED), 0)
    batch(spark.createDataFrame([delivery(4, "r1", 1, items=3), delivery(7, "r2", 3, items=2)], FEED), 1)  # an earlier page comes late
    receipts = store.receipts()
    assert {r.receipt_id: r.transaction_time.day for r in receipts.collect()} == {"r1": 1, "r2": 1}
    assert {r.receipt_id: r["count"] for r in store.lines().groupBy("receipt_id").count().collect()} == {"r1": 1, "r2": 2}
    assert "positions" not in receipts._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_a_batch_moves_its_deliveries_once(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path), buckets=2)
    feed = spark.createDataFrame([delivery(1, "r1", 1), delivery(2, "r2", 1), delivery(3, "r2", 2)], FEED)
    known = spark.createDataFrame([("r1",), ("r1",), ("r9",)], "receipt_id string")
    rows = brought_receipts(store.state, known, ingest.valid_deliveries(feed))
    assert {(r.receipt_id, r.is_new) for r in rows.collect()} == {("r1", False), ("r2", True)}
    assert rows._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert rows._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") == 1


PERKS = [(1, "Guest", False, 4, "Cookie"), (1, "Guest", False, 7, "Tea"), (1, "Guest", False, 10, "Cake"), (2, "Top", True, None, None)]
MEMBERS = "member_id bigint, client_id string, loyalty_level int, visits_count int"


def test_visit_notices(spark):
    """Numbers follow delivery, not sale time; the lower of two members with one client is told."""
    day = lambda n: dt.datetime(2026, 3, n, 9)
    receipts = [("b", "c1", day(1), (5, 0)), ("a", "c1", day(2), (4, 0)), ("z", "c2", day(3), (4, 1)), ("x", "nobody", day(3), (4, 2))]
    receipts = spark.createDataFrame(receipts, "receipt_id string, client_id string, transaction_time timestamp_ntz, first_delivery struct<page_id:bigint,page_pos:int>")
    members = spark.createDataFrame([(1, "c1", 1, 2), (2, "c1", 1, 50), (3, "c2", 2, None)], MEMBERS)
    perks = spark.createDataFrame(PERKS, "loyalty_level int, level_name string, is_top boolean, checkpoint int, reward string")
    counted = spark.createDataFrame([("c1", 1)], "client_id string, visits bigint")
    got = {r.receipt_id: tuple(r)[1:] for r in loyalty.visit_notices(receipts, counted, members, perks).collect()}
    assert got == {
        "a": (1, 4, "Cookie", 3, "Tea", None),
        "b": (1, 5, None, 2, "Tea", dt.datetime(2026, 3, 1, 9, 15)),
        "z": (3, 1, None, 3, None, dt.datetime(2026, 3, 3, 9, 15)),
    }


def test_numbering_moves_each_visit_once(spark):
    receipts = spark.createDataFrame(
        [("a", "c1", dt.datetime(2026, 3, 1, 9)), ("b", "c1", dt.datetime(2026, 3, 20, 9)), ("z", "nobody", dt.datetime(2026, 3, 3, 9))],
        "receipt_id string, client_id string, transaction_time timestamp_ntz",
    )
    members = spark.createDataFrame([(1, "c1", 1, 2), (2, "c1", 1, None), (3, None, 2, 7)], MEMBERS)
    sent = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many members
    try:
        visits = loyalty.number_visits(receipts, members)
        plan = visits._jdf.queryExecution().executedPlan().initialPlan().toString()
        assert {(r.member_id, r.receipt_id, r.visit_no) for r in visits.collect()} == {(1, "a", 3), (1, "b", 4), (2, "a", 1), (2, "b", 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", sent)
    # the visits, the counts to their weeks, clients and back, and the members
    assert plan.count("Exchange hashpartitioning") == 5


EVENTS = "event_id bigint, event_time timestamp_ntz, member_id bigint, action string, argument string, receipt_id string, rating int"


def test_each_alert_is_written_once(spark, tmp_path):
    """A late rating decides a held comment; copies and second comments raise no second alert."""
    day = lambda n, hour=0: dt.datetime(2026, 3, n, hour)
    rate = lambda i, at, stars, receipt="r1": (i, at, 1, "rate", None, receipt, stars)
    comment = lambda i, at, text, receipt="r1": (i, at, 1, "comment", text, receipt, None)
    batches = [
        [rate(1, day(1), 5), comment(2, day(1, 9), "cold tea"), rate(3, day(1), 1, "r2"), comment(4, day(1, 5), "no lid", "r2")],
        [rate(5, day(1, 6), 2), comment(2, day(1, 9), "cold tea"), comment(6, day(2), "still cold")],  # the rating comes late
        [rate(7, day(9), 4, "r3")],
        [comment(4, day(1, 5), "no lid", "r2"), comment(8, day(9, 1), "fine", "r3"), comment(9, day(9, 2), "and the cup leaks", "r2")],
    ]
    receipts = spark.createDataFrame([("r1", "t1", "Ann")], "receipt_id string, terminal_id string, cashier_name string")
    lines = spark.createDataFrame([("r1", 1, "tea", Decimal(1))], "receipt_id string, line_no int, item_name string, quantity decimal(18,2)")
    stores = spark.createDataFrame([("t1", "Main street")], "terminal_id string, store_name string")
    store = AlertStore(spark, str(tmp_path), buckets=4)
    store.create()
    alert = AlertBatch(store, receipts, lines, stores)
    counts = []
    for i, rows in enumerate(batches):
        for _ in range(1 + i % 2):  # some batches run again
            alert(spark.createDataFrame(rows, EVENTS), i)
        counts.append(store.outbox().count())
    alert.release()
    alert.release()
    alert(spark.createDataFrame([rate(10, day(30), 5)], EVENTS), 4)
    assert counts == [0, 0, 3, 3]
    assert [sorted(r.event_id for r in store.low_rated.batch(i).collect()) for i in (0, 1, 2)] == [[], [], [2, 4, 6]]
    written = [(r.event_id, r.rating, r.store_name) for r in store.outbox().orderBy("event_id").collect()]
    assert written == [(2, 2, "Main street"), (4, 1, "Unknown"), (6, 2, "Main street"), (9, 1, "Unknown")]
