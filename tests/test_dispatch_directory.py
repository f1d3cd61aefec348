"""The staff directory of the dispatch stream, on small invented events."""

import datetime as dt
import random
from pathlib import Path

from tillpoint.operators import preorders
from tillpoint.streaming.orders import DispatchBatch, OrderStore, StaffDirectory

EVENTS = "event_id bigint, event_time timestamp_ntz, member_id bigint, action string, terminal_id string, phone string"
PAYLOADS = (
    "order_id bigint, member_id bigint, created_at timestamp_ntz, terminal_id string, total_amount decimal(18,2), "
    "items array<struct<menu_item_id:bigint, quantity:int, modifiers:map<string,string>>>"
)
START = dt.datetime(2026, 3, 1)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def staff(spark):
    rows = [(1, "t1"), (2, None), (3, "t2"), (4, "t1")]
    return spark.createDataFrame(rows, "member_id bigint, active_terminal_id string")


def test_directory_equals_the_whole_event_log(spark, tmp_path):
    """Events come out of order, twice, and from people outside the snapshot."""
    rng = random.Random(5)
    events = [
        (i, at(rng.randrange(72)), rng.randrange(1, 7), *rng.choice([("shift", "t1", None), ("shift", "t2", None), ("shift", None, None), ("register", None, "8900"), ("register", None, None)]))
        for i in range(40)
    ]
    orders = [(i, at(rng.uniform(-5, 90)), rng.choice(["t1", "t2", "t3", None]), rng.randrange(1, 9)) for i in range(40)]
    orders = spark.createDataFrame(orders, "order_id bigint, created_at timestamp_ntz, terminal_id string, member_id bigint")
    members = staff(spark)
    directory = StaffDirectory(spark, str(tmp_path), members, buckets=4)
    for batch, (begin, end) in enumerate([(0, 15), (10, 30), (30, 30), (30, 40)]):
        for _ in range(1 + batch % 2):  # some batches run again
            directory.update(spark.createDataFrame(events[begin:end], EVENTS), batch)
        log = spark.createDataFrame(events[:end], EVENTS)
        got = preorders.route_to_shifts(orders, directory.intervals(orders, batch))
        assert sorted(map(str, got.collect())) == sorted(map(str, preorders.route_orders(orders, log, members).collect()))
        known = {r[0] for r in directory.known_members(orders, batch).collect()}
        asked = {r.member_id for r in orders.collect()}
        assert known & asked == {r[0] for r in preorders.known_members(members, log).collect()} & asked


def test_a_batch_reads_only_the_buckets_of_its_orders(spark, tmp_path):
    menu = spark.createDataFrame([(7, "Latte")], "menu_item_id bigint, name string")
    stores = spark.createDataFrame([("t5", "Main street")], "terminal_id string, store_name string")
    store, directory = OrderStore(spark, str(tmp_path), buckets=16), StaffDirectory(spark, str(tmp_path), staff(spark), buckets=16)
    store.create()
    dispatch = DispatchBatch(store, directory, menu, stores)

    def batch(events, payloads):
        events = spark.createDataFrame(events, EVENTS).selectExpr("struct(*) event")
        payloads = spark.createDataFrame(payloads, PAYLOADS).selectExpr("struct(*) payload")
        return events.unionByName(payloads, allowMissingColumns=True)

    events = [(i, at(i % 5), 100 + i, "shift", f"t{i}", None) for i in range(60)]
    dispatch(batch(events, []), 0)
    order = (1, 1, at(30), "t5", None, [(7, 2, None)])
    own = directory.spans.buckets_of(spark.createDataFrame([("t5",)], "terminal_id string"))
    files = {f: f.read_bytes() for state in (directory.spans, directory.shifts) for f in Path(state.path).rglob("*.parquet")}
    spoilt = [f for f in files if "shifts" in f.parts or f"bucket={own[0]}" not in f.parts]
    assert len(spoilt) > 20
    for f in spoilt:  # deliberately damaged: opening one of these fails
        f.write_bytes(b"no longer a Parquet file")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    for _ in range(2):  # the batch runs again
        dispatch(batch([], [order, order]), 1)
    dispatch(batch([], [order, (2, 999, at(30), "t5", None, [])]), 2)
    assert [tuple(r)[:5] for r in store.outbox.read().collect()] == [(1, 105, False, "Main street", ["Latte x2"])]
    assert [tuple(r)[:3] for r in store.rejects.read().collect()] == [(2, 999, "unknown_member")]
