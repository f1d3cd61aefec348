"""Streaming pre-order dispatch: validate, route and write tickets once.

Submitted payloads and chat-bot events land as files and are read as one stream with
a checkpoint. Each micro-batch first brings the staff directory up to date with its
events: who has registered, and who was on shift where and when. It then keeps the
orders not seen by earlier batches (retries count once), validates them, stores
accepted headers (marked notified), lines and rejects, and writes one outbox row per
recipient with the store and ticket lines.

A batch reads the directory's buckets of its own members and terminals, never the
event log. Its outputs are folders of its own, written with overwrite, so a replayed
batch rewrites the same rows and no (order, recipient) is ever written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import preorders
from tillpoint.operators.events import actions, registrations
from tillpoint.sources.tables import BOT_EVENTS, PREORDER_PAYLOADS
from tillpoint.streaming.store import BatchTable, KeyedState

ORDERS = (
    "order_id bigint, member_id bigint, terminal_id string, status string, "
    "total_amount decimal(18,2), is_notified boolean, created_at timestamp_ntz"
)
LINES = "order_id bigint, line_no int, menu_item_id bigint, quantity int, modifiers map<string,string>"
REJECTS = "order_id bigint, member_id bigint, reason string"
OUTBOX = (
    "order_id bigint, recipient_id bigint, is_fallback boolean, store_name string, lines array<string>"
)
SHIFTS = "event_id bigint, event_time timestamp_ntz, member_id bigint, action string, terminal_id string"
SPANS = "event_id bigint, member_id bigint, terminal_id string, start timestamp_ntz, end timestamp_ntz"


class StaffDirectory:
    """Registered members and shift intervals, brought up to date by batches of events.

    ``members`` is the snapshot that the events start from. Intervals are filed by
    terminal: an order finds its recipients in the bucket of its own terminal. A late
    shift event only rewrites the intervals of its own member.
    """

    def __init__(self, spark: SparkSession, root: str, members: DataFrame, buckets: int = 64):
        self.members = members
        self.registered = KeyedState(spark, root, "registered", "member_id bigint", ["member_id"], buckets=buckets)
        self.shifts = KeyedState(spark, root, "shifts", SHIFTS, ["event_id"], bucket_by="member_id", buckets=buckets)
        self.spans = KeyedState(spark, root, "shift_spans", SPANS, ["member_id", "event_id"], bucket_by="terminal_id", buckets=buckets)

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Take in the events of one batch."""
        self.registered.write(registrations(events).select("member_id").distinct(), batch_id)
        self.shifts.write(actions(events, "shift"), batch_id)
        changed = self.shifts.changes(batch_id).select("member_id").distinct()
        log = self.shifts.read(batch_id + 1, self.shifts.buckets_of(changed)).join(changed, "member_id", "left_semi")
        staff = self.members.join(changed, "member_id", "left_semi")
        self.spans.write(preorders.shift_intervals(log, staff), batch_id)

    def known_members(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """The members that had registered by the end of a batch, as far as the orders name them."""
        registered = self.registered.read(batch_id + 1, self.registered.buckets_of(orders))
        return self.members.select("member_id").unionByName(registered).distinct()

    def intervals(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Shift intervals at the orders' terminals as of a batch."""
        spans = self.spans.read(batch_id + 1, self.spans.buckets_of(orders))
        moved = spans.where("event_id IS NULL").select("member_id")
        # whoever has no shift event yet is still where the snapshot says
        unmoved = self.members.where("active_terminal_id IS NOT NULL").join(moved, "member_id", "left_anti")
        unmoved = unmoved.select("member_id", F.col("active_terminal_id").alias("terminal_id"))
        return spans.unionByName(unmoved, allowMissingColumns=True)


class OrderStore:
    """Tables of the dispatch stream."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.seen = KeyedState(spark, root, "seen_orders", "order_id bigint", ["order_id"], buckets=buckets)
        self.orders = BatchTable(spark, root, "preorders", ORDERS)
        self.lines = BatchTable(spark, root, "preorder_lines", LINES)
        self.rejects = BatchTable(spark, root, "preorder_rejects", REJECTS)
        self.outbox = BatchTable(spark, root, "outbox", OUTBOX)

    def create(self) -> None:
        for table in (self.orders, self.lines, self.rejects, self.outbox):
            table.create()


class DispatchBatch:
    """``foreachBatch`` handler of the dispatch stream.

    A batch has a column ``event`` and a column ``payload``, one of them null in each row.
    """

    def __init__(self, store: OrderStore, directory: StaffDirectory, menu: DataFrame, stores: DataFrame):
        self.store = store
        self.directory = directory
        self.menu = menu
        self.stores = stores

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, directory = self.store, self.directory
        directory.update(batch.where("event IS NOT NULL").select("event.*"), batch_id)

        payloads = preorders.unique_payloads(batch.where("payload IS NOT NULL").select("payload.*"))
        seen = store.seen.read(batch_id, store.seen.buckets_of(payloads))
        fresh = payloads.join(seen, "order_id", "left_anti").persist()
        try:
            store.seen.write(fresh, batch_id)
            validated = preorders.check_preorders(fresh, directory.known_members(fresh, batch_id), self.menu)
            store.rejects.write(preorders.preorder_rejects(validated), batch_id)
            store.lines.write(preorders.preorder_lines(validated), batch_id)
            accepted = preorders.ingest_preorders(validated).withColumn("is_notified", F.lit(True))
            store.orders.write(accepted, batch_id)
        finally:
            fresh.unpersist()

        orders = store.orders.batch(batch_id)
        tickets = preorders.order_tickets(orders, store.lines.batch(batch_id), self.menu, self.stores)
        routes = preorders.route_to_shifts(orders, directory.intervals(orders, batch_id))
        store.outbox.write(routes.join(tickets.select("order_id", "store_name", "lines"), "order_id"), batch_id)


def start_dispatch(
    spark: SparkSession,
    orders_dir: str,
    events_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    members: DataFrame,
    menu: DataFrame,
    stores: DataFrame,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Start or resume the dispatch stream over landed payload and bot event files."""
    store = OrderStore(spark, store_dir, buckets)
    store.create()

    def landed(folder: str, schema: str, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder).select(F.struct("*").alias(name))

    both = landed(orders_dir, PREORDER_PAYLOADS, "payload").unionByName(
        landed(events_dir, BOT_EVENTS, "event"), allowMissingColumns=True
    )
    handler = DispatchBatch(store, StaffDirectory(spark, store_dir, members, buckets), menu, stores)
    writer = both.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
