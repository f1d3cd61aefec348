"""Streaming receipt ingest and streaming hourly sales per terminal.

The feed lands as Parquet files of delivery rows; a file stream reads them
with a checkpoint, so a restart resumes after the last committed micro-batch.
Each micro-batch is handled in ``foreachBatch`` with replay-safe per-batch
tables (see ``tillpoint.streaming.store``):

* ``receipts``: per id, the header of the first valid delivery and the positions of
  the last one. A batch writes those among its own deliveries, and readers take the
  first and last over all batches. Of the receipts before, a batch reads only the ids, in
  the buckets of the ids it brings. Ids are recognised however late they return, as the
  state never expires.
* ``rejects``: deliveries without an id or a readable time.
* ``visits``: per POS client, how many receipts there are and when the latest was. A
  batch adds its new receipts to the counts, so none is read or counted again.
* ``client_receipts`` / ``tasks``: ids and times of the receipts that name a client, in
  buckets by client. A late receipt moves the numbers of the visits after it, so the
  tasks of a client with new receipts are written anew; readers keep the latest.
* ``notices``: one message per visit, numbered in order of arrival, so that a number
  once told never changes.
* ``hourly``: per (hour, terminal) counts and revenue of the batch's new
  receipts; the hourly report sums the increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import ingest, loyalty
from tillpoint.operators.members import conform_guests
from tillpoint.operators.weather import hour_start
from tillpoint.sources.tables import RECEIPT_FEED
from tillpoint.streaming.store import BATCH_COLUMN, BatchTable, KeyedState, latest_version

RECEIPTS = (
    "receipt_id string, first_delivery struct<page_id:bigint,page_pos:int>, transaction_time timestamp_ntz, "
    "amount decimal(18,2), terminal_id string, cashier_name string, client_id string, "
    "last_delivery struct<page_id:bigint,page_pos:int>, "
    "positions array<struct<name:string,quantity:decimal(18,6),final_price:decimal(18,2)>>, is_new boolean"
)
REJECTS = "page_id bigint, page_pos int, receipt_id string, reason string, raw_time string"
VISITS = "client_id string, visits bigint, latest timestamp_ntz"
CLIENT_RECEIPTS = "client_id string, receipt_id string, transaction_time timestamp_ntz"
TASKS = (
    "member_id bigint, receipt_id string, task_type string, scheduled_time timestamp_ntz, "
    "is_sent boolean"
)
TOUCHED = "member_id bigint"
NOTICES = (
    "receipt_id string, member_id bigint, visit_no int, reward string, visits_to_next int, "
    "next_reward string, feedback_due timestamp_ntz"
)
HOURLY = "window_start timestamp_ntz, terminal_id string, receipts_count bigint, revenue decimal(28,2)"


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed files as a stream with the declared feed schema."""
    reader = spark.readStream.schema(RECEIPT_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class ReceiptStore:
    """The tables of the streaming receipt ingest under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.state = KeyedState(spark, root, "receipts", RECEIPTS, ["receipt_id"], buckets=buckets, merge=first_and_last)
        self.visits = KeyedState(spark, root, "visits", VISITS, ["client_id"], buckets=buckets)
        # a receipt is new only once, so no row ever replaces another
        self.client_receipts = KeyedState(
            spark, root, "client_receipts", CLIENT_RECEIPTS, ["client_id", "receipt_id"], buckets=buckets, merge=lambda rows, keys: rows
        )
        self.rejects = BatchTable(spark, root, "rejects", REJECTS)
        self.tasks = BatchTable(spark, root, "tasks", TASKS)
        self.touched = BatchTable(spark, root, "touched", TOUCHED)
        self.notices = BatchTable(spark, root, "notices", NOTICES)
        self.hourly = BatchTable(spark, root, "hourly", HOURLY)

    def create(self) -> None:
        for table in (self.rejects, self.tasks, self.touched, self.notices, self.hourly):
            table.create()

    # Readers of the current state -------------------------------------------------
    def receipts(self) -> DataFrame:
        """Receipts table: the header of each id's first delivery."""
        return self.state.read().select(*ingest.HEADER_FIELDS)

    def lines(self) -> DataFrame:
        """Lines table: positions of each id's last delivery."""
        return ingest.explode_positions(self.state.read())

    def rejected(self) -> DataFrame:
        return self.rejects.read().drop(BATCH_COLUMN).dropDuplicates(["page_id", "page_pos"])

    def member_counters(self, members: DataFrame) -> DataFrame:
        """Members' visit counters and last visit, advanced by all stored receipts."""
        return loyalty.add_client_visits(conform_guests(members), self.visits.read())

    def scheduled_tasks(self) -> DataFrame:
        """Task table: latest recomputed task list per touched member."""
        return latest_version(self.tasks.read(), self.touched.read(), ["member_id"])

    def hourly_sales(self) -> DataFrame:
        """Receipts and revenue per (hour, terminal) summed over all batches."""
        return (
            self.hourly.read()
            .groupBy("window_start", "terminal_id")
            .agg(
                F.sum("receipts_count").alias("receipts_count"),
                F.sum("revenue").cast("double").alias("revenue"),
            )
        )


class ReceiptIngestBatch:
    """``foreachBatch`` handler of the streaming receipt ingest."""

    def __init__(self, store: ReceiptStore, members: DataFrame | None = None, perks: DataFrame | None = None):
        self.store = store
        self.members = members
        self.perks = perks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        parsed = ingest.parse_deliveries(batch).persist()
        try:
            store.rejects.write(
                parsed.filter(F.col("reject_reason").isNotNull()).select(
                    "page_id", "page_pos", "receipt_id", F.col("reject_reason").alias("reason"), "raw_time"
                ),
                batch_id,
            )
            valid = parsed.filter(F.col("reject_reason").isNull())
            known = store.state.known_keys(batch_id, store.state.buckets_of(valid))
            store.state.write(brought_receipts(store.state, known, valid), batch_id)
        finally:
            parsed.unpersist()

        new = store.state.changes(batch_id).filter("is_new")
        store.hourly.write(
            new.groupBy(hour_start(F.col("transaction_time")).alias("window_start"), "terminal_id").agg(
                F.count(F.lit(1)).alias("receipts_count"), F.sum("amount").alias("revenue")
            ),
            batch_id,
        )
        if self.members is not None:
            self._count_visits(new.filter(F.col("client_id") != ""), batch_id)

    def _count_visits(self, new: DataFrame, batch_id: int) -> None:
        store = self.store
        members = conform_guests(self.members)
        buckets = store.visits.buckets_of(new)
        counted = store.visits.read(batch_id, buckets)
        if self.perks is not None:
            store.notices.write(loyalty.visit_notices(new, counted, members, self.perks), batch_id)
        added = loyalty.client_visits(new)
        earlier = counted.join(added.select("client_id"), "client_id", "left_semi")
        store.visits.write(
            earlier.unionByName(added).groupBy("client_id").agg(F.sum("visits").alias("visits"), F.max("latest").alias("latest")),
            batch_id,
        )

        clients = store.visits.changes(batch_id).select("client_id")
        touched = members.join(clients, "client_id", "left_semi")
        store.touched.write(touched.select("member_id"), batch_id)
        store.client_receipts.write(new, batch_id)
        theirs = store.client_receipts.read(batch_id + 1, buckets).join(clients, "client_id", "left_semi")
        store.tasks.write(loyalty.schedule_tasks(loyalty.number_visits(theirs, touched), members), batch_id)


def first_and_last(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per receipt from those of several batches: the earliest header, the latest positions."""
    header = F.struct("first_delivery", *ingest.HEADER_FIELDS[1:], "is_new")
    return (
        rows.groupBy(*keys)
        .agg(
            F.min_by(header, "first_delivery").alias("first"),
            F.max_by(F.struct("last_delivery", "positions"), "last_delivery").alias("last"),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        )
        .select(*keys, "first.*", "last.*", BATCH_COLUMN)
    )


def brought_receipts(state: KeyedState, known: DataFrame, valid: DataFrame) -> DataFrame:
    """The receipts of some valid deliveries; those whose id is not ``known`` are new.

    The earliest delivery gives the header and the latest the positions. Deliveries and
    known ids move once, to their buckets.
    """
    deliveries = valid.select(F.struct("page_id", "page_pos").alias("delivery"), *ingest.HEADER_FIELDS, "positions")
    rows = state.by_bucket(deliveries.unionByName(known.select("receipt_id"), allowMissingColumns=True))
    header = [F.col(c) for c in ingest.HEADER_FIELDS[1:]]
    return (
        rows.groupBy("bucket", "receipt_id")
        .agg(
            F.min_by(F.struct(F.col("delivery").alias("first_delivery"), *header), "delivery").alias("first"),
            F.max_by(F.struct(F.col("delivery").alias("last_delivery"), "positions"), "delivery").alias("last"),
            F.every(F.col("delivery").isNotNull()).alias("is_new"),
        )
        .where("first is not null")
        .select("bucket", "receipt_id", "first.*", "last.*", "is_new")
    )


def start_receipt_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    members: DataFrame | None = None,
    perks: DataFrame | None = None,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the streaming receipt ingest.

    ``members`` is the member snapshot; when given, visit counters and tasks
    are maintained too, and with the loyalty ``perks`` a notice of every visit. With ``available_now`` the query processes what has
    landed and stops; otherwise it polls every ``processing_time``. The number of
    ``buckets`` must stay the same for a store.
    """
    store = ReceiptStore(spark, store_dir, buckets)
    store.create()
    writer = (
        feed_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(ReceiptIngestBatch(store, members, perks))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
