"""Streaming jobs over the chat-bot event log and the weather polls.

Both follow the replay-safe patterns of ``tillpoint.streaming.store``.

Low-rating alerts: a comment's rating is the latest earlier rating of the same
(receipt, member) pair, and a late event may still bring another. A comment is
therefore held back until the newest event is ``lateness`` ahead of it, then judged
once, and its alert appended to the outbox, which is never rewritten. Each batch
reads the comments still held back, and the ratings of the buckets that hold the
receipts now judged.

Weather log: each batch's polls are reduced to the first observation per
(station, local hour), and only hours not logged yet are appended, so an hour is
never rewritten. A batch compares with the hours logged lately, not with the whole
log: an observation that comes more than ``lateness`` behind the newest hour is set
aside in a table of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.clock import wall_clock
from tillpoint.operators import feedback, weather
from tillpoint.sources.tables import BOT_EVENTS, WEATHER_POLLS
from tillpoint.streaming.store import BATCH_COLUMN, BatchTable, KeyedState

#: How long after its time an event may arrive and still count.
LATENESS = dt.timedelta(days=3)
#: How far behind the newest logged hour an observation may come and still be logged.
WEATHER_LATENESS = dt.timedelta(days=7)
ALERTS = (
    "event_id bigint, receipt_id string, member_id bigint, rating int, comment string, "
    "store_name string, cashier_name string, lines array<string>"
)
RATINGS = "event_id bigint, event_time timestamp_ntz, receipt_id string, member_id bigint, rating int"
COMMENTS = "event_id bigint, event_time timestamp_ntz, receipt_id string, member_id bigint, argument string"
SEEN = "event_id bigint"
LOW_RATED = "event_id bigint, receipt_id string, member_id bigint, rating int, comment string"
CLOCK = "newest timestamp_ntz"
WEATHER_LOG = (
    "station_id string, recorded_at timestamp_ntz, temperature decimal(5,2), "
    "feels_like decimal(5,2), condition string, wind_speed decimal(5,2), "
    "precipitation decimal(5,2), humidity int"
)
HOURS = "station_id string, recorded_at timestamp_ntz"


def _stream(spark: SparkSession, schema: str, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


class AlertStore:
    """The tables of the streaming low-rating alerts."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.ratings = KeyedState(spark, root, "ratings", RATINGS, ["event_id"], bucket_by="receipt_id", buckets=buckets)
        self.seen = KeyedState(spark, root, "seen_comments", SEEN, ["event_id"], buckets=buckets)
        self.held = BatchTable(spark, root, "held_comments", COMMENTS)
        self.clock = BatchTable(spark, root, "clock", CLOCK)
        self.low_rated = BatchTable(spark, root, "low_rated", LOW_RATED)
        self.alerts = BatchTable(spark, root, "alerts", ALERTS)
        self.released = BatchTable(spark, root, "released", COMMENTS)
        self.last_alerts = BatchTable(spark, root, "last_alerts", ALERTS)

    def create(self) -> None:
        for table in (self.held, self.clock, self.alerts, self.released, self.last_alerts):
            table.create()

    def outbox(self) -> DataFrame:
        """Every alert written so far; none is ever written twice."""
        return self.alerts.read().unionByName(self.last_alerts.read()).drop(BATCH_COLUMN)


class AlertBatch:
    """``foreachBatch`` handler that judges comments once no late event can change them."""

    def __init__(
        self, store: AlertStore, receipts: DataFrame, lines: DataFrame, stores: DataFrame, lateness: dt.timedelta = LATENESS
    ):
        self.store = store
        self.receipts = receipts
        self.lines = lines
        self.stores = stores
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        events = batch.filter(F.col("action").isin("rate", "comment")).dropDuplicates(["event_id"]).persist()
        try:
            store.ratings.write(feedback.ratings(events), batch_id)
            comments = feedback.comments(events)
            seen = store.seen.read(batch_id, store.seen.buckets_of(comments))
            comments = comments.join(seen, "event_id", "left_anti")
            store.seen.write(comments, batch_id)
            waiting = store.held.batch(batch_id - 1).join(store.released.read().select("event_id"), "event_id", "left_anti")
            waiting = waiting.unionByName(comments.select(*waiting.columns))
            newest = batch.select(F.col("event_time").alias("newest")).unionByName(store.clock.batch(batch_id - 1)).agg(F.max("newest").alias("newest"))
            store.clock.write(newest, batch_id)
            newest = store.clock.batch(batch_id).first()
            settled = F.lit(False) if newest is None or newest[0] is None else F.col("event_time") < wall_clock(newest[0] - self.lateness)
            store.held.write(waiting.filter(~settled), batch_id)
            store.alerts.write(self._judge(waiting.filter(settled), batch_id + 1), batch_id)
        finally:
            events.unpersist()

    def release(self) -> None:
        """Judge the comments still held back, as when the log has ended.

        The stream may go on afterwards: what is released here does not come again.
        """
        store = self.store
        last = store.ratings.batches() - 1
        held = store.held.batch(last).join(store.released.read(before=last).select("event_id"), "event_id", "left_anti")
        store.released.write(held, last)
        store.last_alerts.write(self._judge(store.released.batch(last), last + 1), last)

    def _judge(self, comments: DataFrame, before: int) -> DataFrame:
        ratings = self.store.ratings.read(before, self.store.ratings.buckets_of(comments))
        ratings = ratings.join(comments.select("receipt_id", "member_id").distinct(), ["receipt_id", "member_id"], "left_semi")
        log = ratings.withColumn("action", F.lit("rate")).unionByName(comments.withColumn("action", F.lit("comment")), allowMissingColumns=True)
        # stored first: so their size is known, and the few of a batch are sent to the receipts and lines, not these to them
        self.store.low_rated.write(feedback.low_rated_comments(log), before - 1)
        return feedback.describe_alerts(self.store.low_rated.batch(before - 1), self.receipts, self.lines, self.stores)


def start_low_rating_alerts(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    receipts: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    lateness: dt.timedelta = LATENESS,
    buckets: int = 64,
) -> StreamingQuery:
    """Start or resume the alert stream over landed bot event files."""
    store = AlertStore(spark, store_dir, buckets)
    store.create()
    return _start(
        _stream(spark, BOT_EVENTS, landing_dir, files_per_batch),
        AlertBatch(store, receipts, lines, stores, lateness),
        checkpoint_dir,
        available_now,
        processing_time,
    )


class WeatherStore:
    """The weather log, the hours logged lately, and the observations that came too late."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchTable(spark, root, "weather_log", WEATHER_LOG)
        self.recent = BatchTable(spark, root, "recent_hours", HOURS)
        self.late = BatchTable(spark, root, "late_observations", WEATHER_LOG)

    def create(self) -> None:
        for table in (self.log, self.recent, self.late):
            table.create()


class WeatherLogBatch:
    """``foreachBatch`` handler appending first observations of new hours."""

    def __init__(self, store: WeatherStore, lateness: dt.timedelta = WEATHER_LATENESS):
        self.store = store
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        hourly, recent = weather.hourly_weather_log(batch), store.recent.batch(batch_id - 1)
        late = self._outdated(recent)
        store.late.write(hourly.filter(late), batch_id)
        store.log.write(weather.append_new_hours(recent, hourly.filter(~late)), batch_id)
        hours = recent.unionByName(store.log.batch(batch_id).select(*recent.columns))
        store.recent.write(hours.filter(~self._outdated(hours)), batch_id)

    def _outdated(self, hours: DataFrame) -> Column:
        """Whether an hour lies too far behind the newest of ``hours``."""
        newest = hours.agg(F.max("recorded_at")).first()[0]
        return F.lit(False) if newest is None else F.col("recorded_at") < wall_clock(newest - self.lateness)


def start_weather_log(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    lateness: dt.timedelta = WEATHER_LATENESS,
) -> StreamingQuery:
    """Start or resume the hourly weather log stream over landed poll files."""
    store = WeatherStore(spark, store_dir)
    store.create()
    return _start(
        _stream(spark, WEATHER_POLLS, landing_dir, files_per_batch),
        WeatherLogBatch(store, lateness),
        checkpoint_dir,
        available_now,
        processing_time,
    )
