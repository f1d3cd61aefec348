"""Customer analytics: RFM segments, monthly cohorts and approximate variants.

A client is any non-null ``client_id`` (an empty string is a client). Anonymous
receipts are dropped before any shuffle keyed by client. Per-client work is a
hash aggregation with map-side combining, so a client holding a large share
of receipts does not gather its rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.clock import wall_clock
from tillpoint.operators.scope import ALL, Scope, scope_receipts

# RFM segments in the order they are tested; the first that holds wins.
SEGMENT_ORDER = ("Champions", "Loyal", "At Risk", "New", "Lost")

# Relative standard deviation for HyperLogLog++ distinct counts: a 1% error
# keeps estimates well inside a 5% tolerance.
APPROX_RSD = 0.01
# Accuracy of approximate percentiles: the rank error is at most 1/accuracy.
PERCENTILE_ACCURACY = 10000


def _identified(receipts: DataFrame) -> DataFrame:
    return receipts.filter(F.col("client_id").isNotNull())


def _segment(recency: F.Column, frequency: F.Column) -> F.Column:
    return (
        F.when((recency <= 14) & (frequency >= 5), F.lit("Champions"))
        .when((recency <= 30) & (frequency >= 2), F.lit("Loyal"))
        .when((recency > 30) & (frequency >= 2), F.lit("At Risk"))
        .when((frequency == 1) & (recency <= 14), F.lit("New"))
        .otherwise(F.lit("Lost"))
    )


def rfm_customers(receipts: DataFrame, as_of: dt.datetime, scope: Scope = ALL) -> DataFrame:
    """Recency, frequency, monetary value and segment of each client.

    Recency counts whole 24-hour periods from the last visit to ``as_of``
    (not calendar midnights).
    """
    clock = wall_clock(as_of)
    per_client = (
        _identified(scope_receipts(receipts, scope))
        .groupBy("client_id")
        .agg(
            F.max("transaction_time").alias("last_visit"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    recency = F.timestamp_diff("DAY", F.col("last_visit"), clock)
    return per_client.select(
        "client_id",
        "last_visit",
        recency.cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        _segment(recency, F.col("frequency")).alias("segment"),
    )


def rfm_segments(customers: DataFrame) -> DataFrame:
    """Clients per segment, in segment order; empty segments are omitted."""
    order = F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), F.col("segment"))
    return (
        customers.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("clients"))
        .orderBy(order)
    )


def _month(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def cohort_activity(receipts: DataFrame) -> DataFrame:
    """Distinct clients per (first-purchase month, activity month).

    Uses all receipts whatever the report scope. One aggregation per client
    gathers its set of active months (bounded by the calendar, not by the
    client's receipt count); the cohort is the earliest of them.
    """
    months = (
        _identified(receipts)
        .groupBy("client_id")
        .agg(F.collect_set(_month("transaction_time")).alias("months"))
    )
    return (
        months.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("activity")
        )
        .groupBy("cohort", "activity")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("cohort", "activity")
    )


def approx_cohort_activity(receipts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Cohort-by-month active clients with HyperLogLog distinct counting.

    Only the cohort of each client needs an exact aggregation; activity rows
    are then counted per (cohort, month) with mergeable sketches instead of an
    exact distinct over (client, month).
    """
    identified = _identified(receipts).select("client_id", _month("transaction_time").alias("activity"))
    cohorts = identified.groupBy("client_id").agg(F.min("activity").alias("cohort"))
    return (
        identified.join(cohorts, "client_id")
        .groupBy("cohort", "activity")
        .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("users_estimate"))
        .orderBy("cohort", "activity")
    )


def approx_daily_unique_clients(receipts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact receipts and approximate distinct clients per sales day."""
    return (
        receipts.groupBy(F.to_date("transaction_time").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("receipts_count"),
            F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_estimate"),
        )
        .orderBy("sale_date")
    )


def approx_ticket_percentiles(
    receipts: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt amount per terminal."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        receipts.groupBy("terminal_id")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select(
            "terminal_id",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def member_profiles(
    members: DataFrame, receipts: DataFrame, lines: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Purchases, favourites, pre-orders and mean rating of every member.

    Receipts belong to all members with their client id; an empty one matches
    nobody. The favourite terminal and item are those of most receipts, the first in
    text order on ties. Everything is reduced to one row per client or member before
    it meets the members.
    """
    bought = receipts.filter(F.col("client_id") != "")

    def favourite(counts: DataFrame, column: str, name: str) -> DataFrame:
        most = F.min(F.struct((-F.col("count")).alias("fewer"), F.col(column).alias("value")))
        return counts.groupBy("client_id").agg(most["value"].alias(name))

    terminals = bought.groupBy("client_id", "terminal_id").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("spent"), F.max("transaction_time").alias("latest")
    )
    totals = terminals.groupBy("client_id").agg(
        F.sum("count").alias("receipts_count"), F.sum("spent").alias("total_spent"), F.max("latest").alias("last_receipt")
    )
    items = (
        lines.select("receipt_id", "item_name")
        .distinct()
        .join(bought.select("receipt_id", "client_id"), "receipt_id")
        .groupBy("client_id", "item_name")
        .count()
    )
    ordered = orders.groupBy("member_id").agg(F.count(F.lit(1)).alias("preorders_count"))
    rated = feedback.groupBy("member_id").agg(F.avg("rating").alias("avg_rating"))
    return (
        members.select("member_id", "client_id")
        .join(totals, "client_id", "left")
        .join(favourite(terminals, "terminal_id", "favourite_terminal"), "client_id", "left")
        .join(favourite(items, "item_name", "favourite_item"), "client_id", "left")
        .join(ordered, "member_id", "left")
        .join(rated, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("receipts_count", F.lit(0)).cast("bigint").alias("receipts_count"),
            F.coalesce("total_spent", F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
            "last_receipt",
            "favourite_terminal",
            "favourite_item",
            F.coalesce("preorders_count", F.lit(0)).cast("bigint").alias("preorders_count"),
            "avg_rating",
        )
    )
