"""Receipt feed ingestion: parse deliveries, deduplicate, keep the latest lines.

A delivery is one landed feed row, ordered by ``(page_id, page_pos)``. The
receipts table keeps the *first* valid delivery of each id (later deliveries
never change a header); the lines table keeps the positions of the *last* valid
delivery, so a redelivery replaces all lines of its receipt, and a redelivery
without positions leaves none.

Both come from one hash aggregation keyed by receipt id (``receipt_state``):
``min_by``/``max_by`` over the delivery order are combined map-side, so a hot or
heavily redelivered id never gathers its deliveries into one task, and
verbatim repeated rows need no separate deduplication pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.clock import wall_clock
from tillpoint.functions.receipts import (
    MONEY,
    minor_to_money,
    parse_sale_time,
    sale_time_text,
    strip_unicode_space,
)

DELIVERY_ORDER = ("page_id", "page_pos")
HEADER_FIELDS = (
    "receipt_id",
    "transaction_time",
    "amount",
    "terminal_id",
    "cashier_name",
    "client_id",
)
UNKNOWN = "Unknown"
UNKNOWN_ITEM = "Unknown item"


def _delivery_order() -> Column:
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER])


def parse_deliveries(feed: DataFrame) -> DataFrame:
    """Every feed row with its header fields parsed and a reject reason.

    ``reject_reason`` is null for a valid delivery, ``missing_id`` when the id
    is null, else ``invalid_time`` when no readable sale time exists.
    """
    raw_time = sale_time_text(F.col("info.date_time"), F.col("created_at"))
    parsed = feed.select(
        "page_id",
        "page_pos",
        "fetched_at",
        F.col("id").alias("receipt_id"),
        raw_time.alias("raw_time"),
        parse_sale_time(raw_time).alias("transaction_time"),
        minor_to_money(F.col("info.sum")).alias("amount"),
        F.coalesce(F.col("info.device_serial_number"), F.lit(UNKNOWN)).alias("terminal_id"),
        F.coalesce(F.col("info.cashier_info.position_and_surname"), F.lit(UNKNOWN)).alias(
            "cashier_name"
        ),
        F.col("info.customer_info.external_id").alias("client_id"),
        "positions",
    )
    return parsed.withColumn(
        "reject_reason",
        F.when(F.col("receipt_id").isNull(), F.lit("missing_id")).when(
            F.col("transaction_time").isNull(), F.lit("invalid_time")
        ),
    )


def valid_deliveries(feed: DataFrame) -> DataFrame:
    """Parsed deliveries that have a receipt id and a readable sale time."""
    return parse_deliveries(feed).filter(F.col("reject_reason").isNull())


def parse_receipt_deliveries(feed: DataFrame) -> DataFrame:
    """One flat header per valid delivery (before deduplication by id).

    Verbatim repeated landing rows (same ``page_id, page_pos``) count once.
    """
    return (
        valid_deliveries(feed)
        .dropDuplicates(list(DELIVERY_ORDER))
        .select(
            "page_id",
            "page_pos",
            "fetched_at",
            *HEADER_FIELDS,
            F.coalesce(F.size("positions"), F.lit(0)).cast("int").alias("line_count"),
        )
        .withColumn("line_count", F.greatest(F.col("line_count"), F.lit(0)))
    )


def receipt_rejects(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot be stored, with the reason and the raw time text."""
    return (
        parse_deliveries(feed)
        .filter(F.col("reject_reason").isNotNull())
        .select(
            "page_id",
            "page_pos",
            "receipt_id",
            F.col("reject_reason").alias("reason"),
            "raw_time",
        )
        .dropDuplicates(list(DELIVERY_ORDER))
    )


def receipt_state(feed: DataFrame) -> DataFrame:
    """Per receipt id: the first valid delivery's header and the last one's lines.

    Columns: the receipt header fields plus ``positions`` (raw positions of the
    last valid delivery, possibly null or empty).
    """
    order = _delivery_order()
    header = F.struct(*[F.col(c) for c in HEADER_FIELDS[1:]])
    return (
        valid_deliveries(feed)
        .groupBy("receipt_id")
        .agg(
            F.min_by(header, order).alias("header"),
            F.max_by(F.struct(F.col("positions")), order).alias("latest"),
        )
        .select(
            "receipt_id",
            *[F.col(f"header.{c}").alias(c) for c in HEADER_FIELDS[1:]],
            F.col("latest.positions").alias("positions"),
        )
    )


def receipts_from_state(state: DataFrame) -> DataFrame:
    """The receipts table: one header per receipt id."""
    return state.select(*HEADER_FIELDS)


def explode_positions(df: DataFrame, positions: str = "positions") -> DataFrame:
    """One line row per position of ``df.positions`` keyed by ``receipt_id``.

    ``line_no`` is the 1-based position. Names lose outer Unicode white space
    (null becomes 'Unknown item'); quantity is rounded half-up to 2 decimals
    (null 0); price is the minor-unit price / 100 (null 0); total is the
    unrounded quantity times the price, rounded half-up to 2 decimals.
    """
    exploded = df.select("receipt_id", F.posexplode(positions).alias("pos", "p"))
    quantity = F.coalesce(F.col("p.quantity"), F.lit(0))
    unit_price = F.coalesce(F.col("p.final_price"), F.lit(0)) / F.lit(100)
    return exploded.select(
        "receipt_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.coalesce(strip_unicode_space(F.col("p.name")), F.lit(UNKNOWN_ITEM)).alias("item_name"),
        quantity.cast(MONEY).alias("quantity"),
        unit_price.cast(MONEY).alias("price"),
        (quantity * unit_price).cast(MONEY).alias("total"),
    )


def lines_from_state(state: DataFrame) -> DataFrame:
    """The receipt lines table: lines of each receipt's last valid delivery."""
    return explode_positions(state)


def ingest_receipts(feed: DataFrame) -> DataFrame:
    """Deduplicated receipts table; the first valid delivery of each id wins."""
    return receipts_from_state(receipt_state(feed))


def ingest_receipt_lines(feed: DataFrame) -> DataFrame:
    """Receipt lines table; each receipt keeps its last valid delivery's lines."""
    return lines_from_state(receipt_state(feed))


def ingest_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipts and lines derived from one shared aggregation of the feed."""
    state = receipt_state(feed)
    return receipts_from_state(state), lines_from_state(state)


def incremental_window(
    receipts: DataFrame,
    as_of: dt.datetime,
    backfill_days: int = 90,
    lookahead_hours: int = 3,
) -> DataFrame:
    """Next fetch window for the receipt poller.

    Begin is the latest stored sale time plus one second, or ``as_of`` minus
    the backfill when nothing is stored; end is ``as_of`` plus the lookahead.
    Receipts that arrive later with an older time are not requested again;
    the streaming ingest accepts them instead.
    """
    clock = wall_clock(as_of)
    return receipts.agg(F.max("transaction_time").alias("latest")).select(
        F.coalesce(
            F.col("latest") + F.expr("INTERVAL 1 SECOND"),
            clock - F.make_dt_interval(F.lit(backfill_days)),
        ).alias("window_begin"),
        (clock + F.make_dt_interval(F.lit(0), F.lit(lookahead_hours))).alias("window_end"),
    )


def insert_new_receipts(current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of headers into a receipts table; stored headers win.

    ``batch`` must hold one header per receipt id (as produced by
    ``ingest_receipts``). Returns ``(table, inserted)`` where ``inserted`` are
    the batch headers whose id was not stored yet; only those count as visits.
    """
    inserted = batch.join(current.select("receipt_id"), "receipt_id", "left_anti")
    return current.unionByName(inserted), inserted


def replace_receipt_lines(
    current_lines: DataFrame, batch_receipt_ids: DataFrame, batch_lines: DataFrame
) -> DataFrame:
    """Drop every stored line of each delivered receipt, then add the batch lines.

    ``batch_receipt_ids`` are the ids of the batch's valid deliveries (headers),
    so a redelivery without positions removes the stored lines.
    """
    kept = current_lines.join(
        batch_receipt_ids.select("receipt_id").distinct(), "receipt_id", "left_anti"
    )
    return kept.unionByName(batch_lines)


def merge_report(ids: DataFrame, replaced: DataFrame, merged: DataFrame, merged_lines: DataFrame) -> DataFrame:
    """Per merged receipt id: whether it is new, its amount, and how its lines changed.

    ``ids`` has ``receipt_id`` and ``is_new``, ``replaced`` the former lines of these ids.
    """

    def per_receipt(lines: DataFrame, when: str) -> DataFrame:
        return lines.groupBy("receipt_id").agg(
            F.count("*").cast("int").alias(f"lines_{when}"), F.sum("total").alias(f"total_{when}")
        )

    zero = lambda name: F.coalesce(name, F.lit(0))
    return (
        ids.join(merged.select("receipt_id", "amount"), "receipt_id")
        .join(per_receipt(replaced, "before"), "receipt_id", "left")
        .join(per_receipt(merged_lines, "after"), "receipt_id", "left")
        .select(
            "receipt_id",
            "is_new",
            "amount",
            zero("lines_before").alias("lines_before"),
            zero("lines_after").alias("lines_after"),
            (zero("total_after") - zero("total_before")).cast("decimal(18,2)").alias("lines_total_change"),
        )
    )


def check_receipts(feed: DataFrame) -> DataFrame:
    """Every receipt with its header amount, the total of its lines, and how it was delivered.

    ``redelivered``: more than one valid delivery. ``changed``: one of them has another
    amount than the first. ``late``: the first came on a later date than the sale.
    Verbatim copies of a delivery change none of these, so they need not be removed.
    """
    order = _delivery_order()
    header = F.struct("terminal_id", F.to_date("transaction_time").alias("sale_date"), "amount", (F.to_date("fetched_at") > F.to_date("transaction_time")).alias("late"))
    state = valid_deliveries(feed).groupBy("receipt_id").agg(
        F.min_by(header, order).alias("first"),
        F.max_by(F.struct("positions"), order).alias("latest"),
        (F.min(order) < F.max(order)).alias("redelivered"),
        (F.min("amount") < F.max("amount")).alias("changed"),
    )
    totals = explode_positions(state.select("receipt_id", "latest.positions")).groupBy("receipt_id").agg(F.sum("total").alias("line_total"))
    return state.join(totals, "receipt_id", "left").select(
        "receipt_id", "first.*", F.coalesce("line_total", F.lit(0)).cast(MONEY).alias("line_total"), "redelivered", "changed"
    )


def audit_report(checks: DataFrame) -> DataFrame:
    """Receipts per terminal and sale date, with header and line revenue and what is odd about them."""
    return checks.groupBy("terminal_id", "sale_date").agg(
        F.count("*").alias("receipts_count"),
        F.sum("amount").cast(MONEY).alias("header_revenue"),
        F.sum("line_total").cast(MONEY).alias("line_revenue"),
        F.count_if(F.col("amount") != F.col("line_total")).alias("mismatched_receipts"),
        F.count_if("redelivered").alias("redelivered_receipts"),
        F.count_if("changed").alias("changed_receipts"),
        F.count_if("late").alias("late_receipts"),
    )
