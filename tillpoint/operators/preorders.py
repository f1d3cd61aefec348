"""Pre-orders: validation, lines, status, shifts, routing, tickets, repeats.

Payload retries carry the same ``order_id`` and count once. An order is
rejected as a whole when its member is missing or unknown, or when any line
names an item that is not on the menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.events import actions, event_order, registrations

EMPTY_MODIFIERS = "map<string,string>"
ITEM_TYPE = "struct<menu_item_id:bigint,quantity:int,modifiers:map<string,string>>"


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """One payload per order id (retries are copies)."""
    return payloads.dropDuplicates(["order_id"])


def known_members(guests: DataFrame, bot_events: DataFrame) -> DataFrame:
    """Member ids that are in the snapshot or have registered."""
    return (
        guests.select("member_id")
        .unionByName(registrations(bot_events).select("member_id"))
        .distinct()
    )


def validate_preorders(
    payloads: DataFrame, guests: DataFrame, bot_events: DataFrame, menu: DataFrame
) -> DataFrame:
    """Unique payloads with ``reason``: null when accepted, else the first of
    'missing_member', 'unknown_member', 'unknown_menu_item'."""
    return check_preorders(unique_payloads(payloads), known_members(guests, bot_events), menu)


def check_preorders(orders: DataFrame, known: DataFrame, menu: DataFrame) -> DataFrame:
    """Orders with their ``reason``; ``known`` has one row per ``member_id`` that may order."""
    members = known.select("member_id", F.lit(True).alias("_known"))
    unknown_items = (
        orders.select("order_id", F.explode("items").alias("item"))
        .select("order_id", F.col("item.menu_item_id").alias("menu_item_id"))
        .join(menu.select("menu_item_id"), "menu_item_id", "left_anti")
        .select("order_id")
        .distinct()
        .withColumn("_bad_item", F.lit(True))
    )
    checked = orders.join(members, "member_id", "left").join(unknown_items, "order_id", "left")
    reason = (
        F.when(F.col("member_id").isNull(), F.lit("missing_member"))
        .when(F.col("_known").isNull(), F.lit("unknown_member"))
        .when(F.col("_bad_item").isNotNull(), F.lit("unknown_menu_item"))
    )
    return checked.withColumn("reason", reason).drop("_known", "_bad_item")


def ingest_preorders(validated: DataFrame) -> DataFrame:
    """Accepted orders as headers: status 'new', not notified, total 0 if null."""
    return validated.filter(F.col("reason").isNull()).select(
        "order_id",
        "member_id",
        "terminal_id",
        F.lit("new").alias("status"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
        F.lit(False).alias("is_notified"),
        "created_at",
    )


def preorder_lines(validated: DataFrame) -> DataFrame:
    """One row per item of each accepted order; quantity 1 and empty modifiers
    by default."""
    accepted = validated.filter(F.col("reason").isNull())
    exploded = accepted.select("order_id", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.menu_item_id").alias("menu_item_id"),
        F.coalesce("item.quantity", F.lit(1)).cast("int").alias("quantity"),
        F.coalesce("item.modifiers", F.create_map().cast(EMPTY_MODIFIERS)).alias("modifiers"),
    )


def preorder_rejects(validated: DataFrame) -> DataFrame:
    """Refused orders with the reason."""
    return validated.filter(F.col("reason").isNotNull()).select("order_id", "member_id", "reason")


def order_status(orders: DataFrame, bot_events: DataFrame) -> DataFrame:
    """Orders with the status of their latest status event ('new' without any).

    Transitions are not checked; events for unknown orders are ignored.
    """
    latest = actions(bot_events, "order_status").groupBy("order_id").agg(
        F.max_by(F.struct("argument"), event_order()).alias("_last")
    )
    return orders.join(latest, "order_id", "left").withColumn(
        "status", F.when(F.col("_last").isNull(), "new").otherwise(F.col("_last.argument"))
    ).drop("_last")


def service_times(orders: DataFrame, bot_events: DataFrame) -> DataFrame:
    """Mean minutes of preparation and of waiting for pickup, per terminal.

    Preparation runs from an order's first 'accepted' event to the first 'ready'
    after it, the wait from there to the first 'completed' after that. Orders that
    miss a step count only in the columns before it.
    """
    events = actions(bot_events, "order_status").select("order_id", "argument", event_order().alias("at"))

    def first(status: str, name: str, since: DataFrame | None = None) -> DataFrame:
        found = events.filter(F.col("argument") == status)
        if since is not None:
            found = found.join(since.toDF("order_id", "since"), "order_id").filter("at > since")
        return found.groupBy("order_id").agg(F.min("at").alias(name))

    accepted = first("accepted", "accepted")
    ready = first("ready", "ready", accepted)
    completed = first("completed", "completed", ready)

    def minutes(begin: str, end: str) -> Column:
        return F.expr(f"cast(cast({end}.event_time - {begin}.event_time as interval second) as decimal(18,6))").cast("double") / 60

    timed = orders.select("order_id", "terminal_id")
    for step in (accepted, ready, completed):
        timed = timed.join(step, "order_id", "left")
    return timed.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("ready").alias("ready_orders"),
        F.count("completed").alias("completed_orders"),
        F.avg(minutes("accepted", "ready")).alias("avg_prep_minutes"),
        F.avg(minutes("ready", "completed")).alias("avg_pickup_minutes"),
    )


def active_shifts(bot_events: DataFrame, members: DataFrame) -> DataFrame:
    """Who is on shift where: the latest shift event per member decides.

    Opening sets the member's terminal and closing (null terminal) clears it;
    members without shift events keep their snapshot terminal. Only members
    with a terminal are returned.
    """
    latest = actions(bot_events, "shift").groupBy("member_id").agg(
        F.max_by(F.struct("terminal_id"), event_order()).alias("_last")
    )
    return (
        members.select("member_id", "active_terminal_id")
        .join(latest, "member_id", "full")
        .select(
            "member_id",
            F.when(F.col("_last").isNotNull(), F.col("_last.terminal_id"))
            .otherwise(F.col("active_terminal_id"))
            .alias("terminal_id"),
        )
        .filter(F.col("terminal_id").isNotNull())
    )


def shift_intervals(bot_events: DataFrame, members: DataFrame) -> DataFrame:
    """Time intervals ``[start, end)`` during which a member is at a terminal.

    Each shift event holds until the member's next shift event; before its
    first event a member is at its snapshot terminal. Null ``start`` / ``end``
    mean unbounded. Closed periods (null terminal) are dropped. ``event_id`` is the
    event that began the interval, null for the snapshot.
    """
    events = actions(bot_events, "shift").select("member_id", "event_time", "event_id", "terminal_id")
    per_member = Window.partitionBy("member_id").orderBy("event_time", "event_id")
    spans = events.select(
        "event_id",
        "member_id",
        "terminal_id",
        F.col("event_time").alias("start"),
        F.lead("event_time").over(per_member).alias("end"),
    )
    first_event = events.groupBy("member_id").agg(F.min("event_time").alias("end"))
    initial = (
        members.filter(F.col("active_terminal_id").isNotNull())
        .select("member_id", F.col("active_terminal_id").alias("terminal_id"))
        .join(first_event, "member_id", "left")
        .select(
            F.lit(None).cast("bigint").alias("event_id"),
            "member_id",
            "terminal_id",
            F.lit(None).cast("timestamp_ntz").alias("start"),
            "end",
        )
    )
    return spans.unionByName(initial).filter(F.col("terminal_id").isNotNull())


def route_orders(
    orders: DataFrame, bot_events: DataFrame, members: DataFrame, time_col: str = "created_at"
) -> DataFrame:
    """Recipients of each order: everyone on shift at its terminal at order time."""
    return route_to_shifts(orders, shift_intervals(bot_events, members), time_col)


def route_to_shifts(orders: DataFrame, intervals: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Recipients of each order, given the ``shift_intervals``.

    Shift intervals are cut into calendar days (clamped to the orders' date
    range) and equi-joined on (terminal, day) and the exact interval; a busy
    terminal therefore never pairs all its orders with all its shifts. The join
    itself gives the result, so that the recipients, far more than orders or
    shifts at busy terminals, are never shuffled. Without recipients an order gets
    one fallback row with a null recipient.
    """
    day_range = orders.agg(
        F.min(F.to_date(time_col)).alias("lo"), F.max(F.to_date(time_col)).alias("hi")
    )
    lo, hi = day_range.select("lo").scalar(), day_range.select("hi").scalar()
    first_day = F.greatest(F.coalesce(F.to_date("start"), lo), lo)
    last_day = F.least(F.coalesce(F.to_date("end"), hi), hi)
    by_day = (
        intervals.select("member_id", "terminal_id", "start", "end")
        .distinct()
        .filter(first_day <= last_day)
        .select(
            F.col("member_id").alias("recipient_id"),
            F.col("terminal_id").alias("_terminal"),
            "start",
            "end",
            F.explode(F.sequence(first_day, last_day)).alias("_day"),
        )
    )
    keyed = orders.select("order_id", "terminal_id", F.col(time_col).alias("_t"), F.to_date(time_col).alias("day"))
    inside = (F.col("start").isNull() | (F.col("start") <= F.col("_t"))) & (
        F.col("end").isNull() | (F.col("_t") < F.col("end"))
    )
    on_shift = (F.col("terminal_id") == F.col("_terminal")) & (F.col("day") == F.col("_day")) & inside
    return keyed.join(by_day, on_shift, "left").select(
        "order_id", "recipient_id", F.col("recipient_id").isNull().alias("is_fallback")
    )


def line_text(name: Column, modifiers: Column, quantity: Column) -> Column:
    """'name (v1, v2) xN' with modifier values ordered by key."""
    values = F.transform(F.array_sort(F.map_entries(modifiers)), lambda e: e["value"])
    options = F.when(
        F.coalesce(F.size(modifiers), F.lit(0)) > 0,
        F.concat(F.lit(" ("), F.array_join(values, ", "), F.lit(")")),
    ).otherwise(F.lit(""))
    return F.concat(name, options, F.lit(" x"), quantity.cast("string"))


def order_tickets(
    orders: DataFrame, lines: DataFrame, menu: DataFrame, stores: DataFrame
) -> DataFrame:
    """Kitchen ticket per order: store, member, total and readable lines.

    Item names come from the menu whether or not the item is available.
    """
    named = lines.join(menu.select("menu_item_id", "name"), "menu_item_id", "left")
    texts = named.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("line_no", line_text(F.col("name"), F.col("modifiers"), F.col("quantity")).alias("text"))
            )
        ).alias("_l")
    )
    store_names = stores.select("terminal_id", F.col("store_name").alias("_store"))
    return (
        orders.join(texts, "order_id", "left")
        .join(store_names, "terminal_id", "left")
        .select(
            "order_id",
            F.coalesce("_store", "terminal_id").alias("store_name"),
            "member_id",
            "total_amount",
            F.coalesce(
                F.transform("_l", lambda x: x["text"]), F.array().cast("array<string>")
            ).alias("lines"),
        )
    )


def last_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each member's newest order (latest time, then highest id) with its lines."""
    latest = orders.groupBy("member_id").agg(
        F.max_by(F.struct("order_id", "terminal_id"), F.struct("created_at", "order_id")).alias("o")
    ).select("member_id", F.col("o.order_id").alias("order_id"), F.col("o.terminal_id").alias("terminal_id"))
    items = (
        lines.join(latest.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("line_no", "menu_item_id", "quantity", "modifiers")).alias("_l"))
        .select(
            "order_id",
            F.transform(
                F.array_sort(
                    "_l",
                    lambda a, b: F.when(a["line_no"] < b["line_no"], -1)
                    .when(a["line_no"] > b["line_no"], 1)
                    .otherwise(0),
                ),
                lambda x: F.struct(x["menu_item_id"], x["quantity"], x["modifiers"]),
            ).alias("items"),
        )
    )
    return latest.join(items, "order_id", "left").select(
        "member_id",
        "order_id",
        "terminal_id",
        F.coalesce("items", F.array().cast(f"array<{ITEM_TYPE}>")).cast(f"array<{ITEM_TYPE}>").alias("items"),
    )


def size_of(modifiers: Column) -> Column:
    """The size key of a line: the 'Size' modifier up to its first space."""
    return F.substring_index(F.try_element_at(modifiers, F.lit("Size")), " ", 1)


def reprice_last_orders(last: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's last order as a cart at today's prices.

    Unavailable items are dropped. The unit price is the ordered size's price
    when present and above 0, else the item's cheapest price; modifiers are
    kept but add no surcharge.
    """
    exploded = last.select("member_id", F.posexplode("items").alias("pos", "item")).select(
        "member_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.menu_item_id").alias("menu_item_id"),
        size_of(F.col("item.modifiers")).alias("size"),
        F.col("item.quantity").alias("quantity"),
    )
    available = menu.filter(F.coalesce("is_available", F.lit(False))).select("menu_item_id", "prices")
    sized = F.try_element_at(F.col("prices"), F.col("size"))
    unit = F.when(sized > 0, sized).otherwise(F.array_min(F.map_values("prices")))
    return exploded.join(available, "menu_item_id").select(
        "member_id",
        "line_no",
        "menu_item_id",
        "size",
        "quantity",
        unit.cast("decimal(18,2)").alias("unit_price"),
        (unit * F.col("quantity")).cast("decimal(18,2)").alias("line_total"),
    )
