"""Visits, tasks, checkpoint rewards, inventory and redemptions.

A receipt is a visit of every member whose POS client id equals the receipt's
(non-empty) client id. Visit numbers continue each member's opening count in
sale-time order. Numbering uses ``sequence_numbers``: a running count split by
week, so one very active member never puts all of its receipts into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.clock import wall_clock
from tillpoint.functions.maps import last_value_per_key
from tillpoint.operators.events import actions
from tillpoint.operators.members import CHECKPOINTS, effective_levels, loyalty_cards, perk_table
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import store_table

FEEDBACK_EVERY = 5
FEEDBACK_DELAY_MINUTES = 15
TASK_TYPES = ("visit", "feedback")
#: Neighbouring pages of the receipt feed in which a client's visits are counted together.
PAGES_COUNTED = 100_000


def sequence_numbers(
    df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str = "seq", facts: DataFrame | None = None
) -> DataFrame:
    """1-based position of each row within its key in the given order.

    ``facts`` are joined by key: a key without any is left out, and one with several
    has its rows once for each. They go to the counts, so that rows move only once.

    ``bucket`` must never decrease along ``order`` (for example the week of a
    timestamp ordered by time), and should hold many rows of a key. Rows are counted per (key, bucket) with
    map-side combining; a running sum over those counts gives each bucket's
    offset (one row per key and bucket); a row number inside each
    (key, bucket) completes the position. The only window that sees raw rows
    is partitioned by key and bucket, so a hot key is split across buckets.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset")
    )
    if facts is not None:
        offsets = offsets.join(facts, keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        tagged.withColumn("_inside", F.row_number().over(inside))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_inside")).cast("bigint"))
        .drop("_bucket", "_inside", "_offset")
    )


def _client_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter(F.col("client_id").isNotNull() & (F.col("client_id") != "")).select(
        "receipt_id", "client_id", "transaction_time"
    )


def _member_clients(members: DataFrame) -> DataFrame:
    return members.filter(F.col("client_id").isNotNull() & (F.col("client_id") != "")).select(
        "member_id", "client_id", F.coalesce("visits_count", F.lit(0)).alias("opening_visits")
    )


def number_visits(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Visit numbers of each member's new receipts.

    ``receipts`` are newly stored receipts. Every member sharing a receipt's
    client id gets the visit; its number is the member's opening count plus
    the receipt's rank among that member's receipts by (time, receipt id).
    """
    numbered = sequence_numbers(
        _client_receipts(receipts),
        ["client_id"],
        [F.col("transaction_time"), F.col("receipt_id")],
        F.trunc(F.to_date("transaction_time"), "week"),
        "rank",
        _member_clients(members),
    )
    return numbered.select(
        "member_id",
        "receipt_id",
        "transaction_time",
        (F.col("opening_visits") + F.col("rank")).cast("int").alias("visit_no"),
    )


def client_visits(receipts: DataFrame) -> DataFrame:
    """Number and latest time of the receipts of every POS client."""
    return _client_receipts(receipts).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("transaction_time").alias("latest")
    )


def add_client_visits(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Members with visit counters and last visit advanced by their clients' visits.

    Returns ``member_id, visits_count, last_visit, new_visits``; ``members`` must have
    a parsed ``last_visit`` date.
    """
    return members.join(visits, "client_id", "left").select(
        "member_id",
        (F.coalesce("visits_count", F.lit(0)) + F.coalesce("visits", F.lit(0))).cast("int").alias(
            "visits_count"
        ),
        F.coalesce(F.to_date("latest"), F.col("last_visit")).alias("last_visit"),
        F.coalesce("visits", F.lit(0)).cast("int").alias("new_visits"),
    )


def accrue_visits(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Members with visit counters and last visit advanced by new receipts.

    Receipts are reduced per client id before the join (count and latest
    time), so a client with many receipts becomes one row.
    """
    return add_client_visits(members, client_visits(receipts))


def primary_members(members: DataFrame) -> DataFrame:
    """The lowest member id per shared POS client id; only it receives tasks."""
    return (
        _member_clients(members).groupBy("client_id").agg(F.min("member_id").alias("member_id"))
    )


def schedule_tasks(
    visits: DataFrame,
    members: DataFrame,
    every: int = FEEDBACK_EVERY,
    delay_minutes: int = FEEDBACK_DELAY_MINUTES,
) -> DataFrame:
    """A 'visit' task per visit, and a delayed 'feedback' task on visit 1 and
    every ``every``-th visit; only the primary member of a client gets tasks."""
    kept = visits.join(primary_members(members).select("member_id"), "member_id", "left_semi")
    visit_task = F.struct(
        F.lit("visit").alias("task_type"), F.col("transaction_time").alias("scheduled_time")
    )
    feedback_task = F.when(
        (F.col("visit_no") == 1) | (F.pmod(F.col("visit_no"), F.lit(every)) == 0),
        F.struct(
            F.lit("feedback").alias("task_type"),
            (F.col("transaction_time") + F.make_dt_interval(mins=F.lit(delay_minutes))).alias(
                "scheduled_time"
            ),
        ),
    )
    tasks = kept.select(
        "member_id",
        "receipt_id",
        F.explode(F.filter(F.array(visit_task, feedback_task), lambda t: t.isNotNull())).alias("t"),
    )
    return tasks.select(
        "member_id",
        "receipt_id",
        F.col("t.task_type").alias("task_type"),
        F.col("t.scheduled_time").alias("scheduled_time"),
        F.lit(False).alias("is_sent"),
    )


def due_tasks(tasks: DataFrame, members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unsent tasks scheduled by ``as_of``, of a known type and of a known member."""
    return tasks.filter(
        (~F.col("is_sent")) & (F.col("scheduled_time") <= wall_clock(as_of)) & F.col("task_type").isin(*TASK_TYPES)
    ).join(members.select("member_id"), "member_id", "left_semi")


def task_batches(due: DataFrame) -> DataFrame:
    """One batch per member: the number of due visits, and the receipts to ask
    feedback for by (scheduled time, receipt id)."""
    feedback = F.when(
        F.col("task_type") == "feedback", F.struct("scheduled_time", "receipt_id")
    )
    return due.groupBy("member_id").agg(
        F.count_if(F.col("task_type") == "visit").cast("int").alias("new_visits"),
        F.array_sort(F.collect_list(feedback)).alias("_feedback"),
    ).select(
        "member_id",
        "new_visits",
        F.transform("_feedback", lambda f: f["receipt_id"]).alias("feedback_receipts"),
    )


def _checkpoint_visits(lo: Column, hi: Column, residue: int) -> Column:
    """Visit numbers v in [lo, hi] with v mod 10 == residue, as an array."""
    first = lo + F.pmod(F.lit(residue) - lo, F.lit(10))
    return F.when(first <= hi, F.sequence(first, hi, F.lit(10))).otherwise(
        F.array().cast("array<int>")
    )


def grant_rewards(
    batches: DataFrame, counters: DataFrame, members: DataFrame, perks: DataFrame
) -> DataFrame:
    """Checkpoint perks for every visit number reached in a batch.

    For ``n`` new visits and current count ``c`` the visits are
    ``max(1, c-n+1) .. c``; those ending in 4, 7 or 0 earn the perk of
    checkpoint 4, 7 or 10 at the member's level (the top level earns level 1's
    perks). Only the qualifying visit numbers are generated (every tenth
    number per residue), never the whole range.
    """
    levels = effective_levels(members.select("member_id", "loyalty_level"), perks).select(
        "member_id", "perk_level"
    )
    spans = (
        batches.join(counters.select("member_id", "visits_count"), "member_id")
        .filter(F.col("new_visits") > 0)
        .select(
            "member_id",
            F.greatest(F.lit(1), F.col("visits_count") - F.col("new_visits") + 1).alias("lo"),
            F.col("visits_count").alias("hi"),
        )
    )
    visits = spans.select(
        "member_id",
        F.explode(
            F.concat(*[_checkpoint_visits(F.col("lo"), F.col("hi"), c % 10) for c in CHECKPOINTS])
        ).alias("visit_no"),
    )
    checkpoint = F.when(F.pmod("visit_no", F.lit(10)) == 0, F.lit(10)).otherwise(
        F.pmod("visit_no", F.lit(10))
    )
    rewards = perk_table(perks).select(
        F.col("loyalty_level").alias("perk_level"), "checkpoint", "reward"
    )
    return (
        visits.withColumn("checkpoint", checkpoint)
        .join(levels, "member_id", "left")
        .join(rewards, ["perk_level", "checkpoint"], "left")
        .select(
            "member_id",
            F.col("visit_no").cast("int").alias("visit_no"),
            F.col("checkpoint").cast("int").alias("checkpoint"),
            "reward",
        )
    )


def visit_notices(receipts: DataFrame, counted: DataFrame, members: DataFrame, perks: DataFrame) -> DataFrame:
    """What to tell a member of each visit: its number, the perk earned and the next one.

    ``receipts`` are new ones with their ``first_delivery``, and ``counted`` the visits of
    their clients before (``client_id, visits``). Visits are numbered in order of
    delivery, not of sale, so that a number never changes once it has been told. Of the
    members that share a client the lowest is told. A first and every fifth visit asks for
    feedback some minutes after the sale.
    """
    told = members.join(primary_members(members).select("member_id"), "member_id", "left_semi").select(
        "member_id", "client_id", "loyalty_level", "visits_count"
    )
    visits = sequence_numbers(
        receipts.select("receipt_id", "client_id", "transaction_time", "first_delivery"),
        ["client_id"],
        [F.col("first_delivery")],
        F.floor(F.col("first_delivery.page_id") / PAGES_COUNTED),
        "place",
        told.join(counted.select("client_id", "visits"), "client_id", "left"),
    ).withColumn("visit_no", (F.coalesce("visits_count", F.lit(0)) + F.coalesce("visits", F.lit(0)) + F.col("place")).cast("int"))
    # a card depends only on the level and the number of visits, within ten
    kinds = visits.select("loyalty_level", F.pmod("visit_no", F.lit(10)).alias("visits_count")).distinct()
    keyed = kinds.withColumn("member_id", F.col("visits_count") + 100 * F.coalesce("loyalty_level", F.lit(0)))
    cards = loyalty_cards(keyed, perks).select("member_id", "visits_to_next", "next_reward")
    earned = grant_rewards(keyed.select("member_id", F.lit(1).alias("new_visits")), keyed.select("member_id", F.when(F.col("visits_count") == 0, 10).otherwise(F.col("visits_count")).alias("visits_count")), keyed, perks)
    told_by_kind = cards.join(earned.select("member_id", "reward"), "member_id", "left").withColumnRenamed("member_id", "kind")
    asks = (F.col("visit_no") == 1) | (F.pmod("visit_no", F.lit(FEEDBACK_EVERY)) == 0)
    due = F.col("transaction_time") + F.make_dt_interval(mins=F.lit(FEEDBACK_DELAY_MINUTES))
    return (
        visits.withColumn("kind", F.pmod("visit_no", F.lit(10)) + 100 * F.coalesce("loyalty_level", F.lit(0)))
        .join(told_by_kind, "kind")
        .select("receipt_id", "member_id", "visit_no", "reward", "visits_to_next", "next_reward", F.when(asks, due).alias("feedback_due"))
    )


def credit_inventory(
    members: DataFrame, opening: DataFrame, grants: DataFrame, credits: DataFrame
) -> DataFrame:
    """Reward counts per member after granted perks and referral gifts.

    ``opening`` has ``member_id, inventory``; a null map or missing key counts
    as 0 and zero counts already in the map are kept. Credits of members not in
    ``members`` are dropped. Returns one row per (member, reward).
    """
    start = opening.select("member_id", F.explode("inventory").alias("reward", "count"))
    added = grants.filter(F.col("reward").isNotNull()).select(
        "member_id", "reward", F.lit(1).alias("count")
    ).unionByName(credits.select("member_id", "reward", F.col("count").cast("int")))
    return (
        start.select("member_id", "reward", F.coalesce("count", F.lit(0)).alias("count"))
        .unionByName(added)
        .join(members.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id", "reward")
        .agg(F.sum("count").cast("int").alias("count"))
    )


def inventory_maps(counts: DataFrame) -> DataFrame:
    """Per-member inventory map from (member, reward, count) rows."""
    return counts.groupBy("member_id").agg(
        F.map_from_entries(F.collect_list(F.struct("reward", "count"))).alias("inventory")
    )


def available_rewards(members: DataFrame) -> DataFrame:
    """Inventory entries with a count above 0 (a repeated reward keeps its last count)."""
    return (
        members.select("member_id", F.explode(last_value_per_key(F.col("inventory"))).alias("reward", "count"))
        .filter(F.col("count") > 0)
        .select("member_id", "reward", F.col("count").cast("int").alias("count"))
    )


def floored_balances(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, delta: str = "delta"
) -> DataFrame:
    """Running balance that never drops below 0, per key, in the given order.

    With ``S`` the running sum of ``delta`` (starting from 0) the balance is
    ``S - least(0, running_min(S))``: a step that would go below 0 stops at 0
    and does not use up later credits. Adds ``balance`` (after the row) and
    ``previous`` (before it).

    The work is split by ``bucket`` (for example the day; it must never
    decrease along ``order``): running sums and minima are taken inside each
    (key, bucket), each bucket is summarised by its total and lowest running
    sum, and a window over the bucket summaries (one row per key and bucket)
    carries the state into the next bucket. A key with very many rows is thus
    spread over many tasks instead of one.
    """
    tagged = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_s", F.sum(delta).over(upto)).withColumn("_m", F.min("_s").over(upto))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        local.groupBy(*keys, "_bucket")
        .agg(F.sum(delta).alias("_total"), F.min("_s").alias("_low"))
        .withColumn("_p", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .withColumn("_g", F.min(F.col("_p") + F.col("_low")).over(earlier))
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"), "_p", "_g")
    )
    # Null-safe keys: a request naming no reward still gets its own timeline.
    condition = F.col("_bucket").eqNullSafe(F.col("_k_bucket"))
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(summary, condition).drop(*[f"_k_{k}" for k in keys], "_k_bucket")
    running_sum = F.col("_p") + F.col("_s")
    running_min = F.least(F.coalesce(F.col("_g"), F.col("_p") + F.col("_m")), F.col("_p") + F.col("_m"))
    start = F.col("_p") - F.least(F.lit(0), F.coalesce(F.col("_g"), F.lit(0)))
    with_balance = joined.withColumn("balance", running_sum - F.least(F.lit(0), running_min))
    return with_balance.withColumn(
        "previous", F.coalesce(F.lag("balance").over(inside), start)
    ).drop("_bucket", "_s", "_m", "_p", "_g")


def redeem_rewards(
    bot_events: DataFrame, opening: DataFrame, credits: DataFrame
) -> DataFrame:
    """Decide redemption requests in event order without overdrawing.

    Per (member, reward) the timeline is the opening count, credits at their
    events, and one -1 per request. With ``S`` the running sum, the balance is
    ``S - least(0, running_min(S))`` (a refused request does not consume a
    later credit); a request is accepted when the previous balance is above 0.
    The running state is carried day by day (``floored_balances``), so a
    member with very many requests is not processed in one task.
    ``opening`` has ``member_id, inventory``; ``credits`` has ``member_id,
    reward, count, event_time, event_id``.
    """
    requests = actions(bot_events, "redeem").select(
        "member_id",
        F.col("argument").alias("reward"),
        F.lit(1).alias("phase"),
        "event_time",
        "event_id",
        F.lit(-1).alias("delta"),
        F.lit(True).alias("is_request"),
    )
    keys = requests.select("member_id", "reward").distinct()
    start = (
        opening.select("member_id", F.explode("inventory").alias("reward", "delta"))
        .join(keys, ["member_id", "reward"], "left_semi")
        .select(
            "member_id",
            "reward",
            F.lit(0).alias("phase"),
            F.lit(None).cast("timestamp_ntz").alias("event_time"),
            F.lit(None).cast("bigint").alias("event_id"),
            F.coalesce("delta", F.lit(0)).alias("delta"),
            F.lit(False).alias("is_request"),
        )
    )
    gifts = credits.join(keys, ["member_id", "reward"], "left_semi").select(
        "member_id",
        "reward",
        F.lit(1).alias("phase"),
        "event_time",
        "event_id",
        F.col("count").cast("int").alias("delta"),
        F.lit(False).alias("is_request"),
    )
    timeline = requests.unionByName(start).unionByName(gifts)
    with_balance = floored_balances(
        timeline,
        ["member_id", "reward"],
        ["phase", "event_time", "event_id", "is_request"],
        F.coalesce(F.to_date("event_time"), F.lit("0001-01-01").cast("date")),
    )
    return with_balance.filter("is_request").select(
        "event_id",
        "member_id",
        "reward",
        (F.col("previous") > 0).alias("accepted"),
        F.col("balance").cast("int").alias("balance_after"),
    )


def replay_members(
    members: DataFrame,
    migrations: DataFrame,
    receipts: DataFrame,
    perks: DataFrame,
    credits: DataFrame,
    redemptions: DataFrame,
    shifts: DataFrame,
) -> DataFrame:
    """Final members table after a whole period of events.

    ``members`` is the full table after registration; ``migrations`` the
    applied card migrations (with ``migrated_at``). A migration overwrites the
    visit count, so only receipts after it add visits on top of the migrated
    count; other members add all their receipts to the opening count. Visits
    beyond the starting count earn checkpoint perks at the member's (migrated)
    level, for one member of those that share a client; referral gifts are added, accepted redemptions taken away. The
    active terminal follows ``shifts``.
    """
    migrated = migrations.select(
        "member_id",
        F.col("loyalty_level").alias("_mig_level"),
        F.col("visits_count").alias("_mig_visits"),
        "migrated_at",
    )
    # the time of migration comes along with the member, so that a task sums up the visits it joins and only sums are shuffled
    clients = members.filter(F.col("client_id").isNotNull() & (F.col("client_id") != "")).select("member_id", "client_id")
    counted = (
        _client_receipts(receipts)
        .join(clients.join(migrated.select("member_id", "migrated_at"), "member_id", "left"), "client_id")
        .groupBy("member_id")
        .agg(
            F.count_if(F.col("migrated_at").isNull() | (F.col("transaction_time") > F.col("migrated_at"))).alias("n"),
            F.max("transaction_time").alias("latest"),
        )
    )
    state = (
        members.join(migrated, "member_id", "left")
        .join(counted, "member_id", "left")
        .withColumn("loyalty_level", F.coalesce("_mig_level", "loyalty_level"))
        .withColumn("is_card_migrated", F.col("_mig_level").isNotNull() | F.col("is_card_migrated"))
        .withColumn("new_visits", F.coalesce("n", F.lit(0)).cast("int"))
        .withColumn(
            "visits_count",
            (F.coalesce("_mig_visits", "visits_count", F.lit(0)) + F.col("new_visits")).cast("int"),
        )
        .withColumn("last_visit", F.greatest(F.to_date("latest"), F.col("last_visit")))
        .drop("_mig_level", "_mig_visits", "migrated_at", "n", "latest")
    )
    # stored, as rewards and inventories read it several times and would count all visits anew each time
    state = store_table(state, scratch_path(state.sparkSession, "replayed-visits"))
    grants = grant_rewards(
        state.select("member_id", "new_visits").join(primary_members(members), "member_id", "left_semi"),
        state.select("member_id", "visits_count"),
        state.select("member_id", "loyalty_level"),
        perks,
    )
    spent = redemptions.filter("accepted").select(
        "member_id", "reward", F.lit(-1).alias("count")
    )
    counts = credit_inventory(
        state.select("member_id"),
        state.select("member_id", "inventory"),
        grants,
        credits.select("member_id", "reward", "count").unionByName(spent),
    )
    inventories = inventory_maps(counts)
    terminals = shifts.select("member_id", F.col("terminal_id").alias("_terminal"))
    return (
        state.drop("inventory")
        .join(inventories, "member_id", "left")
        .join(terminals, "member_id", "left")
        .select(
            "member_id",
            "username",
            "phone",
            "client_id",
            "referrer_id",
            "last_visit",
            "role",
            F.col("loyalty_level").cast("int").alias("loyalty_level"),
            "visits_count",
            "is_card_migrated",
            F.col("_terminal").alias("active_terminal_id"),
            F.coalesce("inventory", F.create_map().cast("map<string,int>")).alias("inventory"),
        )
    )
