"""Member, visit, reward and feedback jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import customers, feedback, identity, loyalty, members, preorders
from tillpoint.plans.inputs import REPORT_AS_OF, receipts, receipts_and_lines
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import store_table, stored
from tillpoint.sources.tables import Tables
from tillpoint.sources.task_queue import TaskQueue


def _guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.conform_guests(Tables(spark, tables_dir).guests)


def conform_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member snapshot as the declared members table."""
    return _guests(spark, tables_dir)


def normalize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, canonical and suffix phone forms of every member."""
    return members.normalize_phones(Tables(spark, tables_dir).guests)


def match_members_by_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member of each POS client, matched by the phone's last ten digits."""
    t = Tables(spark, tables_dir)
    return members.match_members_by_phone(t.pos_customers, t.guests)


def resolve_pos_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS client of each registration, existing or newly derived."""
    t = Tables(spark, tables_dir)
    return members.resolved_registrations(t.bot_events, t.pos_customers).select(
        "event_id", "member_id", "cleaned_phone", "client_id", "is_new"
    )


def _referral_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return members.referral_credits(t.bot_events, t.guests)


def referral_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend gifts for referred newcomers and their known referrers."""
    return _referral_credits(spark, tables_dir).drop("event_time")


def _registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return members.register_members(
        _guests(spark, tables_dir),
        members.resolved_registrations(t.bot_events, t.pos_customers),
        _referral_credits(spark, tables_dir),
    )


def register_members(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Members after chat registrations: updated guests plus newcomers.

    The whole members table is stored.
    """
    folder = store_dir or scratch_path(spark, "register_members")
    registered = store_table(_registered(spark, tables_dir), f"{folder}/registered")
    store_table(members.members_table(registered, _guests(spark, tables_dir)), f"{folder}/members")
    return registered


def member_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff flag and pre-order and card-migration eligibility."""
    return members.member_eligibility(_guests(spark, tables_dir))


def loyalty_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty card of every member."""
    t = Tables(spark, tables_dir)
    return members.loyalty_cards(t.guests, t.loyalty_perks)


def migrate_cards(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Applied paper-card migrations; the members table that they change is stored."""
    guests, folder = _guests(spark, tables_dir), store_dir or scratch_path(spark, "migrate_cards")
    applied = members.migrate_cards(Tables(spark, tables_dir).bot_events, guests).drop("migrated_at")
    applied = store_table(applied, f"{folder}/migrations")
    store_table(members.update_members(guests, applied.drop("event_id")), f"{folder}/members")
    return applied


def number_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit numbers of every member's receipts."""
    return loyalty.number_visits(receipts(spark, tables_dir), Tables(spark, tables_dir).guests)


def accrue_member_visits(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Members' visit counters and last visit advanced by stored receipts.

    The members table that they change is stored.
    """
    guests, folder = _guests(spark, tables_dir), store_dir or scratch_path(spark, "accrue_member_visits")
    counters = store_table(loyalty.accrue_visits(receipts(spark, tables_dir), guests), f"{folder}/counters")
    store_table(members.update_members(guests, counters.drop("new_visits")), f"{folder}/members")
    return counters


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    guests = Tables(spark, tables_dir).guests
    visits = loyalty.number_visits(receipts(spark, tables_dir), guests)
    return loyalty.schedule_tasks(visits, guests)


def schedule_tasks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Visit and feedback tasks of every numbered visit, appended to the task table."""
    folder = store_dir or scratch_path(spark, "schedule_tasks")
    queue = TaskQueue(spark, f"{folder}/tasks")
    queue.add(_tasks(spark, tables_dir))
    return queue.tasks()


def _drained(spark: SparkSession, tables_dir: str) -> DataFrame:
    guests = Tables(spark, tables_dir).guests
    return loyalty.task_batches(loyalty.due_tasks(_tasks(spark, tables_dir), guests, REPORT_AS_OF))


def drain_due_tasks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-member batches of due tasks at the report clock.

    The task queue is stored with the drained tasks marked as sent.
    """
    folder = store_dir or scratch_path(spark, "drain_due_tasks")
    queue = TaskQueue(spark, f"{folder}/tasks")
    queue.add(_tasks(spark, tables_dir))
    return loyalty.task_batches(queue.drain(Tables(spark, tables_dir).guests, REPORT_AS_OF))


def _grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    guests = _guests(spark, tables_dir)
    counters = loyalty.accrue_visits(receipts(spark, tables_dir), guests)
    return loyalty.grant_rewards(
        _drained(spark, tables_dir), counters, guests, Tables(spark, tables_dir).loyalty_perks
    )


def grant_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint perks earned by the drained visits."""
    return _grants(spark, tables_dir)


def credit_inventory(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Reward inventory after perks and referral gifts; the members table with it is stored."""
    guests, folder = _guests(spark, tables_dir), store_dir or scratch_path(spark, "credit_inventory")
    table = store_table(members.members_table(_registered(spark, tables_dir), guests), f"{folder}/registered")
    counts = loyalty.credit_inventory(table, guests, _grants(spark, tables_dir), _referral_credits(spark, tables_dir))
    counts = store_table(counts, f"{folder}/inventory")
    store_table(members.update_members(table, loyalty.inventory_maps(counts)), f"{folder}/members")
    return counts


def available_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards each member can redeem now."""
    return loyalty.available_rewards(Tables(spark, tables_dir).guests)


def redeem_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption requests decided in event order."""
    return loyalty.redeem_rewards(
        Tables(spark, tables_dir).bot_events,
        _guests(spark, tables_dir),
        _referral_credits(spark, tables_dir),
    )


@stored("feedback")
def record_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with the comments written after them."""
    return feedback.record_feedback(Tables(spark, tables_dir).bot_events)


@stored("outbox")
def low_rating_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for commented ratings of 3 or less."""
    t = Tables(spark, tables_dir)
    r, l = receipts_and_lines(spark, tables_dir)
    return feedback.low_rating_alerts(t.bot_events, r, l, t.store_terminals)


def member_state_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members table after replaying the period's registrations, migrations,
    visits, checkpoint perks, referral gifts and redemptions."""
    t = Tables(spark, tables_dir)
    guests = _guests(spark, tables_dir)
    credits = _referral_credits(spark, tables_dir)
    folder = scratch_path(spark, "member_state_replay")
    registered = store_table(members.members_table(_registered(spark, tables_dir), guests), f"{folder}/registered")
    migrations = members.migrate_cards(t.bot_events, registered)  # newcomers migrate too
    redemptions = loyalty.redeem_rewards(t.bot_events, guests, credits)
    shifts = preorders.active_shifts(t.bot_events, registered)
    return loyalty.replay_members(
        registered, migrations, receipts(spark, tables_dir), t.loyalty_perks, credits, redemptions, shifts
    )


def cashier_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest ratings per cashier and terminal, with the number of low ones."""
    rated = feedback.record_feedback(Tables(spark, tables_dir).bot_events)
    return feedback.cashier_ratings(rated, receipts(spark, tables_dir))


def member_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, pre-orders and ratings of every member, for targeted offers."""
    t = Tables(spark, tables_dir)
    r, l = receipts_and_lines(spark, tables_dir)
    orders = preorders.ingest_preorders(preorders.validate_preorders(t.preorder_payloads, t.guests, t.bot_events, t.menu_catalog))
    return customers.member_profiles(_registered(spark, tables_dir), r, l, orders, feedback.record_feedback(t.bot_events))


def unify_customers(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The person behind every loyalty member and till client; the table of persons is stored."""
    folder = store_dir or scratch_path(spark, "unify_customers")
    registered = store_table(_registered(spark, tables_dir), f"{folder}/registered")
    return store_table(identity.unify_customers(registered, Tables(spark, tables_dir).pos_customers), f"{folder}/persons")


def referral_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each referrer brought in, beside the gifts paid for it."""
    return identity.referral_results(
        Tables(spark, tables_dir).bot_events,
        _registered(spark, tables_dir),
        receipts(spark, tables_dir),
        _referral_credits(spark, tables_dir),
    )
