"""Loyalty members: conforming, phones, registration, referrals, cards, migration.

Member updates are set-based merges: the current members table plus a batch of
events gives the new table. Per-member choices ("first registration", "latest
click before it") are ``min_by``/``max_by`` aggregations, which combine
map-side and stay balanced when one member has many events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.maps import last_value_per_key
from tillpoint.functions.phones import canonical_phone, phone_suffix, stored_phone
from tillpoint.operators.events import actions, before, event_order, registrations

STAFF_ROLES = ("admin", "barista")
FRIEND_GIFT = "Friend gift"
NEW_CLIENT_PREFIX = "new-"
DIGITS = "^[0-9]+$"
# Checkpoints inside each run of ten visits, in order.
CHECKPOINTS = (4, 7, 10)


def conform_guests(guests: DataFrame) -> DataFrame:
    """The member snapshot as the declared members table with defaults.

    ``last_visit`` is parsed from dd.mm.yyyy text (null when unreadable); role
    defaults to 'client', level to 1 (0 is kept), visits to 0, the migration
    flag to false and the inventory to an empty map. A reward listed twice in
    an inventory keeps its last count.
    """
    return guests.select(
        "member_id",
        "username",
        "phone",
        "client_id",
        "referrer_id",
        F.try_to_date(F.col("last_visit"), "dd.MM.yyyy").alias("last_visit"),
        F.coalesce("role", F.lit("client")).alias("role"),
        F.coalesce("loyalty_level", F.lit(1)).cast("int").alias("loyalty_level"),
        F.coalesce("visits_count", F.lit(0)).cast("int").alias("visits_count"),
        F.coalesce("is_card_migrated", F.lit(False)).alias("is_card_migrated"),
        "active_terminal_id",
        F.coalesce(
            last_value_per_key(F.col("inventory")), F.create_map().cast("map<string,int>")
        ).alias("inventory"),
    )


def normalize_phones(members: DataFrame) -> DataFrame:
    """Stored, canonical and suffix phone forms of every member."""
    phone = F.col("phone")
    return members.select(
        "member_id",
        "phone",
        stored_phone(phone).alias("stored"),
        canonical_phone(phone).alias("canonical"),
        phone_suffix(phone).alias("suffix"),
    )


def match_members_by_phone(lookups: DataFrame, members: DataFrame) -> DataFrame:
    """For each lookup phone, the lowest member id whose stored phone ends with it.

    The lookup key is the last ten canonical digits. Instead of comparing every
    lookup with every member, each member emits the digit tails (lengths 1-10)
    of its stored phone; tails are reduced to their lowest member id with
    map-side combining and then equi-joined to the lookups, so a short key
    that matches many members still yields one row. No digits means no match.
    """
    stored = stored_phone(F.col("phone"))
    tails = (
        members.select("member_id", stored.alias("stored"))
        .filter(F.length("stored") >= 1)
        .select(
            "member_id",
            "stored",
            F.explode(F.sequence(F.lit(1), F.least(F.length("stored"), F.lit(10)))).alias("n"),
        )
        .select("member_id", F.expr("right(stored, n)").alias("tail"))
        .filter(F.col("tail").rlike(DIGITS))
        .groupBy("tail")
        .agg(F.min("member_id").alias("member_id"))
    )
    keyed = lookups.select("client_id", phone_suffix(F.col("phone")).alias("tail"))
    has_digits = F.coalesce(F.col("tail") != "", F.lit(False))
    # clients without digits would all share one join key, so they pass by the join
    matched = keyed.filter(has_digits).join(tails, "tail", "left").select("client_id", "member_id")
    return matched.unionByName(keyed.filter(~has_digits).select("client_id", F.lit(None).cast("bigint").alias("member_id")))


def resolve_pos_clients(regs: DataFrame, pos_clients: DataFrame) -> DataFrame:
    """Link each registration to an existing POS client by cleaned phone.

    The earliest created client with exactly the cleaned phone wins (then the
    lowest id). Without a match a new id is derived from the phone, so retries
    and equal phones agree, and its prefix keeps it apart from POS-issued ids.
    """
    directory = (
        pos_clients.select(
            stored_phone(F.col("phone")).alias("cleaned_phone"), "client_id", "created_at"
        )
        .filter(F.col("cleaned_phone").isNotNull())
        .groupBy("cleaned_phone")
        .agg(
            F.min_by("client_id", F.struct("created_at", "client_id")).alias("matched_client")
        )
    )
    cleaned = regs.withColumn("cleaned_phone", stored_phone(F.col("phone")))
    return cleaned.join(directory, "cleaned_phone", "left").select(
        *regs.columns,
        "cleaned_phone",
        F.coalesce(
            "matched_client",
            F.concat(F.lit(NEW_CLIENT_PREFIX), F.sha2(F.col("cleaned_phone"), 256)),
        ).alias("client_id"),
        F.col("matched_client").isNull().alias("is_new"),
    )


def resolved_registrations(bot_events: DataFrame, pos_clients: DataFrame) -> DataFrame:
    """Registrations with their cleaned phone and resolved POS client."""
    regs = registrations(bot_events).select(
        "event_id", "event_time", "member_id", "phone", "username", "first_name"
    )
    return resolve_pos_clients(regs, pos_clients)


def referral_credits(bot_events: DataFrame, guests: DataFrame) -> DataFrame:
    """Friend gifts for referred newcomers and their known referrers.

    Only a member's first registration counts, and only for members not in the
    snapshot. The referrer is the latest earlier 'referral_click' of the
    registrant whose argument is a number other than the registrant's own id.
    The referrer is credited when it is a known member or registered earlier.
    """
    regs = registrations(bot_events)
    first = regs.groupBy("member_id").agg(
        F.min_by(F.struct("event_time", "event_id"), event_order()).alias("first")
    ).select(
        "member_id",
        F.col("first.event_time").alias("reg_time"),
        F.col("first.event_id").alias("reg_id"),
    )
    newcomers = first.join(guests.select("member_id"), "member_id", "left_anti")
    clicks = (
        actions(bot_events, "referral_click")
        .filter(F.col("argument").rlike(DIGITS))
        .select(
            "member_id",
            "event_time",
            "event_id",
            F.col("argument").try_cast("bigint").alias("referrer_id"),
        )
        .filter(F.col("referrer_id").isNotNull() & (F.col("referrer_id") != F.col("member_id")))
    )
    referred = (
        clicks.join(newcomers, "member_id")
        .filter(before(F.col("event_time"), F.col("event_id"), F.col("reg_time"), F.col("reg_id")))
        .groupBy("member_id", "reg_time", "reg_id")
        .agg(F.max_by("referrer_id", event_order()).alias("referrer_id"))
    )
    known = guests.select(F.col("member_id").alias("referrer_id"), F.lit(None).cast("timestamp_ntz").alias("ref_time"), F.lit(None).cast("bigint").alias("ref_id"))
    registered = first.select(
        F.col("member_id").alias("referrer_id"),
        F.col("reg_time").alias("ref_time"),
        F.col("reg_id").alias("ref_id"),
    )
    referrer_seen = known.unionByName(registered)
    credited_referrers = (
        referred.join(referrer_seen, "referrer_id")
        .filter(
            F.col("ref_id").isNull()
            | before(F.col("ref_time"), F.col("ref_id"), F.col("reg_time"), F.col("reg_id"))
        )
        .select("reg_id", "referrer_id")
        .distinct()
    )
    newcomer_rows = referred.select(
        F.col("reg_id").alias("event_id"),
        F.lit("newcomer").alias("role"),
        "member_id",
        "referrer_id",
        F.col("reg_time").alias("event_time"),
    )
    referrer_rows = credited_referrers.join(
        referred.select("reg_id", "reg_time"), "reg_id"
    ).select(
        F.col("reg_id").alias("event_id"),
        F.lit("referrer").alias("role"),
        F.col("referrer_id").alias("member_id"),
        "referrer_id",
        F.col("reg_time").alias("event_time"),
    )
    return newcomer_rows.unionByName(referrer_rows).select(
        "event_id",
        "role",
        "member_id",
        "referrer_id",
        F.lit(FRIEND_GIFT).alias("reward"),
        F.lit(1).alias("count"),
        "event_time",
    )


def register_members(
    members: DataFrame, resolved: DataFrame, credits: DataFrame
) -> DataFrame:
    """Upsert members from resolved registrations.

    ``members`` is the conformed table. A known member keeps every field but
    phone and POS client, which come from its latest registration. A new
    member is inserted from its earliest registration (username, else first
    name) with the referrer from ``credits`` and default loyalty fields; its
    phone and client come from its latest registration.
    """
    per_member = resolved.groupBy("member_id").agg(
        F.min_by(F.struct("username", "first_name"), event_order()).alias("first"),
        F.max_by(F.struct("cleaned_phone", "client_id"), event_order()).alias("last"),
    )
    existing = members.join(per_member, "member_id", "left").select(
        "member_id",
        "username",
        F.when(F.col("last").isNotNull(), F.col("last.cleaned_phone"))
        .otherwise(F.col("phone"))
        .alias("phone"),
        F.when(F.col("last").isNotNull(), F.col("last.client_id"))
        .otherwise(F.col("client_id"))
        .alias("client_id"),
        "referrer_id",
        "role",
        "loyalty_level",
        "visits_count",
        "is_card_migrated",
        F.lit(False).alias("is_new_member"),
    )
    referrers = credits.filter(F.col("role") == "newcomer").select("member_id", "referrer_id")
    inserted = (
        per_member.join(members.select("member_id"), "member_id", "left_anti")
        .join(referrers, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("first.username", "first.first_name").alias("username"),
            F.col("last.cleaned_phone").alias("phone"),
            F.col("last.client_id").alias("client_id"),
            "referrer_id",
            F.lit("client").alias("role"),
            F.lit(1).alias("loyalty_level"),
            F.lit(0).alias("visits_count"),
            F.lit(False).alias("is_card_migrated"),
            F.lit(True).alias("is_new_member"),
        )
    )
    return existing.unionByName(inserted)


def members_table(registered: DataFrame, members: DataFrame) -> DataFrame:
    """Full members table after registration: snapshot fields plus newcomers."""
    extra = members.select(
        "member_id", "last_visit", "active_terminal_id", "inventory"
    )
    return registered.join(extra, "member_id", "left").select(
        "member_id",
        "username",
        "phone",
        "client_id",
        "referrer_id",
        "last_visit",
        "role",
        "loyalty_level",
        "visits_count",
        "is_card_migrated",
        "active_terminal_id",
        F.coalesce("inventory", F.create_map().cast("map<string,int>")).alias("inventory"),
    )


def update_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """The members table with the columns of ``changes`` set for the members it lists."""
    names = [c for c in changes.columns if c != "member_id"]
    new = changes.select("member_id", F.struct(*names).alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return members.join(new, "member_id", "left").select(*[value(c) if c in names else c for c in members.columns])


def member_eligibility(members: DataFrame) -> DataFrame:
    """Staff flag and who may pre-order or migrate a paper card."""
    is_staff = F.col("role").isin(*STAFF_ROLES)
    return members.select(
        "member_id",
        is_staff.alias("is_staff"),
        ((F.col("visits_count") >= 1) | is_staff).alias("can_preorder"),
        ((~F.col("is_card_migrated")) & F.col("referrer_id").isNull()).alias("can_migrate"),
    )


def level_table(perks: DataFrame) -> DataFrame:
    """One row per loyalty level: name and whether it is the top level."""
    return perks.groupBy("loyalty_level").agg(
        F.first("level_name", ignorenulls=True).alias("level_name"),
        F.max("is_top").alias("is_top"),
    )


def perk_table(perks: DataFrame) -> DataFrame:
    """One reward per (level, checkpoint)."""
    return (
        perks.filter(F.col("checkpoint").isNotNull())
        .groupBy("loyalty_level", "checkpoint")
        .agg(F.first("reward", ignorenulls=True).alias("reward"))
    )


def effective_levels(members: DataFrame, perks: DataFrame) -> DataFrame:
    """Members with ``effective_level`` (null, 0 or unknown level is 1),
    ``level_name``, ``is_top`` and ``perk_level`` (the top level earns level
    1's perks)."""
    levels = level_table(perks)
    known = levels.select(
        F.col("loyalty_level").alias("_known_level")
    )
    with_level = members.join(
        known, members["loyalty_level"] == known["_known_level"], "left"
    ).withColumn(
        "effective_level",
        F.when(F.col("_known_level").isNotNull(), F.col("loyalty_level")).otherwise(F.lit(1)),
    ).drop("_known_level")
    named = with_level.join(
        levels.select(
            F.col("loyalty_level").alias("effective_level"), "level_name", "is_top"
        ),
        "effective_level",
        "left",
    )
    return named.withColumn(
        "perk_level",
        F.when(F.coalesce("is_top", F.lit(False)), F.lit(1)).otherwise(F.col("effective_level")),
    )


def loyalty_cards(members: DataFrame, perks: DataFrame) -> DataFrame:
    """Level name, visits to the next checkpoint and the reward waiting there.

    With ``c = visits mod 10`` the next checkpoint is the first of 4, 7, 10
    above ``c``. The top level shows no next reward.
    """
    visits = F.coalesce(F.col("visits_count"), F.lit(0))
    c = F.pmod(visits, F.lit(10))
    nxt = F.when(c < 4, F.lit(4)).when(c < 7, F.lit(7)).otherwise(F.lit(10))
    cards = effective_levels(members, perks).select(
        "member_id",
        "effective_level",
        "level_name",
        "is_top",
        nxt.alias("next_checkpoint"),
        (nxt - c).alias("visits_to_next"),
    )
    rewards = perk_table(perks).select(
        F.col("loyalty_level").alias("effective_level"),
        F.col("checkpoint").alias("next_checkpoint"),
        F.col("reward").alias("_reward"),
    )
    return cards.join(rewards, ["effective_level", "next_checkpoint"], "left").select(
        "member_id",
        F.col("effective_level").cast("int").alias("loyalty_level"),
        "level_name",
        F.col("visits_to_next").cast("int").alias("visits_to_next"),
        F.col("next_checkpoint").cast("int").alias("next_checkpoint"),
        F.when(F.coalesce("is_top", F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.col("_reward"))
        .alias("next_reward"),
    )


def migrate_cards(bot_events: DataFrame, members: DataFrame) -> DataFrame:
    """Paper-card migrations applied to eligible members, once per member.

    Valid migrations carry a level 1-6 and a visit count of ASCII digits only.
    Each eligible member's first valid migration applies; it overwrites level
    and visits, sets the migrated flag, and grants no rewards.
    """
    eligible = member_eligibility(members).filter(F.col("can_migrate")).select("member_id")
    valid = (
        actions(bot_events, "migrate")
        .filter(F.col("loyalty_level").between(1, 6) & F.col("argument").rlike(DIGITS))
        .join(eligible, "member_id", "left_semi")
    )
    first = valid.groupBy("member_id").agg(
        F.min_by(
            F.struct("event_id", "event_time", "loyalty_level", "argument"), event_order()
        ).alias("m")
    )
    return first.select(
        "member_id",
        F.col("m.event_id").alias("event_id"),
        F.col("m.loyalty_level").cast("int").alias("loyalty_level"),
        F.col("m.argument").try_cast("int").alias("visits_count"),
        F.lit(True).alias("is_card_migrated"),
        F.col("m.event_time").alias("migrated_at"),
    )
