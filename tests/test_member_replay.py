"""Replaying a period of events on small invented members."""

import datetime as dt
from decimal import Decimal

from tillpoint.operators import loyalty
from tillpoint.sources.tables import LOYALTY_PERKS


MEMBERS = (
    "member_id long, username string, phone string, client_id string, referrer_id long, last_visit date, role string, "
    "loyalty_level int, visits_count int, is_card_migrated boolean, active_terminal_id string, inventory map<string,int>"
)
MIGRATIONS = "member_id long, loyalty_level int, visits_count int, migrated_at timestamp_ntz"
RECEIPTS = "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), client_id string"


def test_one_of_the_members_sharing_a_client_earns_the_perk(spark):
    members = spark.createDataFrame(
        [(i, f"u{i}", None, "c", None, None, "client", 1, 3, False, None, {}) for i in (1, 2)],
        "member_id long, username string, phone string, client_id string, referrer_id long, last_visit date, role string, "
        "loyalty_level int, visits_count int, is_card_migrated boolean, active_terminal_id string, inventory map<string,int>",
    )
    receipts = spark.createDataFrame([("r", dt.datetime(2026, 5, 1, 9), Decimal(5), "c")], "receipt_id string, transaction_time timestamp_ntz, amount decimal(18,2), client_id string")
    perks = spark.createDataFrame([(1, "first", False, 4, "Cookie"), (1, "first", False, 7, "Tea"), (1, "first", False, 10, "Cake")], LOYALTY_PERKS)
    none = lambda schema: spark.createDataFrame([], schema)
    replayed = loyalty.replay_members(
        members,
        none("member_id long, loyalty_level int, visits_count int, migrated_at timestamp_ntz"),
        receipts,
        perks,
        none("member_id long, reward string, count int"),
        none("member_id long, reward string, accepted boolean"),
        none("member_id long, terminal_id string"),
    )
    assert {(r.member_id, r.visits_count, tuple(r.inventory.items())) for r in replayed.collect()} == {(1, 4, (("Cookie", 1),)), (2, 4, ())}


def test_visits_are_counted_once_and_from_the_migration_on(spark):
    members = spark.createDataFrame([(i, None, None, "c", None, None, "client", 1, 3, False, None, {}) for i in (1, 2)], MEMBERS)
    receipts = spark.createDataFrame([(f"r{d}", dt.datetime(2026, 5, d, 9), Decimal(5), "c") for d in (1, 2, 3)], RECEIPTS)
    none = lambda schema: spark.createDataFrame([], schema)
    replayed = loyalty.replay_members(
        members,
        spark.createDataFrame([(2, 4, 20, dt.datetime(2026, 5, 2, 9))], MIGRATIONS),
        receipts,
        none(LOYALTY_PERKS),
        none("member_id long, reward string, count int"),
        none("member_id long, reward string, accepted boolean"),
        none("member_id long, terminal_id string"),
    )
    assert {(r.member_id, r.loyalty_level, r.visits_count, r.last_visit) for r in replayed.collect()} == {
        (1, 1, 6, dt.date(2026, 5, 3)),
        (2, 4, 21, dt.date(2026, 5, 3)),
    }
    # the steps after the count hold members alone, not their single visits
    assert "transaction_time" not in replayed._jdf.queryExecution().optimizedPlan().toString()
