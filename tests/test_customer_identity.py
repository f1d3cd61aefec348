"""Persons, referral results and the feed audit on small invented rows."""

import datetime as dt
from decimal import Decimal

from tillpoint.operators import ingest

MEMBERS = "member_id bigint, client_id string, phone string, referrer_id bigint"
FEED = (
    "page_id bigint, page_pos int, fetched_at timestamp_ntz, id string, created_at string, info struct<date_time:string,sum:decimal(18,2),"
    "device_serial_number:string,cashier_info:struct<position_and_surname:string>,customer_info:struct<external_id:string>>, "
    "positions array<struct<name:string,quantity:decimal(18,6),final_price:decimal(18,2)>>"
)


def test_feed_audit(spark):
    def delivery(page, id_, cents, day=1, fetched=1, prices=(100,)):
        info = (f"2026-03-{day:02}T10:00:00", None if cents is None else Decimal(cents), "t1", None, None)
        return (page, 0, dt.datetime(2026, 3, fetched, 23), id_, None, info, [("tea", Decimal(1), Decimal(p)) for p in prices])

    feed = [
        delivery(1, "a", 100), delivery(1, "a", 100),  # one delivery, landed twice
        delivery(2, "b", 100), delivery(3, "b", 100, fetched=5, prices=()),  # its lines are gone
        delivery(4, "c", None, fetched=2), delivery(5, "c", 300, fetched=2, prices=(100, 200)),
        delivery(6, None, 100), delivery(7, "d", 0, day=2, fetched=2, prices=()),
    ]
    checks = ingest.check_receipts(spark.createDataFrame(feed, FEED))
    got = sorted(map(tuple, ingest.audit_report(checks).collect()))
    assert got == [("t1", dt.date(2026, 3, 1), 3, 2, 4, 2, 2, 1, 1), ("t1", dt.date(2026, 3, 2), 1, 0, 0, 0, 0, 0, 0)]
