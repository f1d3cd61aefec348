"""Recipients of pre-orders, on small invented shifts."""

import datetime as dt

from tillpoint.operators import preorders


def test_each_recipient_once_and_only_inputs_are_shuffled(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    orders = spark.createDataFrame(
        [(1, "t1", at(2, 9)), (2, "t1", at(4, 9)), (3, "t2", at(2, 9)), (4, None, at(2, 9))], "order_id long, terminal_id string, created_at timestamp_ntz"
    )
    shifts = [(7, "t1", None, at(3, 0)), (7, "t1", None, at(3, 0)), (8, "t1", at(2, 9), at(4, 9)), (9, "t2", at(2, 10), None)]
    intervals = spark.createDataFrame(shifts, "member_id long, terminal_id string, start timestamp_ntz, end timestamp_ntz")
    routes = preorders.route_to_shifts(orders, intervals)
    assert sorted(map(tuple, routes.collect()), key=str) == [(1, 7, False), (1, 8, False), (2, None, True), (3, None, True), (4, None, True)]
    plan = routes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Project") and plan.splitlines()[1].lstrip("+- ").startswith("Join LeftOuter")
