"""The stored task queue and the streamed weather log, on small invented rows."""

import datetime as dt

from tillpoint.sources.task_queue import TaskQueue
from tillpoint.streaming.events import WeatherLogBatch, WeatherStore

TASKS = "member_id bigint, receipt_id string, task_type string, scheduled_time timestamp_ntz, is_sent boolean"


def task(member, receipt, day, kind="visit", hour=9):
    return (member, receipt, kind, dt.datetime(2026, 3, day, hour), False)


def test_each_task_is_drained_once(spark, tmp_path):
    queue = TaskQueue(spark, str(tmp_path / "tasks"))
    members = spark.createDataFrame([(1,), (2,)], "member_id bigint")
    rows = [task(1, "a", 1), task(1, "a", 1, "feedback"), task(2, "b", 2), task(9, "x", 1), task(1, "c", 2, hour=20), task(2, "d", 5), task(1, "e", 1, "other")]
    tasks = spark.createDataFrame(rows, TASKS)
    drain = lambda day: sorted((r.receipt_id, r.task_type) for r in queue.drain(members, dt.datetime(2026, 3, day, 12)).collect())
    queue.add(tasks)
    queue.add(tasks)  # adds nothing
    assert queue.tasks().count() == len(rows)
    later = {f: f.read_bytes() for f in tmp_path.rglob("*.parquet") if "due_date=2026-03-05" in f.parts}
    assert later
    for f in later:  # deliberately damaged: a drain must not open days to come
        f.write_bytes(b"no longer a Parquet file")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    first = [("a", "feedback"), ("a", "visit"), ("b", "visit")]
    assert drain(2) == first and drain(2) == first  # a repeated drain returns the same tasks
    assert drain(3) == [("c", "visit")] and drain(4) == []
    for f, content in later.items():
        f.write_bytes(content)
    queue.add(tasks)  # drained tasks do not come back
    sent = sorted((r.receipt_id, r.is_sent) for r in queue.tasks().collect())
    assert sent == [("a", True), ("a", True), ("b", True), ("c", True), ("d", False), ("e", False), ("x", False)]
    assert queue.due(dt.datetime(2026, 3, 4)).count() == 2
    assert drain(5) == [("d", "visit")]


def test_weather_log_compares_with_recent_hours_alone(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    store.create()
    log = WeatherLogBatch(store, dt.timedelta(days=2))

    def poll(day, minute, degrees, station="S"):
        return (station, dt.datetime(2026, 3, day, 10, minute), f'{{"current": {{"temperature_2m": {degrees}}}}}')

    batches = [
        [poll(1, 5, 1), poll(1, 9, 2), poll(4, 0, 3)],
        [poll(4, 30, 4), poll(3, 0, 5), poll(1, 0, 6), poll(1, 0, 7, "T"), poll(9, 0, 8)],  # three are late, one by less than two days
        [],
        [poll(9, 1, 9), poll(10, 0, 10)],
    ]
    for i, rows in enumerate(batches):
        for _ in range(1 + i % 2):  # some batches run again
            log(spark.createDataFrame(rows, "station_id string, polled_at timestamp_ntz, body string"), i)
    read = lambda table: sorted((r.station_id, r.recorded_at.day, int(r.temperature)) for r in table.read().collect())
    assert read(store.log) == [("S", 1, 1), ("S", 3, 5), ("S", 4, 3), ("S", 9, 8), ("S", 10, 10)]
    assert read(store.late) == [("S", 1, 6), ("T", 1, 7)]
    assert [r.recorded_at.day for r in store.recent.batch(3).orderBy("recorded_at").collect()] == [9, 10]
