"""The stored task queue, filed by when a task was drained and when it is due.

A drain opens only the folders of waiting tasks that are due by its day. What it takes
is written under the drain's own time before it leaves the waiting tasks, so a drain
that broke off is simply repeated, and no task is handed out by two drains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import loyalty
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import store_table

TASKS = (
    "member_id bigint, receipt_id string, task_type string, scheduled_time timestamp_ntz, "
    "drained_at string, due_date date"
)
KEYS = ["receipt_id", "task_type"]


class TaskQueue:
    """Member tasks below one folder; ``drained_at`` is null while a task waits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._write(spark.createDataFrame([], TASKS), "append")  # the first run starts an empty queue

    def tasks(self) -> DataFrame:
        """Every task, with ``is_sent`` for those drained."""
        return self._rows().select(
            "member_id", "receipt_id", "task_type", "scheduled_time", F.col("drained_at").isNotNull().alias("is_sent")
        )

    def add(self, tasks: DataFrame) -> None:
        """Append the tasks that the queue does not hold yet, waiting or drained."""
        filed = tasks.select(
            "member_id", *KEYS, "scheduled_time", F.lit(None).cast("string").alias("drained_at"), F.to_date("scheduled_time").alias("due_date")
        )
        held = self._rows().select(*KEYS, F.col("due_date").alias("held_date"))
        same = [filed[k] == held[k] for k in KEYS]
        # a task's time never changes, so the same task is in the folder of the same day
        self._write(filed.join(held, [*same, filed["due_date"].eqNullSafe(held["held_date"])], "left_anti"), "append")

    def due(self, as_of: dt.datetime) -> DataFrame:
        """Waiting tasks filed by the day of ``as_of``."""
        return self._rows().where(F.col("drained_at").isNull() & (F.col("due_date") <= F.lit(as_of.date())))

    def drain(self, members: DataFrame, as_of: dt.datetime) -> DataFrame:
        """Take the due tasks of known members out of the waiting ones, and return them.

        Draining again at the same time returns the same tasks.
        """
        run = as_of.isoformat()
        waiting = self.due(as_of)
        days = [r[0] for r in waiting.select("due_date").distinct().collect()]  # one value per calendar day
        due = loyalty.due_tasks(waiting.withColumn("is_sent", F.lit(False)), members, as_of)
        due = due.join(self._drained(days), KEYS, "left_anti")
        self._write(due.withColumn("drained_at", F.lit(run)), "append")

        drained = self._drained(days)
        touched = waiting.join(drained, KEYS, "left_semi").select("due_date").distinct()
        left = waiting.join(touched, "due_date", "left_semi").join(drained, KEYS, "left_anti")
        # a day is only replaced if it has a row, so each gets one without a task
        left = left.unionByName(touched, allowMissingColumns=True)
        # written aside first: the days it replaces are also read
        self._write(store_table(left, scratch_path(self.spark, "task-drain")), "overwrite")
        return self._rows().where(F.col("drained_at") == run).drop("drained_at", "due_date")

    def _drained(self, days: list[dt.date]) -> DataFrame:
        return self._rows().where(F.col("drained_at").isNotNull() & F.col("due_date").isin(days))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(TASKS).parquet(self.path).where("task_type IS NOT NULL")

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Add to, or replace, the folders that ``rows`` has rows of."""
        filed = rows.select("member_id", *KEYS, "scheduled_time", "drained_at", "due_date").hint("rebalance", "due_date")
        writer = filed.write.mode(mode).partitionBy("drained_at", "due_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
