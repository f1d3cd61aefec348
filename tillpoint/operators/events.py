"""Chat-bot event log helpers.

Rows with the same ``event_id`` are copies of one event. Events are ordered by
``(event_time, event_id)``; arrival order (``event_id``) and time order can
differ for late events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_order(time_col: str = "event_time", id_col: str = "event_id") -> Column:
    """Orderable struct giving the event order."""
    return F.struct(F.col(time_col), F.col(id_col))


def actions(bot_events: DataFrame, *names: str) -> DataFrame:
    """Events of the given actions, each event once.

    The action filter runs before the deduplication shuffle, and the
    deduplication keeps one copy per ``event_id`` with map-side combining.
    """
    return bot_events.filter(F.col("action").isin(*names)).dropDuplicates(["event_id"])


def registrations(bot_events: DataFrame) -> DataFrame:
    """'register' events that carry a phone; others are not registrations."""
    return actions(bot_events, "register").filter(F.col("phone").isNotNull())


def before(left_time: Column, left_id: Column, right_time: Column, right_id: Column) -> Column:
    """True when event (left_time, left_id) is ordered before (right_time, right_id)."""
    return (left_time < right_time) | ((left_time == right_time) & (left_id < right_id))
