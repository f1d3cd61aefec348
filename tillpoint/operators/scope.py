"""Report scope: an optional day range and terminal applied to receipts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.clock import wall_clock


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Scope:
    """Optional inclusive day range and terminal; empty values mean no filter."""

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    terminal_id: str | None = None

    def predicate(self, time_col: str = "transaction_time", terminal_col: str = "terminal_id") -> Column | None:
        """Filter on the bare timestamp so Parquet min/max statistics can prune.

        The end day is inclusive: rows before ``end_date + 1 day`` match, which
        also keeps fractional seconds of the last day.
        """
        conditions: list[Column] = []
        start = _as_date(self.start_date)
        end = _as_date(self.end_date)
        if start is not None:
            conditions.append(
                F.col(time_col) >= wall_clock(dt.datetime.combine(start, dt.time()))
            )
        if end is not None:
            upper = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
            conditions.append(F.col(time_col) < wall_clock(upper))
        if self.terminal_id:
            conditions.append(F.col(terminal_col) == F.lit(self.terminal_id))
        if not conditions:
            return None
        combined = conditions[0]
        for condition in conditions[1:]:
            combined = combined & condition
        return combined


    def day_predicate(self, day_col: str) -> Column | None:
        """Filter on a column of dates, by which a table may be partitioned."""
        start, end = _as_date(self.start_date), _as_date(self.end_date)
        conditions = [F.col(day_col) >= F.lit(start)] if start else []
        conditions += [F.col(day_col) <= F.lit(end)] if end else []
        return reduce(lambda a, b: a & b, conditions) if conditions else None


ALL = Scope()


def scope_receipts(receipts: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Receipts inside the scope, columns unchanged."""
    predicate = scope.predicate()
    return receipts if predicate is None else receipts.filter(predicate)


def scoped_lines(lines: DataFrame, scoped: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Lines of the scoped receipts; all lines when the scope is empty."""
    if scope.predicate() is None:
        return lines
    return lines.join(scoped.select("receipt_id"), "receipt_id", "left_semi")
