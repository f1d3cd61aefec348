"""Column expressions for reading POS receipt fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Unicode White_Space characters, as a Java regex class. Python's str.strip and
# Spark's trim disagree on these, so names are cleaned with this class only.
_UNICODE_SPACE = r"(?U)\s"
_OUTER_SPACE = rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"

# Accepted wall-clock layout after the fraction, 'Z' and offset are removed.
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TRAILING_OFFSET = r"\+[0-9]{2}:[0-9]{2}$"


def sale_time_text(date_time: Column, created_at: Column) -> Column:
    """The terminal's sale time text, falling back to the creation time.

    ``date_time`` is used unless it is null or empty.
    """
    return F.coalesce(F.nullif(date_time, F.lit("")), created_at)


def parse_sale_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from POS time text, null when unreadable.

    Keeps what precedes the first '.', drops 'Z', ignores a trailing +hh:mm
    offset (no zone conversion), and accepts only yyyy-MM-ddTHH:mm:ss.
    """
    cut = F.substring_index(text, ".", 1)
    cut = F.replace(cut, F.lit("Z"), F.lit(""))
    cut = F.regexp_replace(cut, _TRAILING_OFFSET, "")
    return F.when(cut.rlike(_ISO_SECONDS), cut.try_cast("timestamp_ntz"))


def minor_to_money(minor_units: Column) -> Column:
    """Minor units (1/100) to ``decimal(18,2)``, rounding half-up; null is 0."""
    return (F.coalesce(minor_units, F.lit(0)) / F.lit(100)).cast(MONEY)


def strip_unicode_space(text: Column) -> Column:
    """Remove all leading and trailing Unicode white space, keeping inner text."""
    return F.regexp_replace(text, _OUTER_SPACE, "")
