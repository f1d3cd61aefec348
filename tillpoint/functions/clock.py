"""Wall-clock literals that do not depend on any time zone setting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    Built from text, so neither the Python process zone nor the session zone
    can shift it.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
