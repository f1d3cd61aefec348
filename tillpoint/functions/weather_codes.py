"""WMO weather codes and the condition label each one decodes to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CONDITION = "Unknown"

# WMO weather interpretation codes grouped into the seven condition labels.
CONDITION_CODES = {
    "Clear": (0,),
    "Clouds": (1, 2, 3),
    "Fog": (45, 48),
    "Drizzle": (51, 53, 55, 56, 57),
    "Rain": (61, 63, 65, 66, 67, 80, 81, 82),
    "Snow": (71, 73, 75, 77, 85, 86),
    "Thunderstorm": (95, 96, 99),
}


def condition_of(code: Column) -> Column:
    """Condition label of a weather code; null or unlisted codes are Unknown."""
    pairs = []
    for label, codes in CONDITION_CODES.items():
        for value in codes:
            pairs += [F.lit(value), F.lit(label)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, code), F.lit(UNKNOWN_CONDITION))
