"""Map helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_value_per_key(m: Column) -> Column:
    """The map with one entry per key, the last occurrence winning.

    Parquet maps can carry a key twice; like a JSON object read into a
    dictionary, the later entry overrides the earlier one. Null stays null.
    """
    entries = F.map_entries(m)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.when(m.isNull(), m).otherwise(F.map_from_entries(kept))
