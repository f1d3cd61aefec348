"""Keyword categories: the first rule whose keyword occurs in a name wins.

The rule table (``priority, category, keywords``) enters a query as one array in
priority order, by a scalar subquery, so it may hold any number of keywords and is
never fetched while the query is built. Keywords are used exactly as stored: no
trimming (a trailing space matters) and no regex meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "other"


def with_first_rule(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule``, the first rule that matches ``item_name``, or null."""
    ordered = rules.agg(F.array_sort(F.collect_list(F.struct("priority", "category", "keywords")))).scalar()
    lowered = F.lower("item_name")
    matching = F.filter("_rules", lambda rule: F.exists(rule["keywords"], lambda keyword: F.contains(lowered, keyword)))
    first = F.get(F.transform(matching, lambda rule: F.struct(rule["priority"], rule["category"])), F.lit(0))
    return items.withColumn("_rules", ordered).withColumn("rule", first).drop("_rules")
