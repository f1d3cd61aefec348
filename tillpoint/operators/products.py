"""Product analytics over receipt lines: revenue, categories, ABC, baskets.

Item names are exact text after ingest trimming; names that differ in case are
different items. Per-item work is pre-aggregated (partial aggregation on the
map side) before any shuffle, so heavily sold items do not skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.categories import OTHER, with_first_rule
from tillpoint.operators.scope import ALL, Scope, scope_receipts, scoped_lines

MONEY = "decimal(18,2)"


def item_revenue(receipts: DataFrame, lines: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Sum of line totals per item name over the receipts in scope."""
    scoped = scope_receipts(receipts, scope)
    return (
        scoped_lines(lines, scoped, scope)
        .groupBy("item_name")
        .agg(F.sum("total").cast(MONEY).alias("revenue"))
    )


def categorize_items(names: DataFrame, rules: DataFrame, default: str = OTHER) -> DataFrame:
    """Category of each distinct ``item_name``: first rule with a keyword inside.

    Matching is a substring test on the Unicode lower-cased name, so the case
    of a name never changes its category.
    """
    return with_first_rule(names.select("item_name").distinct(), rules).select(
        "item_name", F.coalesce("rule.category", F.lit(default)).alias("category")
    )


def category_revenue(
    receipts: DataFrame,
    lines: DataFrame,
    rules: DataFrame,
    scope: Scope = ALL,
    default: str = OTHER,
) -> DataFrame:
    """Line revenue per category in rule order; only totals above 0.

    Names are classified once each, after revenue is summed per name.
    ``priority`` is the matching rule's priority, null for the default.
    """
    per_item = item_revenue(receipts, lines, scope)
    return (
        with_first_rule(per_item, rules)
        .select(F.coalesce("rule.category", F.lit(default)).alias("category"), "rule.priority", "revenue")
        .groupBy("category")
        .agg(F.min("priority").alias("priority"), F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .select("category", "priority", F.col("revenue").cast("double").alias("revenue"))
        .orderBy(F.col("priority").asc_nulls_last(), "category")
    )


def abc_curve(
    receipts: DataFrame, lines: DataFrame, scope: Scope = ALL, k: int = 50
) -> DataFrame:
    """Top ``k`` items by revenue with their cumulative share of all revenue.

    Ties order by name. The share's denominator is the revenue of all items,
    supplied as a scalar subquery; the running sum runs over the ``k`` kept
    rows only. No rows when the total is 0.
    """
    per_item = item_revenue(receipts, lines, scope)
    total = per_item.agg(F.sum("revenue").cast("decimal(38,2)").alias("total"))
    top = per_item.orderBy(F.col("revenue").desc(), F.col("item_name").asc()).limit(k)
    order = Window.orderBy(F.col("revenue").desc(), F.col("item_name").asc())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = top.select(
        "item_name",
        "revenue",
        F.row_number().over(order).alias("rank"),
        F.sum("revenue").over(running).alias("running"),
        total.scalar().alias("total"),
    )
    return ranked.filter(F.col("total") != 0).select(
        F.col("item_name").alias("item"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("rank").cast("int").alias("rank"),
        F.round(F.col("running") * F.lit(100) / F.col("total"), 1).cast("double").alias("cum_percent"),
    )


def _receipt_items(receipts: DataFrame, lines: DataFrame, scope: Scope) -> DataFrame:
    """Distinct (receipt_id, item_name): repeated lines of a name count once."""
    scoped = scope_receipts(receipts, scope)
    return scoped_lines(lines, scoped, scope).select("receipt_id", "item_name").distinct()


def basket_pairs(
    receipts: DataFrame, lines: DataFrame, scope: Scope = ALL, k: int = 15
) -> DataFrame:
    """The ``k`` item pairs found together in the most receipts.

    Each receipt's distinct names are sorted once and expanded into the pairs
    ``a < b`` (binary order) of that basket, so a receipt yields at most
    n(n-1)/2 pairs for its own n distinct names, never a cross product of
    receipts. Pair counts are combined map-side before the shuffle. Ties order
    by ``item_a`` then ``item_b``.
    """
    baskets = (
        _receipt_items(receipts, lines, scope)
        .groupBy("receipt_id")
        .agg(F.array_sort(F.collect_list("item_name")).alias("names"))
        .filter(F.size("names") >= 2)
    )
    firsts = baskets.select("names", F.posexplode("names").alias("i", "item_a"))
    pairs = firsts.select(
        "item_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("item_b")
    )
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("frequency"))
    order = [F.col("frequency").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        "item_a",
        "item_b",
        "frequency",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def cross_sell(
    receipts: DataFrame,
    lines: DataFrame,
    item_name: str,
    scope: Scope = ALL,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` items bought together with a differently named matching item.

    A name matches when it contains ``item_name`` case-insensitively (SQL
    ``ILIKE '%term%'``, so '%' and '_' act as wildcards). Item X counts a
    receipt when the receipt also holds a matching name other than X; X may
    match itself. The number of matching names per receipt is a window count
    over that receipt's distinct names. An empty term gives no rows.
    """
    items = _receipt_items(receipts, lines, scope)
    if not item_name:
        return items.limit(0).select(
            F.col("item_name").alias("item"),
            F.lit(0).cast("bigint").alias("frequency"),
            F.lit(0).alias("rank"),
        )
    matches = F.col("item_name").ilike(f"%{item_name}%")
    per_receipt = Window.partitionBy("receipt_id")
    flagged = items.withColumn("is_match", matches).withColumn(
        "matching", F.sum(F.col("is_match").cast("int")).over(per_receipt)
    )
    counted = (
        flagged.filter(F.col("matching") > F.col("is_match").cast("int"))
        .groupBy(F.col("item_name").alias("item"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = [F.col("frequency").desc(), F.col("item").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        "item", "frequency", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )
