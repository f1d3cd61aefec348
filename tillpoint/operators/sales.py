"""Sales reports over the receipts (R) and receipt lines (L) tables.

Revenue in summary-style reports comes from receipt headers; daily revenue
comes from lines, so the two need not agree when a header differs from its
lines. Money stays ``decimal`` until the output, where reports expose doubles.
Lines passed together with receipts must belong to those receipts, as the
ingested tables do; a scope filters both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.scope import ALL, Scope, scope_receipts, scoped_lines

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,6)"
OPEX_DAYS_PER_MONTH = 30


def _sale_date() -> F.Column:
    return F.to_date("transaction_time")


def date_limits(receipts: DataFrame) -> DataFrame:
    """First and last sales date; both null when there are no receipts."""
    return receipts.agg(
        F.min(_sale_date()).alias("min_date"), F.max(_sale_date()).alias("max_date")
    )


def report_period(receipts: DataFrame, days: int = 30) -> DataFrame:
    """Default dashboard period: the last ``days + 1`` sales days, clamped.

    End is the last sales date; start is ``days`` earlier, raised to the first
    sales date when that is later.
    """
    limits = date_limits(receipts)
    return limits.select(
        F.greatest(F.date_sub("max_date", days), F.col("min_date")).alias("start_date"),
        F.col("max_date").alias("end_date"),
    )


def sales_days(receipts: DataFrame) -> DataFrame:
    """Distinct sales dates of the receipts."""
    return receipts.select(_sale_date().alias("sale_date")).distinct()


def _active_stores(stores: DataFrame, terminal_id: str | None) -> DataFrame:
    """Stores whose opex is charged: a listed terminal charges only its store."""
    if not terminal_id:
        return stores
    flagged = stores.withColumn("is_selected", F.col("terminal_id") == F.lit(terminal_id))
    any_selected = F.max(F.col("is_selected").cast("int")).over(Window.partitionBy(F.lit(1)))
    return (
        flagged.withColumn("any_selected", any_selected)
        .filter(F.col("is_selected") | (F.col("any_selected") == 0))
        .drop("is_selected", "any_selected")
    )


def monthly_opex_by_day(
    days: DataFrame, stores: DataFrame, terminal_id: str | None = None
) -> DataFrame:
    """Monthly operating cost of all stores whose cost has started, per day.

    ``days`` has one row per ``sale_date``. A store counts from its
    ``opex_from`` (always when null). Instead of a range join, store start
    dates become steps on one timeline with the days and a running sum picks
    up every step at or before each day; the timeline holds one row per
    calendar day and per distinct start date, so it stays small at any scale.
    Returns ``sale_date, monthly_opex`` (decimal, before the per-day split).
    """
    steps = (
        _active_stores(stores, terminal_id)
        .select(
            F.coalesce("opex_from", F.lit("0001-01-01").cast("date")).alias("day"),
            F.col("monthly_opex").cast(MONEY).alias("delta"),
        )
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("is_day", F.lit(1))
    )
    timeline = days.select(
        F.col("sale_date").alias("day"),
        F.lit(None).cast("decimal(28,2)").alias("delta"),
        F.lit(2).alias("is_day"),
    ).unionByName(steps)
    running = Window.orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        timeline.withColumn("monthly_opex", F.sum(F.coalesce("delta", F.lit(0))).over(running))
        .filter(F.col("is_day") == 2)
        .select(F.col("day").alias("sale_date"), "monthly_opex")
    )


def daily_opex(
    receipts: DataFrame, stores: DataFrame, scope: Scope = ALL
) -> DataFrame:
    """Operating cost charged to each sales day: monthly cost / 30 summed.

    Unfiltered, every started store counts, including stores without sales
    that day; a scope terminal that is a listed store charges only that store.
    """
    scoped = scope_receipts(receipts, scope)
    monthly = monthly_opex_by_day(sales_days(scoped), stores, scope.terminal_id)
    return monthly.select(
        "sale_date",
        (F.col("monthly_opex") / F.lit(OPEX_DAYS_PER_MONTH)).cast("double").alias("opex"),
    )


def _per_receipt(
    receipts: DataFrame, lines: DataFrame, scope: Scope, cogs_factor: float
) -> DataFrame:
    """Receipts in scope with their line quantity, line revenue and goods cost.

    Lines are aggregated per receipt before the join, so both join sides hold
    one row per receipt. ``total_cost`` is an optional line column; when it is
    absent or null it adds no cost.
    """
    scoped = scope_receipts(receipts, scope)
    cost = F.col("total_cost") if "total_cost" in lines.columns else F.lit(None)
    per_receipt = scoped_lines(lines, scoped, scope).groupBy("receipt_id").agg(
        F.sum("quantity").alias("items_qty"),
        F.sum("total").alias("line_revenue"),
        F.sum(F.coalesce(cost.cast(MONEY), F.lit(0).cast(MONEY))).alias("line_cost"),
    )
    factor = F.lit(str(cogs_factor)).cast("decimal(20,8)")
    return scoped.join(per_receipt, "receipt_id", "left").select(
        "receipt_id",
        "terminal_id",
        _sale_date().alias("sale_date"),
        "amount",
        F.coalesce("items_qty", F.lit(0)).cast(MONEY).alias("items_qty"),
        F.coalesce("line_revenue", F.lit(0)).alias("line_revenue"),
        (F.coalesce("line_cost", F.lit(0)) * factor).alias("goods"),
    )


def receipt_totals(
    receipts: DataFrame, lines: DataFrame, scope: Scope = ALL, cogs_factor: float = 1.0
) -> DataFrame:
    """Per receipt: header amount, line quantity and cost of goods.

    Receipts without lines keep zeros. The cost of goods is the sum of line
    costs times ``cogs_factor``.
    """
    return _per_receipt(receipts, lines, scope, cogs_factor).select(
        "receipt_id",
        "sale_date",
        "amount",
        "items_qty",
        F.col("goods").cast(MONEY).alias("receipt_cost"),
    )


def sales_summary(
    receipts: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    scope: Scope = ALL,
    cogs_factor: float = 1.0,
) -> DataFrame:
    """Headline figures: receipts, revenue, profit, margin, units and ticket.

    Revenue sums headers. Profit is revenue minus cost of goods minus the opex
    of the days with sales. Margin is profit / revenue x 100 (0 unless revenue
    is positive) and units per receipt both to 1 decimal; the average ticket is
    a whole number. Everything is exact decimal arithmetic, rounded half-up at
    the end. No receipts gives one row of zeros.
    """
    totals = _per_receipt(receipts, lines, scope, cogs_factor)
    headline = totals.agg(
        F.count(F.lit(1)).alias("total_receipts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
        F.coalesce(F.sum("items_qty"), F.lit(0)).cast(WIDE_MONEY).alias("units"),
        F.coalesce(F.sum("goods"), F.lit(0)).cast(WIDE_MONEY).alias("goods"),
    )
    scoped = scope_receipts(receipts, scope)
    opex = monthly_opex_by_day(sales_days(scoped), stores, scope.terminal_id).agg(
        F.coalesce(F.sum("monthly_opex"), F.lit(0)).cast(WIDE_MONEY).alias("opex_monthly")
    )
    return headline.select("*", opex.scalar().alias("opex_monthly")).select(*_headline_figures())


def _headline_figures() -> list[F.Column]:
    """The reported figures from receipts, revenue, units, goods and monthly opex."""
    days = F.lit(OPEX_DAYS_PER_MONTH)
    # profit x 30 stays exact: 30 x (revenue - goods) - sum of monthly opex.
    profit_x30 = (F.col("revenue") - F.col("goods")) * days - F.col("opex_monthly")
    receipts_n = F.col("total_receipts")
    return [
        receipts_n.cast("bigint").alias("total_receipts"),
        F.col("revenue").cast("double").alias("total_revenue"),
        (profit_x30 / days).cast("double").alias("total_profit"),
        F.when(
            F.col("revenue") > 0,
            F.round(profit_x30 * F.lit(100) / (F.col("revenue") * days), 1),
        )
        .otherwise(F.lit(0))
        .cast("double")
        .alias("margin_percent"),
        F.when(receipts_n > 0, F.round(F.col("units") / receipts_n, 1))
        .otherwise(F.lit(0))
        .cast("double")
        .alias("upt"),
        F.when(receipts_n > 0, F.round(F.col("revenue") / receipts_n, 0))
        .otherwise(F.lit(0))
        .cast("double")
        .alias("avg_ticket"),
    ]


def daily_profit(
    receipts: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    scope: Scope = ALL,
    cogs_factor: float = 1.0,
) -> DataFrame:
    """Revenue from lines and profit after cost of goods and opex, per sales day.

    One row per day with receipts, ascending; gaps are not filled. A day whose
    receipts have no lines has revenue 0.
    """
    per_day = (
        _per_receipt(receipts, lines, scope, cogs_factor)
        .groupBy("sale_date")
        .agg(
            F.sum("line_revenue").cast(WIDE_MONEY).alias("revenue"),
            F.sum("goods").cast(WIDE_MONEY).alias("goods"),
        )
    )
    monthly = monthly_opex_by_day(per_day.select("sale_date"), stores, scope.terminal_id)
    days = F.lit(OPEX_DAYS_PER_MONTH)
    return (
        per_day.join(monthly, "sale_date", "left")
        .select(
            "sale_date",
            F.col("revenue").cast("double").alias("revenue"),
            (
                ((F.col("revenue") - F.col("goods")) * days - F.coalesce("monthly_opex", F.lit(0)))
                / days
            )
            .cast("double")
            .alias("profit"),
        )
        .orderBy("sale_date")
    )


def hourly_load(receipts: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Receipts and header revenue by hour of day over all dates, by hour."""
    return (
        scope_receipts(receipts, scope)
        .groupBy(F.hour("transaction_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("receipts_count"), F.sum("amount").alias("revenue"))
        .select(
            F.col("hour").cast("int").alias("hour"),
            F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("hour_label"),
            "receipts_count",
            F.col("revenue").cast("double").alias("revenue"),
        )
        .orderBy("hour")
    )


def loyalty_split(receipts: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Receipts and revenue of identified clients versus anonymous buyers.

    Any non-null client id (an empty string included) counts as loyalty.
    """
    kind = F.when(F.col("client_id").isNotNull(), F.lit("Loyalty")).otherwise(F.lit("Anonymous"))
    return (
        scope_receipts(receipts, scope)
        .groupBy(kind.alias("type"))
        .agg(
            F.count(F.lit(1)).alias("receipts_count"),
            F.sum("amount").cast("double").alias("total_revenue"),
        )
    )


def store_ranking(receipts: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Receipts and header revenue per terminal, ranked by revenue.

    The ranking window runs over one row per terminal after aggregation.
    """
    per_terminal = (
        scope_receipts(receipts, scope)
        .groupBy("terminal_id")
        .agg(F.count(F.lit(1)).alias("receipts_count"), F.sum("amount").alias("revenue"))
    )
    order = Window.orderBy(F.col("revenue").desc(), F.col("terminal_id").asc())
    return per_terminal.select(
        "terminal_id",
        "receipts_count",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.row_number().over(order).alias("rank"),
    ).orderBy("rank")


def cashier_stats(receipts: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Receipts, header revenue and distinct working days per cashier and terminal.

    Labels are compared as exact text. ``total_revenue`` stays decimal here;
    ``cashier_report`` exposes it as a double.
    """
    return (
        scope_receipts(receipts, scope)
        .groupBy("cashier_name", "terminal_id")
        .agg(
            F.count(F.lit(1)).alias("receipts_count"),
            F.sum("amount").alias("total_revenue"),
            F.count_distinct(_sale_date()).alias("shifts_count"),
        )
    )


def cashier_report(stats: DataFrame) -> DataFrame:
    """Cashier statistics in report form, highest revenue first."""
    return stats.select(
        "cashier_name",
        "terminal_id",
        "receipts_count",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "shifts_count",
    ).orderBy(F.col("total_revenue").desc(), "cashier_name", "terminal_id")


def cashier_leaderboard(stats: DataFrame) -> DataFrame:
    """Cashiers ranked within their terminal, with the average ticket.

    ``stats`` is the output of ``cashier_stats`` (decimal revenue). Position is
    1-based by revenue descending, ties by name; the average ticket is revenue
    / receipts rounded half-up to a whole number.
    """
    order = Window.partitionBy("terminal_id").orderBy(
        F.col("total_revenue").desc(), F.col("cashier_name").asc()
    )
    return stats.select(
        "terminal_id",
        "cashier_name",
        "receipts_count",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "shifts_count",
        F.row_number().over(order).alias("position"),
        F.round(F.col("total_revenue") / F.col("receipts_count"), 0).cast("bigint").alias("avg_ticket"),
    )


def label_stores(
    df: DataFrame, stores: DataFrame, fallback: str | None = None, terminal_col: str = "terminal_id"
) -> DataFrame:
    """Attach ``store_name`` by exact terminal id.

    Unknown terminals get ``fallback``, or the terminal id itself when no
    fallback is given. The store table has one row per terminal.
    """
    names = stores.select(
        F.col("terminal_id").alias("_store_terminal"), F.col("store_name").alias("_store_name")
    )
    labelled = df.join(names, df[terminal_col] == names["_store_terminal"], "left")
    default = F.lit(fallback) if fallback is not None else F.col(terminal_col)
    return labelled.withColumn("store_name", F.coalesce("_store_name", default)).drop(
        "_store_terminal", "_store_name"
    )


def cashier_shift_hours(receipts: DataFrame) -> DataFrame:
    """First and last sale of each cashier, terminal and day, and the hours between."""
    first, last = F.min("transaction_time"), F.max("transaction_time")
    return (
        receipts.groupBy("cashier_name", "terminal_id", _sale_date().alias("sale_date"))
        .agg(first.alias("first_receipt"), last.alias("last_receipt"), F.count("*").alias("receipts_count"))
        .withColumn("shift_hours", F.expr("timestampdiff(MICROSECOND, first_receipt, last_receipt) / 3.6e9D"))
    )


def in_report_period(receipts: DataFrame, days: int = 30) -> DataFrame:
    """Receipts of the default dashboard period, both days included."""
    period = report_period(receipts, days)
    return receipts.filter(
        _sale_date().between(period.select("start_date").scalar(), period.select("end_date").scalar())
    )


def _with_chain(per_terminal: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per terminal and ``keys``, and those of the whole chain (terminal null)."""
    sums = [c for c in per_terminal.columns if c not in ("terminal_id", *keys)]
    chain = per_terminal.groupBy(*keys).agg(*(F.sum(c).cast(per_terminal.schema[c].dataType).alias(c) for c in sums))
    return per_terminal.unionByName(chain.withColumn("terminal_id", F.lit(None).cast("string")))


def daily_scopes(receipts: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily sums of the whole chain (terminal null) and of each terminal.

    Opex is charged for each day on which the scope has receipts: a listed store
    bears its own once it has started, the chain and unlisted terminals that of all
    started stores.
    """
    per_terminal = (
        _per_receipt(receipts, lines, ALL, 1.0)
        .groupBy("terminal_id", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("total_receipts"),
            F.sum("amount").cast(WIDE_MONEY).alias("revenue"),
            F.sum("items_qty").cast(WIDE_MONEY).alias("units"),
            F.sum("goods").cast(WIDE_MONEY).alias("goods"),
            F.sum("line_revenue").cast(WIDE_MONEY).alias("line_revenue"),
        )
    )
    own = stores.select("terminal_id", F.col("monthly_opex").alias("own_opex"), "opex_from")
    started = F.col("opex_from").isNull() | (F.col("opex_from") <= F.col("sale_date"))
    opex = F.when(F.col("own_opex").isNull(), F.coalesce("monthly_opex", F.lit(0))).when(started, F.col("own_opex")).otherwise(F.lit(0))
    return (
        _with_chain(per_terminal, ["sale_date"])
        .join(monthly_opex_by_day(sales_days(receipts), stores), "sale_date", "left")
        .join(own, "terminal_id", "left")
        .withColumn("opex_monthly", opex.cast(WIDE_MONEY))
        .drop("monthly_opex", "own_opex", "opex_from")
    )


def dashboard_figures(daily: DataFrame) -> DataFrame:
    """Headline figures of every scope from its daily sums.

    The whole chain always has a row, of zeros if there are no receipts.
    """
    names = ("total_receipts", "revenue", "units", "goods", "opex_monthly")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(daily.schema[c].dataType).alias(c) for c in names]
    chain = daily.filter(F.col("terminal_id").isNull()).agg(*sums).select(F.lit(None).cast("string").alias("terminal_id"), "*")
    terminals = daily.filter(F.col("terminal_id").isNotNull()).groupBy("terminal_id").agg(*sums)
    return chain.unionByName(terminals).select("terminal_id", *_headline_figures())


def dashboard_days(daily: DataFrame) -> DataFrame:
    """Revenue from lines and profit after opex of every scope and day."""
    days = F.lit(OPEX_DAYS_PER_MONTH)
    profit = ((F.col("line_revenue") - F.col("goods")) * days - F.col("opex_monthly")) / days
    return daily.select("terminal_id", "sale_date", F.col("line_revenue").cast("double").alias("revenue"), profit.cast("double").alias("profit"))


def dashboard_hours(receipts: DataFrame) -> DataFrame:
    """Receipts and header revenue by hour of day, of every scope."""
    hours = receipts.groupBy("terminal_id", F.hour("transaction_time").alias("hour"))
    return _with_chain(hours.agg(F.count(F.lit(1)).alias("receipts_count"), F.sum("amount").alias("revenue")), ["hour"])


def dashboard_loyalty(receipts: DataFrame) -> DataFrame:
    """Receipts and revenue of identified and anonymous buyers, of every scope."""
    kind = F.when(F.col("client_id").isNotNull(), F.lit("Loyalty")).otherwise(F.lit("Anonymous"))
    kinds = receipts.groupBy("terminal_id", kind.alias("type"))
    return _with_chain(kinds.agg(F.count(F.lit(1)).alias("receipts_count"), F.sum("amount").alias("total_revenue")), ["type"])


def forecast_store_sales(receipts: DataFrame, first_day: dt.date, days: int = 30) -> DataFrame:
    """Daily revenue of each terminal for ``days`` days from ``first_day``.

    A terminal's level is its mean daily revenue over the last four weeks, or since
    its first sale if that is later. The weekday's share comes from the last eight
    weeks of the whole chain, where single days weigh little. Only receipts before
    ``first_day`` count; every terminal with one gets a row per day.
    """
    start = F.lit(first_day.isoformat()).cast("date")
    daily = (
        receipts.filter(F.col("transaction_time") < start.cast("timestamp_ntz"))
        .groupBy("terminal_id", _sale_date().alias("sale_date"))
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )
    recent = F.when(F.col("sale_date") >= F.date_sub(start, 28), F.col("revenue")).otherwise(F.lit(0.0))
    levels = daily.groupBy("terminal_id").agg(
        (F.sum(recent) / F.least(F.lit(28), F.datediff(start, F.min("sale_date")))).alias("level")
    )
    weekdays = (
        daily.filter(F.col("sale_date") >= F.date_sub(start, 56))
        .groupBy(F.weekday("sale_date").alias("weekday"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("share", F.expr("try_divide(revenue * 7, sum(revenue) over ())"))  # seven rows
    )
    dates = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    return (
        levels.select("terminal_id", "level", dates.alias("sale_date"))
        .withColumn("weekday", F.weekday("sale_date"))
        .join(weekdays.select("weekday", "share"), "weekday", "left")
        .select(
            "terminal_id",
            "sale_date",
            F.greatest(F.lit(0.0), F.col("level") * F.coalesce("share", F.lit(1.0))).alias("predicted_revenue"),
        )
    )
