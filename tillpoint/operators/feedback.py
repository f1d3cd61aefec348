"""Guest ratings, comments and low-rating alerts.

A comment belongs to the guest's ratings of the same receipt: it overwrites
the comment of every earlier rating of that (receipt, member) pair, and the
latest rating before a comment decides whether it raises an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.events import actions, before, event_order

MAX_ALERT_RATING = 3
PAIR = ["receipt_id", "member_id"]


def ratings(bot_events: DataFrame) -> DataFrame:
    """'rate' events with a rating."""
    return actions(bot_events, "rate").filter(F.col("rating").isNotNull())


def comments(bot_events: DataFrame) -> DataFrame:
    """'comment' events; the comment text is the argument, kept as given."""
    return actions(bot_events, "comment")


def record_feedback(bot_events: DataFrame) -> DataFrame:
    """One feedback row per rating with the latest later comment of its pair.

    The latest comment of each pair is found by aggregation; a rating takes it
    when that comment is ordered after the rating (then it is also the latest
    comment after the rating), else the rating has no comment.
    """
    latest = comments(bot_events).groupBy(*PAIR).agg(
        F.max_by(F.struct("argument", "event_time", "event_id"), event_order()).alias("c")
    )
    rated = ratings(bot_events)
    joined = rated.join(latest, PAIR, "left")
    after = before(
        F.col("event_time"), F.col("event_id"), F.col("c.event_time"), F.col("c.event_id")
    )
    return joined.select(
        F.col("event_id").alias("feedback_id"),
        "receipt_id",
        "member_id",
        F.col("rating").cast("int").alias("rating"),
        F.when(F.col("c").isNotNull() & after, F.col("c.argument")).alias("comment"),
        F.col("event_time").alias("created_at"),
    )


def rated_comments(bot_events: DataFrame) -> DataFrame:
    """Each comment with the rating of the latest earlier rating of its pair.

    Ratings and comments of one pair form a short timeline (a guest rates a
    receipt a handful of times); the last non-null rating up to each comment
    is a window over that pair.
    """
    rates = ratings(bot_events).filter(F.col("receipt_id").isNotNull()).select(
        *PAIR, "event_time", "event_id", "rating", F.lit(None).cast("string").alias("comment"),
        F.lit(False).alias("is_comment"),
    )
    notes = comments(bot_events).select(
        *PAIR, "event_time", "event_id", F.lit(None).cast("int").alias("rating"),
        F.col("argument").alias("comment"), F.lit(True).alias("is_comment"),
    )
    timeline = Window.partitionBy(*PAIR).orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rates.unionByName(notes)
        .withColumn("latest_rating", F.last("rating", ignorenulls=True).over(timeline))
        .filter("is_comment")
        .select("event_id", *PAIR, F.col("latest_rating").alias("rating"), "comment")
    )


def receipt_line_texts(lines: DataFrame, receipt_ids: DataFrame) -> DataFrame:
    """'name (xN)' texts per receipt ordered by line number, N truncated."""
    text = F.concat(
        F.col("item_name"), F.lit(" (x"), F.col("quantity").cast("bigint").cast("string"), F.lit(")")
    )
    return (
        lines.join(receipt_ids, "receipt_id", "left_semi")
        .groupBy("receipt_id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", text.alias("text")))).alias("_l"))
        .select("receipt_id", F.transform("_l", lambda x: x["text"]).alias("lines"))
    )


def low_rating_alerts(
    bot_events: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    max_rating: int = MAX_ALERT_RATING,
) -> DataFrame:
    """Alerts for commented ratings of ``max_rating`` or less.

    Each alert carries the store (by terminal, falling back to the terminal
    id), the cashier and the receipt's line texts; a receipt that is not
    stored gives 'Unknown' labels and no lines.
    """
    return describe_alerts(low_rated_comments(bot_events, max_rating), receipts, lines, stores)


def low_rated_comments(bot_events: DataFrame, max_rating: int = MAX_ALERT_RATING) -> DataFrame:
    """The comments whose rating is ``max_rating`` or less."""
    return rated_comments(bot_events).filter(F.col("rating").between(1, max_rating))


def describe_alerts(alerts: DataFrame, receipts: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """``low_rated_comments`` with the store, the cashier and the lines of their receipts."""
    ids = alerts.select("receipt_id").distinct()
    heads = receipts.join(ids, "receipt_id", "left_semi").select(
        "receipt_id", "terminal_id", "cashier_name"
    )
    names = stores.select("terminal_id", F.col("store_name").alias("_store"))
    labelled = heads.join(names, "terminal_id", "left").select(
        "receipt_id", F.coalesce("_store", "terminal_id").alias("store_name"), "cashier_name"
    )
    texts = receipt_line_texts(lines, ids)
    return (
        alerts.join(labelled, "receipt_id", "left")
        .join(texts, "receipt_id", "left")
        .select(
            "event_id",
            "receipt_id",
            "member_id",
            F.col("rating").cast("int").alias("rating"),
            "comment",
            F.coalesce("store_name", F.lit("Unknown")).alias("store_name"),
            F.coalesce("cashier_name", F.lit("Unknown")).alias("cashier_name"),
            F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
        )
    )


def cashier_ratings(feedback: DataFrame, receipts: DataFrame, low: int = MAX_ALERT_RATING) -> DataFrame:
    """Number and mean of the ratings of each cashier and terminal.

    Ratings of receipts that are not stored count for 'Unknown' at 'Unknown'. They
    are summed per receipt before they meet the receipts.
    """
    per_receipt = feedback.groupBy("receipt_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.count_if(F.col("rating") <= low).alias("low")
    )
    unknown = F.lit("Unknown")
    return (
        per_receipt.join(receipts.select("receipt_id", "cashier_name", "terminal_id"), "receipt_id", "left")
        .groupBy(F.coalesce("cashier_name", unknown).alias("cashier_name"), F.coalesce("terminal_id", unknown).alias("terminal_id"))
        .agg(
            F.sum("n").alias("ratings_count"),
            (F.sum("total").cast("double") / F.sum("n")).alias("avg_rating"),
            F.sum("low").alias("low_ratings"),
        )
    )
