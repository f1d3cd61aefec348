"""Menu: conforming, dashboard patches, ordering screens and cart pricing.

The menu and modifier options are small dimension tables; the joins against
them are left to adaptive execution, which broadcasts them by measured size
and falls back to a shuffle join if they ever grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.maps import last_value_per_key
from tillpoint.operators.preorders import size_of

MONEY = "decimal(18,2)"
FALLBACK_CATEGORY = "Other"
PRICES = "map<string,decimal(18,2)>"
MENU_COLUMNS = (
    "menu_item_id",
    "name",
    "description",
    "prices",
    "category",
    "allowed_modifiers",
    "is_available",
)


def conform_menu_items(menu: DataFrame) -> DataFrame:
    """Items with a name and prices, defaults filled in.

    Empty description, 'Other' for a missing or empty category, no modifiers,
    available unless stated otherwise.
    """
    valid = menu.filter(
        F.col("name").isNotNull()
        & (F.col("name") != "")
        & F.col("prices").isNotNull()
        & (F.size("prices") > 0)
    )
    return valid.select(
        "menu_item_id",
        "name",
        F.coalesce("description", F.lit("")).alias("description"),
        "prices",
        F.coalesce(F.nullif("category", F.lit("")), F.lit(FALLBACK_CATEGORY)).alias("category"),
        F.coalesce("allowed_modifiers", F.array().cast("array<string>")).alias("allowed_modifiers"),
        F.coalesce("is_available", F.lit(True)).alias("is_available"),
    )


def new_menu_items(menu: DataFrame, submitted: DataFrame) -> DataFrame:
    """Submitted items with defaults for what they leave out, and ids after the menu's.

    ``submitted`` has ``source_item_id``, which sets the order of the new ids. Fields
    that are given stay as they are. A menu is edited by hand, so one task numbers it.
    """
    highest = menu.agg(F.coalesce(F.max("menu_item_id"), F.lit(0))).scalar()
    return submitted.select(
        "source_item_id",
        (highest + F.row_number().over(Window.orderBy("source_item_id"))).cast("bigint").alias("menu_item_id"),
        "name",
        F.coalesce("description", F.lit("")).alias("description"),
        last_value_per_key(F.col("prices")).cast(PRICES).alias("prices"),
        F.coalesce("category", F.lit(FALLBACK_CATEGORY)).alias("category"),
        F.coalesce("allowed_modifiers", F.array().cast("array<string>")).alias("allowed_modifiers"),
        F.coalesce("is_available", F.lit(True)).alias("is_available"),
    )


# Patchable fields: (name, target type, whether an explicit null clears it).
PATCH_FIELDS = (
    ("name", "string", False),
    ("description", "string", True),
    ("prices", "map<string,decimal(38,10)>", False),
    ("category", "string", True),
    ("allowed_modifiers", "array<string>", True),
    ("is_available", "boolean", False),
)


def apply_menu_changes(menu: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply partial patches in (changed_at, change_id) order.

    A patch is a JSON object; each listed field present in it sets that field
    and an explicit null clears description, category or allowed_modifiers
    (and is ignored for the others). Non-objects, empty objects and unknown
    items change nothing. Per item and field the last effective patch wins,
    found with ``max_by`` over the patch order, so patches never need to be
    applied one by one.
    """
    parsed = changes.select(
        "menu_item_id",
        F.struct("changed_at", "change_id").alias("_order"),
        F.try_parse_json("patch").alias("_v"),
    ).filter(F.schema_of_variant("_v").startswith("OBJECT"))
    aggregates = []
    for field, target, clearable in PATCH_FIELDS:
        raw = F.try_variant_get(F.col("_v"), f"$.{field}", "variant")
        value = F.try_variant_get(raw, "$", target)
        is_null = F.is_variant_null(raw)
        effective = raw.isNotNull() & (value.isNotNull() | (is_null if clearable else F.lit(False)))
        aggregates.append(
            F.max_by(F.struct(value.alias("v")), F.when(effective, F.col("_order"))).alias(f"_p_{field}")
        )
    patched = parsed.groupBy("menu_item_id").agg(*aggregates)
    joined = menu.join(patched, "menu_item_id", "left")
    columns = [F.col("menu_item_id")]
    for field, target, _ in PATCH_FIELDS:
        chosen = F.col(f"_p_{field}")
        new_value = chosen["v"]
        if field == "prices":
            new_value = new_value.cast(PRICES)
        columns.append(F.when(chosen.isNotNull(), new_value).otherwise(F.col(field)).alias(field))
    return joined.select(*columns)


def _available(menu: DataFrame) -> DataFrame:
    return menu.filter(F.coalesce("is_available", F.lit(False)))


def menu_by_category(menu: DataFrame) -> DataFrame:
    """Available items grouped by category, ordered by item id."""
    category = F.coalesce(F.nullif("category", F.lit("")), F.lit(FALLBACK_CATEGORY))
    return (
        _available(menu)
        .groupBy(category.alias("category"))
        .agg(F.array_sort(F.collect_list(F.struct("menu_item_id", "name"))).alias("items"))
        .orderBy("category")
    )


def menu_prices(menu: DataFrame) -> DataFrame:
    """Price per size of available items and each item's lowest price."""
    return _available(menu).select(
        "menu_item_id",
        F.explode("prices").alias("size", "price"),
        F.array_min(F.map_values("prices")).alias("min_price"),
    ).select("menu_item_id", "size", "price", "min_price")


def free_defaults(options: DataFrame) -> DataFrame:
    """Per modifier group: its title and the free option with the lowest position."""
    return (
        options.filter(F.col("price") == 0)
        .groupBy("group_id")
        .agg(F.min_by(F.struct("title", "name"), F.struct("position", "option_id")).alias("d"))
        .select("group_id", F.col("d.title").alias("title"), F.col("d.name").alias("name"))
    )


def default_options(menu: DataFrame, options: DataFrame) -> DataFrame:
    """Default size (first size key in string order) and free default choices.

    Allowed groups without a free option, and unknown groups, are skipped.
    """
    items = _available(menu).select(
        "menu_item_id",
        F.array_min(F.map_keys("prices")).alias("default_size"),
        F.array_distinct(F.coalesce("allowed_modifiers", F.array().cast("array<string>"))).alias("groups"),
    )
    allowed = items.select("menu_item_id", F.explode("groups").alias("group_id"))
    chosen = (
        allowed.join(free_defaults(options), "group_id")
        .groupBy("menu_item_id")
        .agg(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct("title", "name")))
            ).alias("choices")
        )
    )
    return items.join(chosen, "menu_item_id", "left").select(
        "menu_item_id",
        "default_size",
        F.coalesce("choices", F.create_map().cast("map<string,string>")).alias("choices"),
    )


def option_prices(options: DataFrame) -> DataFrame:
    """Surcharge per (group title, option name)."""
    return options.groupBy("title", "name").agg(F.min_by("price", "position").alias("surcharge"))


def price_cart_lines(lines: DataFrame, menu: DataFrame, options: DataFrame) -> DataFrame:
    """Unit and line price of each order line, as the guest app computes it.

    The size price comes from the menu (0 when the size is missing); every
    other modifier whose key is an option group title and whose value names an
    option of it adds that option's surcharge.
    """
    surcharges = (
        lines.select(
            "order_id", "line_no", F.explode("modifiers").alias("title", "name")
        )
        .filter(F.col("title") != "Size")
        .join(option_prices(options), ["title", "name"])
        .groupBy("order_id", "line_no")
        .agg(F.sum("surcharge").alias("surcharge"))
    )
    sized = lines.select(
        "order_id", "line_no", "menu_item_id", "quantity", size_of(F.col("modifiers")).alias("size")
    ).join(menu.select("menu_item_id", "prices"), "menu_item_id", "left")
    size_price = F.coalesce(F.try_element_at(F.col("prices"), F.col("size")), F.lit(0))
    unit = (size_price + F.coalesce("surcharge", F.lit(0))).cast(MONEY)
    return sized.join(surcharges, ["order_id", "line_no"], "left").select(
        "order_id",
        "line_no",
        "size",
        unit.alias("unit_price"),
        (unit * F.col("quantity")).cast(MONEY).alias("line_price"),
    )


def cart_totals(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """Recomputed total per order compared with the submitted total."""
    sums = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_price").alias("total")
    )
    total = F.coalesce("total", F.lit(0)).cast(MONEY)
    return orders.join(sums, "order_id", "left").select(
        "order_id",
        F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
        total.alias("total_amount"),
        F.col("total_amount").alias("declared_total"),
        (total == F.col("total_amount")).alias("matches"),
    )
