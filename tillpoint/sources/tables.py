"""Declared schemas of the input tables and a reader that applies them.

Every input is read with an explicit schema (no inference), so a nested field
that a query does not touch is pruned from the Parquet scan and a producer that
drifts from the declared types fails loudly instead of silently changing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Delivered POS receipts: one row per (page_id, page_pos) landing slot. Money is
# in minor units (1/100); times are text as sent by the terminal.
RECEIPT_FEED = (
    "page_id bigint, page_pos int, fetched_at timestamp_ntz, id string, created_at string, "
    "info struct<date_time:string, sum:decimal(18,2), device_serial_number:string, "
    "cashier_info:struct<position_and_surname:string>, "
    "customer_info:struct<external_id:string>>, "
    "positions array<struct<name:string, quantity:decimal(18,6), final_price:decimal(18,2)>>"
)

# Loyalty member snapshot; last_visit is dd.mm.yyyy text.
GUESTS = (
    "member_id bigint, username string, phone string, client_id string, referrer_id bigint, "
    "last_visit string, role string, loyalty_level int, visits_count int, "
    "is_card_migrated boolean, active_terminal_id string, inventory map<string,int>"
)

POS_CUSTOMERS = "client_id string, phone string, created_at timestamp_ntz"

# Chat-bot action log; fields other than the first four are sparse per action.
BOT_EVENTS = (
    "event_id bigint, event_time timestamp_ntz, member_id bigint, action string, "
    "argument string, terminal_id string, receipt_id string, rating int, loyalty_level int, "
    "order_id bigint, phone string, username string, first_name string"
)

PREORDER_PAYLOADS = (
    "order_id bigint, member_id bigint, created_at timestamp_ntz, terminal_id string, "
    "total_amount decimal(18,2), "
    "items array<struct<menu_item_id:bigint, quantity:int, modifiers:map<string,string>>>"
)

WEATHER_POLLS = "station_id string, polled_at timestamp_ntz, body string"

STORE_TERMINALS = (
    "terminal_id string, store_name string, monthly_opex decimal(18,2), opex_from date"
)

# Nearest weather station of each store.
STORE_STATIONS = "terminal_id string, station_id string"

CATEGORY_RULES = "priority int, category string, keywords array<string>"

LOYALTY_PERKS = (
    "loyalty_level int, level_name string, is_top boolean, checkpoint int, reward string"
)

MODIFIER_OPTIONS = (
    "group_id string, title string, position int, option_id string, name string, "
    "price decimal(18,2), is_default boolean"
)

MENU_CATALOG = (
    "menu_item_id bigint, name string, description string, "
    "prices map<string,decimal(18,2)>, category string, allowed_modifiers array<string>, "
    "is_available boolean"
)

MENU_CHANGES = "change_id bigint, changed_at timestamp_ntz, menu_item_id bigint, patch string"

INPUT_SCHEMAS: dict[str, str] = {
    "receipt_feed": RECEIPT_FEED,
    "guests": GUESTS,
    "pos_customers": POS_CUSTOMERS,
    "bot_events": BOT_EVENTS,
    "preorder_payloads": PREORDER_PAYLOADS,
    "weather_polls": WEATHER_POLLS,
    "store_terminals": STORE_TERMINALS,
    "store_stations": STORE_STATIONS,
    "category_rules": CATEGORY_RULES,
    "loyalty_perks": LOYALTY_PERKS,
    "modifier_options": MODIFIER_OPTIONS,
    "menu_catalog": MENU_CATALOG,
    "menu_changes": MENU_CHANGES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder.

    ``Tables(spark, path).receipt_feed`` reads ``path/receipt_feed.parquet``
    with its declared schema. Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def conform_table(df: DataFrame, schema: str, defaults: dict | None = None) -> DataFrame:
    """Any source as a declared table: one ``select`` of casts and defaults.

    Columns of ``schema`` that ``df`` lacks are added as their default (or
    null); present columns are cast to the declared type and nulls replaced by
    the default where one is given. Extra columns are dropped.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    defaults = defaults or {}
    present = set(df.columns)
    columns = []
    for field in StructType.fromDDL(schema).fields:
        default = defaults.get(field.name)
        fallback = F.lit(default).cast(field.dataType) if default is not None else F.lit(None).cast(field.dataType)
        if field.name in present:
            value = F.col(field.name).cast(field.dataType)
            if default is not None:
                value = F.coalesce(value, fallback)
        else:
            value = fallback
        columns.append(value.alias(field.name))
    return df.select(*columns)
