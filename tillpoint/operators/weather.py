"""Weather polls: parse the JSON body, keep business hours, log hourly.

Bodies are parsed once into a VARIANT, which tells a missing key (SQL null)
from an explicit JSON null; the two are defaulted differently. The hourly log
keeps the first observation of each local hour per station and is append-only:
an hour once logged is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.weather_codes import condition_of

LOCAL_OFFSET_HOURS = 2
FIRST_HOUR = 8
LAST_HOUR = 20
LOG_NUMBER = "decimal(5,2)"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _field(current: Column, name: str) -> Column:
    return F.try_variant_get(current, f"$.{name}", "variant")


def _number(value: Column, missing_default: float | None, to: str) -> Column:
    """Numeric value of a variant field: missing gives the default, null null."""
    typed = F.try_variant_get(value, "$", to)
    if missing_default is None:
        return typed
    return F.when(value.isNull(), F.lit(missing_default).cast(to)).otherwise(typed)


def _weather_code(value: Column) -> Column:
    """Missing means 0; JSON null or a non-integer gives null."""
    kind = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    is_number = F.lit(False)
    for prefix in _NUMBER_PREFIXES:
        is_number = is_number | kind.startswith(prefix)
    integral = is_number & as_double.isNotNull() & (as_double == F.floor(as_double))
    return (
        F.when(value.isNull(), F.lit(0))
        .when(F.is_variant_null(value), F.lit(None).cast("int"))
        .when(integral, as_double.try_cast("int"))
    )


def parse_weather(polls: DataFrame) -> DataFrame:
    """Six current-weather fields of every readable poll, with defaults.

    Bodies that are not JSON, or lack a 'current' object, are skipped.
    """
    parsed = polls.select(
        "station_id", "polled_at", "body", F.try_variant_get(F.try_parse_json("body"), "$.current", "variant").alias("cur")
    ).filter(F.col("cur").isNotNull() & F.schema_of_variant("cur").startswith("OBJECT"))
    cur = F.col("cur")
    code = _weather_code(_field(cur, "weather_code"))
    return parsed.select(
        "station_id",
        "polled_at",
        "body",
        _number(_field(cur, "temperature_2m"), None, "double").alias("temperature"),
        _number(_field(cur, "apparent_temperature"), None, "double").alias("feels_like"),
        code.alias("code"),
        _number(_field(cur, "wind_speed_10m"), 0.0, "double").alias("wind_speed"),
        _number(_field(cur, "precipitation"), 0.0, "double").alias("precipitation"),
        _number(_field(cur, "relative_humidity_2m"), 0, "int").alias("humidity"),
    ).withColumn("condition", condition_of(F.col("code")))


def business_hours(
    polls: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
    first_hour: int = FIRST_HOUR,
    last_hour: int = LAST_HOUR,
    time_col: str = "polled_at",
) -> DataFrame:
    """Rows whose local time (UTC plus a fixed offset) falls in business hours.

    Keeps local hours ``first_hour`` to ``last_hour`` inclusive, i.e. up to
    ``last_hour``:59:59.999999. Adds ``local_time``.
    """
    local = F.col(time_col) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return polls.withColumn("local_time", local).filter(
        F.hour("local_time").between(first_hour, last_hour)
    )


def hour_start(ts: Column) -> Column:
    """The ``timestamp_ntz`` truncated to its hour (stays without zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hourly_weather_log(polls: DataFrame) -> DataFrame:
    """First observation of each local business hour per station, decoded.

    The earliest poll of the hour wins (ties: lowest body text); it is chosen
    with ``min_by`` in a hash aggregation, and numbers are rounded half-up to
    two decimals.
    """
    observed = business_hours(parse_weather(polls)).withColumn(
        "recorded_at", hour_start(F.col("local_time"))
    )
    fields = F.struct("temperature", "feels_like", "condition", "wind_speed", "precipitation", "humidity")
    first = observed.groupBy("station_id", "recorded_at").agg(
        F.min_by(fields, F.struct("polled_at", "body")).alias("o")
    )
    return first.select(
        "station_id",
        "recorded_at",
        F.col("o.temperature").try_cast(LOG_NUMBER).alias("temperature"),
        F.col("o.feels_like").try_cast(LOG_NUMBER).alias("feels_like"),
        F.col("o.condition").alias("condition"),
        F.col("o.wind_speed").try_cast(LOG_NUMBER).alias("wind_speed"),
        F.col("o.precipitation").try_cast(LOG_NUMBER).alias("precipitation"),
        F.col("o.humidity").cast("int").alias("humidity"),
    )


def append_new_hours(log: DataFrame, observed: DataFrame) -> DataFrame:
    """Rows of ``observed`` whose (station, hour) is not in the log yet."""
    return observed.join(log.select("station_id", "recorded_at"), ["station_id", "recorded_at"], "left_anti")


def weather_demand_effect(receipts: DataFrame, log: DataFrame, stations: DataFrame) -> DataFrame:
    """Sales per logged local hour, summarised by station and condition.

    ``stations`` names the weather station nearest to each store's terminal; a station is
    credited with the sales of its stores alone. Stores without one, and stations without
    stores, are left out. Receipt times are store wall-clock, as are the log's hours. Sales
    are reduced to one row per terminal and hour before they meet the log; logged hours
    without sales count with zero receipts. Per (station, condition): logged hours,
    receipts, revenue and their per-hour averages.
    """
    served = stations.filter(F.col("station_id").isNotNull()).select("terminal_id", "station_id")
    sold = receipts.groupBy("terminal_id", hour_start(F.col("transaction_time")).alias("recorded_at")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("revenue")
    )
    hourly = sold.join(served, "terminal_id").groupBy("station_id", "recorded_at").agg(
        F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue")
    )
    logged = log.select("station_id", "recorded_at", "condition").join(served, "station_id", "left_semi")
    joined = logged.join(hourly, ["station_id", "recorded_at"], "left")
    return (
        joined.groupBy("station_id", "condition")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        )
        .withColumn("receipts_per_hour", F.col("receipts_count") / F.col("hours"))
        .withColumn("revenue_per_hour", F.col("revenue") / F.col("hours"))
        .orderBy("station_id", "condition")
    )
