"""Weather jobs: parsed polls, business hours, hourly log, demand effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import weather
from tillpoint.plans.inputs import receipts
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import append_missing
from tillpoint.sources.tables import Tables


def parse_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-weather fields of every readable poll."""
    return weather.parse_weather(Tables(spark, tables_dir).weather_polls).select(
        "station_id",
        "polled_at",
        "temperature",
        "feels_like",
        "code",
        "condition",
        "wind_speed",
        "precipitation",
        "humidity",
    )


def business_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls inside local business hours."""
    return weather.business_hours(Tables(spark, tables_dir).weather_polls).select(
        "station_id", "polled_at", "local_time"
    )


def hourly_weather_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly weather log per station; hours that the stored log has stay as they are."""
    folder = store_dir or scratch_path(spark, "hourly_weather_log")
    hours = weather.hourly_weather_log(Tables(spark, tables_dir).weather_polls)
    return append_missing(hours, f"{folder}/weather_log", ["station_id", "recorded_at"])


def weather_demand_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per logged hour summarised by station and weather condition."""
    t = Tables(spark, tables_dir)
    log = weather.hourly_weather_log(t.weather_polls)
    return weather.weather_demand_effect(receipts(spark, tables_dir), log, t.store_stations)
