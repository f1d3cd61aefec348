"""Sinks: stored tables, and reports as JSON records and Parquet for downstream consumers."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from tillpoint.session import scratch_path

Job = Callable[[SparkSession, str], DataFrame]


def json_ready(df: DataFrame) -> DataFrame:
    """Dates as 'YYYY-MM-DD', timestamps as ISO text, decimals as plain numbers."""
    columns = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
        elif isinstance(field.dataType, DecimalType):
            col = col.cast("double")
        columns.append(col.alias(field.name))
    return df.select(*columns)


def export_report(df: DataFrame, path: str, formats: tuple[str, ...] = ("json", "parquet")) -> dict[str, str]:
    """Write a report as JSON records and/or Parquet under ``path``.

    Each format goes to its own subfolder, replaced on every run. Returns the
    folder of each format.
    """
    written = {}
    for fmt in formats:
        target = f"{path.rstrip('/')}/{fmt}"
        if fmt == "json":
            json_ready(df).write.mode("overwrite").json(target)
        elif fmt == "parquet":
            df.write.mode("overwrite").parquet(target)
        else:
            raise ValueError(f"unsupported format {fmt}")
        written[fmt] = target
    return written


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path``, replacing an earlier version, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` lacks, and return the whole table.

    Stored rows never change, and appending the same rows again adds nothing.
    """
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("append").parquet(path)  # the first run starts an empty table
    table = spark.read.schema(df.schema).parquet(path)
    df.join(table.select(*keys), keys, "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(table: str) -> Callable[[Job], Job]:
    """Let a job write its result as ``table`` in the shared folder and return the stored rows."""

    def wrap(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, tables_dir: str) -> DataFrame:
            return store_table(job(spark, tables_dir), f"{scratch_path(spark, job.__name__)}/{table}")

        return run

    return wrap
