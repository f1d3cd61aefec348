"""Bounded samples of large tables, taken without moving them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import written


def hashed_sample(rows: DataFrame, column: str, most: int, name: str) -> DataFrame:
    """At most ``most`` different values of ``column``, those with the least hashes.

    The values are counted first, so that only about twice as many as are kept leave
    their tasks. The sample is stored once in the shared folder. Nulls are left out.
    """
    hashed = rows.where(F.col(column).isNotNull()).select(column, F.xxhash64(column).alias("hash"))
    different = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    if different > 2 * most:
        hashed = hashed.where(F.col("hash") < int(2**65 * most / different) - 2**63)
    sample = written(hashed.dropDuplicates(["hash"]), name)
    last = sample.select("hash").orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return sample.where(F.col("hash") <= F.lit(last)).select(column)
