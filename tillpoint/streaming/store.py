"""Replay-safe tables for ``foreachBatch`` sinks.

A micro-batch may run again after a failure with the same batch id. Every
output of batch ``n`` is therefore written to its own folder
``<table>/batch_id=<n>`` with overwrite, and is computed only from the input
batch and from folders of batches ``< n`` (or ``<= n`` for outputs of the same
batch already written). Rerunning a batch rewrites identical folders, so the
state never counts a batch twice and no external transaction is needed.

``BatchTable`` keeps what each batch put out. ``KeyedState`` keeps the latest row of
every key, in buckets, so that a batch reads only the buckets of its own keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


class BatchTable:
    """A table made of one Parquet folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType | str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        base = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.schema = base
        self.full_schema = StructType(list(base.fields) + [StructField(BATCH_COLUMN, LongType())])

    def create(self) -> None:
        """Make sure the table folder exists (an empty seed batch)."""
        self.write(self.spark.createDataFrame([], self.schema), -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of one batch."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.path}/{BATCH_COLUMN}={batch_id}"
        )

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch, read from its own folder alone; none before the first."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COLUMN}={max(batch_id, -1)}")

    def read(self, before: int | None = None, through: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, optionally limited to earlier batches."""
        df = (
            self.spark.read.schema(self.full_schema)
            .option("basePath", self.path)
            .parquet(self.path)
        )
        if before is not None:
            df = df.filter(F.col(BATCH_COLUMN) < before)
        if through is not None:
            df = df.filter(F.col(BATCH_COLUMN) <= through)
        return df.filter(F.col(BATCH_COLUMN) >= 0)


def latest_version(versions: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the last batch that rewrote each key.

    ``touched`` lists (keys, batch_id) for every batch that recomputed a key,
    including batches that left it without rows; ``versions`` holds the rows
    each batch wrote. Keeps only rows written by the latest batch per key.
    """
    last = touched.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    columns = [c for c in versions.columns if c != BATCH_COLUMN]
    return versions.join(last, [*keys, BATCH_COLUMN], "left_semi").select(*columns)


class KeyedState:
    """The latest row of every key, changed by micro-batches numbered from 0.

    A batch writes the new rows of the keys it changes to a folder of its own, split by
    bucket. After every ``fan_in`` batches their folders are merged into one, after every
    ``fan_in`` of those again, and so on: a reader opens a few folders however long the
    stream has run, and no merge rewrites keys that did not change since the last of its
    kind. Which folders hold the state before a batch follows from its number, so a
    replayed batch reads and writes what it did before. Merged folders are left in place.

    ``merge`` gives the state of a key from the rows of several batches, if that is not
    simply the latest: it takes the rows and the columns to group them by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        keys: list[str],
        bucket_by: str | None = None,
        buckets: int = 64,
        fan_in: int = 8,
        merge: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = StructType.fromDDL(schema)
        self.stored_schema = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType()), StructField("bucket", IntegerType())])
        self.keys = keys
        self.bucket_by = bucket_by or keys[0]
        self.buckets = buckets
        self.fan_in = fan_in
        self.merge = merge

    def bucket(self) -> Column:
        """The bucket of a row, by its ``bucket_by`` column."""
        return F.pmod(F.hash(self.bucket_by), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The latest row of every key before a batch (else of all), in all or some buckets."""
        folders = self._folders(0, self.batches() if before is None else before)
        return self._latest(folders, buckets).select(*self.schema.names)

    def known_keys(self, before: int, buckets: list[int]) -> DataFrame:
        """The keys in some buckets before a batch, each once or several times."""
        return self._open(self._folders(0, before)).where(F.col("bucket").isin(buckets)).select(*self.keys)

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, moved to where ``write`` needs them."""
        return rows.withColumn("bucket", self.bucket()).repartition("bucket")

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._open([self._folder(0, batch_id)]).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Set the rows of one batch's changed keys, and merge the folders that are due.

        Rows that come from ``by_bucket`` and kept their ``bucket`` are not moved again.
        """
        placed = rows if "bucket" in rows.columns else self.by_bucket(rows.select(*self.schema.names))
        self._save(placed.select(*self.schema.names, F.lit(batch_id).cast("long").alias(BATCH_COLUMN), "bucket"), self._folder(0, batch_id))
        level = 1
        while (batch_id + 1) % self.fan_in**level == 0:
            begin = batch_id + 1 - self.fan_in**level
            parts = [self._folder(level - 1, begin + i * self.fan_in ** (level - 1)) for i in range(self.fan_in)]
            self._save(self._latest(parts, None).repartition("bucket"), self._folder(level, begin))
            level += 1

    def _save(self, rows: DataFrame, folder: str) -> None:
        # with one task per bucket, a bucket is one file
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(folder)

    def _folder(self, level: int, begin: int) -> str:
        """Changes of ``fan_in ** level`` batches from ``begin`` on."""
        return f"{self.path}/level={level}/begin={begin}"

    def _folders(self, begin: int, end: int) -> list[str]:
        """As few folders as hold the changes of batches ``begin`` to ``end - 1``."""
        folders, level = [], 0
        while self.fan_in ** (level + 1) <= end:
            level += 1
        while begin < end:
            while begin + self.fan_in**level > end:
                level -= 1
            folders.append(self._folder(level, begin))
            begin += self.fan_in**level
        return folders

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*folders).select(*self.stored_schema.names)

    def _latest(self, folders: list[str], buckets: list[int] | None) -> DataFrame:
        rows = self._open(folders)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        if len(folders) < 2:
            return rows
        if self.merge is not None:
            return self.merge(rows, ["bucket", *self.keys]).select(*self.stored_schema.names)
        rest = [c for c in self.stored_schema.names if c not in (*self.keys, "bucket")]
        newest = rows.groupBy("bucket", *self.keys).agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("row"))
        return newest.select(*[c if c in (*self.keys, "bucket") else F.col(f"row.{c}").alias(c) for c in self.stored_schema.names])

    def batches(self) -> int:
        """The number of batches written so far."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/level=0")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return max((int(f.getPath().getName().partition("=")[2]) + 1 for f in files.listStatus(path)), default=0) if files.exists(path) else 0
