"""Shards cut from a Hilbert curve through the metadata.

Several metadata columns are quantised to a grid and the rows ordered along the
Hilbert curve through its cells. Neighbours on the curve are neighbours in every
column, so each shard covers a small box and readers that filter by any of the
columns skip most files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillpoint.llm.storage import durable

#: Bits of each column's place on the grid.
GRID_BITS = 5


def curve_shards(docs: DataFrame, dimensions: list[str], shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spread all rows over ``shards`` runs of the curve, equal in rows to within one.

    Numbers are quantised at the quantiles of all rows, other values by hash. Texts
    that are equal, and have equal metadata, follow each other. Returns one row per
    input row: the id, ``size`` (UTF-8 bytes plus 1, null as empty), ``text_crc32``,
    ``curve`` (the cell's index), ``shard`` and ``slot``, the place in it from 0. A
    null in a dimension has the first place of the grid.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*_grid_places(docs, dimensions)).alias("cell"),
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    indexed = rows.mapInArrow(_curve_column(len(dimensions)), f"id {id_type}, size long, text_crc32 long, curve long")
    # written once, so that every later step sees the same order
    ordered = durable(
        indexed.orderBy("curve", "text_crc32", "size", "id").select("*", F.monotonically_increasing_id().alias("place"))
    ).withColumn("task", F.shiftright("place", 33))
    tasks = ordered.groupBy("task").agg(F.count("*").alias("n"))
    before = tasks.select(
        "task",
        (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (
        ordered.join(F.broadcast(before), "task")  # one row per task
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
        .select(F.col("id").alias(id_column), "size", "text_crc32", "curve", "shard", "slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write ``docs`` below ``path``, a folder per shard, in the order of the curve.

    Ids must be unique. Each shard is written by several tasks if it is large.
    """
    placed = docs.join(assigned.select(F.col(id_column).alias("__id"), "shard", "slot"), docs[id_column] == F.col("__id")).drop("__id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)


def _grid_places(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    cells = 1 << GRID_BITS
    numbers = [c for c in dimensions if isinstance(docs.schema[c].dataType, NumericType)]
    cuts = docs.agg(*(F.percentile_approx(c, [i / cells for i in range(1, cells)], 1000).alias(c) for c in numbers)).first() if numbers else None
    out = []
    for c in dimensions:
        if c in numbers:
            place = F.lit(0)
            for cut in sorted(set(cuts[c] or [])):
                place = place + F.coalesce(F.col(c) >= F.lit(cut), F.lit(False)).cast("int")
        else:
            place = F.when(F.col(c).isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(cells)).cast("int"))
        out.append(place)
    return out


def _curve_column(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            places = np.asarray(rows.column(3).flatten()).astype(np.int64).reshape(rows.num_rows, dimensions)
            yield pa.record_batch([*rows.columns[:3], pa.array(hilbert_index(places, GRID_BITS))], names=["id", "size", "text_crc32", "curve"])

    return run


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of each grid cell, a row of ``places``.

    From the top bit down, each sub-cube's turn and reflection is undone, then the
    Gray code of the remaining bits is read off.
    """
    x = places.T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            mirrored = (x[i] >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    out = np.zeros(places.shape[0], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> bit & 1)
    return out
