"""Hard negatives for contrastive training, by exact integer scores.

Anchors meet all rows in tiles: a block of anchors on one side, a slice of the rows
on the other. Tiles are multiplied by Strassen's recursion on 64-bit integers, so
every score is exact. Each task keeps the best few hits of every anchor in heaps,
which Spark merges; nothing but those heaps is shuffled. The first pass finds the
positives, the second the negatives inside each positive's window of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import durable

#: Anchors multiplied in one pass over all rows.
ANCHORS_PER_BLOCK = 8192
#: Anchors and rows of a tile.
TILE = 1024
#: Edge length from which numpy multiplies a tile directly.
DIRECT = 16

_HITS = "slot long, id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Rows of other labels that score close below an anchor's positives.

    Components count as ``floor(scale * x)``; a row's score is its integer inner product
    with the anchor, higher ones come first, ties by smaller id. ``anchors`` is a condition
    that selects the anchors. An anchor's positives are its first ``positives`` other rows
    with the same label. For each, the first ``negatives`` rows with another label are
    returned whose score lies between ``low_percent`` and ``high_percent`` of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part. A shorter vector counts as padded with zeros. Rows that repeat an id each take part
    with their own vector, but none is a positive of an anchor with its id, and such anchors
    are one: the row with the smallest label and vector. Scores must fit in 64 bits. An anchor
    without positives, and a positive without rows in its window, give no rows. Other columns
    are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < F.lit(float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(label_column).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    blocks = max(1, -(-chosen.count() // anchors_per_block))
    numbered = chosen.select("id", "row.*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    found = [
        _mine_block(rows.drop("is_anchor"), AnchorBlock(numbered.where(F.col("block") == i).collect()), positives, negatives, (low_percent, high_percent))
        for i in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


def _mine_block(rows: DataFrame, block: AnchorBlock, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(block)
    hits = _first(rows.mapInArrow(_find_positives(shared, positives), _HITS), positives).collect()
    # a block's anchors have at most ``positives`` each
    pairs = [(i, int(block.ids[h.slot]), int(h.slot), h.id, h.score) for i, h in enumerate(hits)]
    windows = spark.sparkContext.broadcast(Windows([p[2] for p in pairs], [p[4] for p in pairs], window))
    found = _first(rows.mapInArrow(_find_negatives(shared, windows, negatives), _HITS), negatives)
    named = spark.createDataFrame([(p[0], p[1], p[3], p[4]) for p in pairs], "slot long, anchor_id long, positive_id long, positive_score long")
    return durable(
        found.join(F.broadcast(named), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )


def _first(hits: DataFrame, most: int) -> DataFrame:
    """Merge the tasks' heaps: the best hits of every slot, ranked from 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


class AnchorBlock:
    """Ids, labels and vectors of some anchors."""

    def __init__(self, rows: list) -> None:
        self.ids = np.array([r.id for r in rows], np.int64)
        self.labels = np.array([r.label for r in rows], np.int64)
        self.vectors = np.zeros((len(rows), max((len(r.vector) for r in rows), default=0)), np.int64)
        for own, r in zip(self.vectors, rows, strict=True):
            own[: len(r.vector)] = r.vector


class Windows:
    """The scores that a negative may have for each anchor and positive.

    They are numbered by anchor slot and by place among the anchor's positives.
    """

    def __init__(self, slots: list[int], scores: list[int], percent: tuple[int, int]) -> None:
        self.slots, self.scores, self.percent = np.array(slots, np.int64), np.array(scores, np.int64), percent

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score inside each window; none fits if they cross."""
        low, high = self.percent
        return -((-low * self.scores) // 100), high * self.scores // 100


class Heaps:
    """The ``most`` best hits of many slots, by descending score and ascending id."""

    def __init__(self, slots: int, most: int) -> None:
        self.most = most
        self.slot, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))
        # the last hit of each full heap: anything behind it is of no use
        self.last_score = np.full(slots, np.iinfo(np.int64).min)
        self.last_id = np.full(slots, np.iinfo(np.int64).max)

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        """Offer a tile: ``scores`` and ``fits`` have a row for each slot and a column for each id."""
        last = self.last_score[slots][:, None]
        fits = fits & ((scores > last) | ((scores == last) & (ids < self.last_id[slots][:, None])))
        row, column = np.nonzero(fits)
        if not len(row):
            return
        slot, id_, score = (
            np.concatenate(pair) for pair in ((self.slot, slots[row]), (self.id, ids[column]), (self.score, scores[row, column]))
        )
        order = np.lexsort((id_, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.most
        self.slot, self.id, self.score, rank = slot[kept], id_[order][kept], score[order][kept], rank[kept]
        full = rank == self.most - 1
        self.last_score[self.slot[full]], self.last_id[self.slot[full]] = self.score[full], self.id[full]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch({"slot": self.slot, "id": self.id, "score": self.score})


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two 64-bit integer matrices, by seven products of their quarters.

    Odd edges are padded with zeros.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        padded = strassen(np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2))))
        return padded[:rows, :columns]
    i, j, k = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((rows, columns), np.int64)
    out[:i, :k], out[:i, k:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :k], out[i:, k:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def _tiles(batches: Iterator[pa.RecordBatch], block: AnchorBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slots of some anchors, ids and labels of some rows, and their scores."""
    width = block.vectors.shape[1]
    for rows in batches:
        ids, labels = (np.asarray(rows.column(rows.schema.get_field_index(name))) for name in ("id", "label"))
        lists = rows.column(rows.schema.get_field_index("vector"))
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        vectors = np.zeros((width, rows.num_rows), np.int64)
        inside = place < width
        vectors[place[inside], np.repeat(np.arange(rows.num_rows), sizes)[inside]] = np.asarray(lists.flatten())[inside]
        for a in range(0, rows.num_rows, TILE):
            for b in range(0, len(block.ids), TILE):
                scores = strassen(block.vectors[b : b + TILE], np.ascontiguousarray(vectors[:, a : a + TILE]))
                yield np.arange(b, b + len(scores)), ids[a : a + TILE], labels[a : a + TILE], scores


def _find_positives(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        heaps = Heaps(len(block.ids), most)
        for slots, ids, labels, scores in _tiles(batches, block):
            heaps.add(slots, ids, scores, (block.labels[slots][:, None] == labels) & (block.ids[slots][:, None] != ids))
        yield heaps.batch()

    return run


def _find_negatives(shared, windows, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        low, high = windows.value.bounds()
        order = np.argsort(windows.value.slots, kind="stable")
        owners = windows.value.slots[order]
        heaps = Heaps(len(owners), most)
        for slots, ids, labels, scores in _tiles(batches, block):
            own = order[np.searchsorted(owners, slots[0]) : np.searchsorted(owners, slots[-1], "right")]
            other = block.labels[slots][:, None] != labels
            for part in np.array_split(own, max(1, len(own) // TILE)):
                row = windows.value.slots[part] - slots[0]
                reach = scores[row]
                heaps.add(part, ids, reach, other[row] & (reach >= low[part][:, None]) & (reach <= high[part][:, None]))
        yield heaps.batch()

    return run
