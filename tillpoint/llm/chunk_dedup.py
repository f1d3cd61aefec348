"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text. A chunk ends where that hash is
the smallest within ``spacing`` bytes on either side, so cuts depend only on the
bytes around them: an insertion moves no cut further away, and a passage is
chunked alike wherever it stands. What is compared are passages: neighbouring chunks
that together reach a least length, so a few words that texts share by chance count
for nothing. Only the passages' digests are shuffled, one per text, and counted before
the shuffle, so a line that a third of all texts contain is no burden on a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.textbytes import BYTE_VALUES, Powers, SubstringHashes, mix, text_slices

#: The gear hash has 32 bits, so it forgets a byte after 32 more.
GEAR_BYTES = 32


def drop_repeated_chunks(
    docs: DataFrame, spacing: int = 16, min_bytes: int = 100, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one occurrence of every passage that several texts, or one, repeat.

    Neighbouring chunks count as a repeated passage if they recur together and have
    ``min_bytes`` or more; shorter coincidences stay. Each passage stays whole where it
    occurs first in the text with the smallest key, a hash of id and text, even if
    it overlaps one that is kept elsewhere.

    Returns one row per input row: the id, ``n_bytes``, ``n_chunks``, ``n_repeated``
    (bytes in repeated passages, kept ones included), ``n_removed`` and ``text``,
    what is left. Cut characters at the edge of a removal are dropped. A null text
    counts as empty; rows equal in id and text count as one text and get the same
    result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("id", "text")
    )
    chunks = texts.select("text_key", "text").mapInArrow(_digests(spacing, min_bytes), "text_key long, digest long, again boolean")
    repeated = (
        chunks.groupBy("digest")
        .agg(F.min("text_key").alias("keeper"), F.max("text_key").alias("other"), F.max("again").alias("again"))
        .where("keeper <> other or again")
        .select("digest", "keeper")
    )
    found = (
        chunks.join(repeated, "digest")
        .groupBy("text_key")
        .agg(
            F.collect_set(F.when(F.col("keeper") == F.col("text_key"), F.col("digest"))).alias("kept"),
            F.collect_set(F.when(F.col("keeper") != F.col("text_key"), F.col("digest"))).alias("dropped"),
        )
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    return (
        texts.join(found, "text_key", "left")
        .mapInArrow(
            _removal(spacing, min_bytes),
            f"id {id_type}, n_bytes long, n_chunks long, n_repeated long, n_removed long, text string",
        )
        .withColumnRenamed("id", id_column)
    )


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = 2 * h + value(byte)`` after every byte, from zero in each text.

    Hashes over twice as many bytes follow from two neighbouring ones.
    """
    values = BYTE_VALUES.astype(np.uint32)[data]
    starts = offsets[:-1][np.diff(offsets) > 0]
    width = 1
    while width < GEAR_BYTES:
        older = np.zeros_like(values)
        older[width:] = values[:-width] << np.uint32(width)
        early = (starts[:, None] + np.arange(width)).ravel()
        older[early[early < len(data)]] = 0
        values = values + older
        width *= 2
    return values


def _chunks(data: np.ndarray, offsets: np.ndarray, spacing: int, powers: Powers):
    """Start, end and text of each chunk, and the hashes of all substrings."""
    gear = gear_hashes(data, offsets)
    # least hash among the `spacing` bytes before, and among those after
    padded = np.concatenate([np.full(spacing, 0xFFFFFFFF, np.uint32), gear, np.full(spacing, 0xFFFFFFFF, np.uint32)])
    least, step = padded, 1
    while step * 2 <= spacing:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if spacing > step:
        rest = spacing - step
        least = np.minimum(least[:-rest], least[rest:])
    before, after = least[: len(gear)], least[spacing + 1 : spacing + 1 + len(gear)]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = (gear < before) & (gear < after)
    # a cut needs its whole neighbourhood inside the text
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.flatnonzero(cut[:-1])
    inside = (place - offsets[owner[place]] >= spacing + GEAR_BYTES) & (offsets[owner[place] + 1] - place >= spacing)
    starts = np.union1d(place[inside], offsets[:-1][sizes > 0])
    ends = np.append(starts[1:], len(data))
    return starts, ends, owner[starts], SubstringHashes(BYTE_VALUES[data], powers)


def _passages(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, hashes: SubstringHashes, min_bytes: int):
    """First and last chunk, and digest, of the shortest passages from and up to each chunk.

    Those from each chunk alone could miss the end of a longer repeated run.
    """
    chunks = np.arange(len(starts))
    last = np.searchsorted(ends, starts + min_bytes)
    first = np.searchsorted(starts, ends - min_bytes, "right") - 1
    pairs = np.concatenate([np.stack([chunks, np.maximum(last, chunks)]), np.stack([np.minimum(first, chunks), chunks])], axis=1)
    pairs = pairs[:, (pairs[0] >= 0) & (pairs[1] < len(starts))]
    pairs = pairs[:, owner[pairs[0]] == owner[pairs[1]]]
    first, last = np.divmod(np.unique(pairs[0] * len(starts) + pairs[1]), len(starts))
    begin, end = starts[first], ends[last]
    return first, last, mix(hashes.between(begin, end) + (end - begin).astype(np.uint64)).view(np.int64)


def _digests(spacing: int, min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, "text"):
            if not len(data):
                continue
            starts, ends, owner, hashes = _chunks(data, offsets, spacing, powers)
            first, _, digests = _passages(starts, ends, owner, hashes, min_bytes)
            if not len(digests):
                continue
            owner = owner[first]
            order = np.lexsort((digests, owner))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner[order]) != 0) | (np.diff(digests[order]) != 0)
            first = np.flatnonzero(new)
            again = np.diff(np.append(first, len(order))) > 1
            keys = rows.column(0).to_numpy(zero_copy_only=False)[owner[order[first]]]
            yield pa.record_batch([pa.array(keys), pa.array(digests[order[first]]), pa.array(again)], names=["text_key", "digest", "again"])

    return run


def _listed(rows: pa.RecordBatch, name: str, owner: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether each passage's digest stands in its own text's list."""
    lists = rows.column(rows.schema.get_field_index(name))
    counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    texts = np.repeat(np.arange(rows.num_rows), counts)
    pair = lambda text, digest: mix(digest.view(np.uint64) + mix(text.astype(np.uint64)))
    return np.isin(pair(owner, digests), pair(texts, np.asarray(lists.flatten()).astype(np.int64)))


def _covered(first: np.ndarray, last: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` chunks lies in a chosen passage."""
    edges = np.bincount(first[chosen], minlength=n + 1) - np.bincount(last[chosen] + 1, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _removal(spacing: int, min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, "text"):
            n = rows.num_rows
            sums, left = np.zeros((3, n), np.int64), [""] * n
            if len(data):
                starts, ends, owner, hashes = _chunks(data, offsets, spacing, powers)
                first, last, digests = _passages(starts, ends, owner, hashes, min_bytes)
                kept, dropped = (_listed(rows, x, owner[first], digests) for x in ("kept", "dropped"))
                order = np.lexsort((first, digests, owner[first]))
                later = np.zeros(len(order), bool)
                later[order[1:]] = (np.diff(owner[first][order]) == 0) & (np.diff(digests[order]) == 0)
                stays = _covered(first, last, kept & ~later, len(starts))
                repeated = _covered(first, last, kept | dropped, len(starts))
                gone = repeated & ~stays
                for i, what in enumerate((np.ones(len(starts)), (ends - starts) * repeated, (ends - starts) * gone)):
                    sums[i] = np.bincount(owner, weights=what, minlength=n)
                keep = np.repeat(~gone, ends - starts)
                for i in range(n):
                    part = data[offsets[i] : offsets[i + 1]]
                    if sums[2][i]:
                        part = part[keep[offsets[i] : offsets[i + 1]]]
                    left[i] = part.tobytes().decode("utf-8", "ignore")
            yield pa.record_batch(
                [rows.column(rows.schema.get_field_index("id")), pa.array(np.diff(offsets)), *map(pa.array, sums), pa.array(left, pa.string())],
                names=["id", "n_bytes", "n_chunks", "n_repeated", "n_removed", "text"],
            )

    return run
