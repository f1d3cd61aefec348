"""Benchmark passages inside training texts, found with suffix arrays.

Every slice of the training texts gets a suffix array over its words, ordered by
the first ``window`` words, all that a match needs. Each benchmark suffix is
binary-searched in it; neighbouring matches join into the longest verbatim ones.
The texts are never shuffled. The benchmark reaches the workers in blocks of a
fixed size, one pass of the texts for each, so it may grow too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.textbytes import BYTE_VALUES, Powers, SubstringHashes, mix, text_slices

#: Benchmark text sent to the workers at once.
BLOCK_BYTES = 16 << 20

_LETTERS = np.zeros(256, bool)
_LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_LETTERS[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MATCHES = "id {}, n_words long, first array<int>, last array<int>, items array<string>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each text that lie in a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case. A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item. Returns one row per input row: the id, ``n_words``, ``n_hit``,
    ``n_items`` (items with a passage in the text), ``items_sha256`` (of their ids,
    sorted as strings, comma-joined), ``contaminated``, ``longest_match`` (words of
    the longest stretch hit) and ``items``. Null texts have no words; items without
    words match nothing; items with the same id count once. An item without an id is
    searched like any other, but not listed or counted in ``n_items``. Other columns
    are ignored.
    """
    blocks = _blocks(benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")), window, block_bytes)
    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        *(F.expr(f"cast(array() as array<{kind}>)").alias(name) for name, kind in (("first", "int"), ("last", "int"), ("items", "string"))),
    )
    for i, block in enumerate(blocks):
        last = i == len(blocks) - 1
        found = found.mapInArrow(_search(block, keep_text=not last), _MATCHES.format(id_type) + ("" if last else ", text string"))
    return found.mapInArrow(
        _summary,
        f"id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, longest_match long, items array<string>",
    ).withColumnRenamed("id", id_column)


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The rows whose text holds no passage of the benchmark, with all their columns."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    for block in _blocks(items, window, BLOCK_BYTES):
        docs = docs.mapInArrow(_clean_rows(block, text_column), docs.schema)
    return docs


class Block:
    """Hashes of the passages of some items, by number of words, with their items."""

    def __init__(self, items: list[str | None], texts: list[str], window: int) -> None:
        data, offsets = _joined(texts)
        words, counts = word_hashes(data, offsets, Powers())
        hashes, begin = SubstringHashes(words, Powers()), np.cumsum(counts) - counts
        found: dict[int, tuple[list, list]] = {}
        for i, (item, n) in enumerate(zip(items, counts, strict=True)):
            if n:
                size = min(window, int(n))
                starts = np.arange(begin[i], begin[i] + n - size + 1)
                keys, owners = found.setdefault(size, ([], []))
                keys.append(mix(hashes.between(starts, starts + size)))
                owners.append(np.full(len(starts), i))
        self.items, self.powers = items, Powers()
        self.passages = {}
        for size, (keys, owners) in found.items():
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((owners, keys))
            unique, first = np.unique(keys[order], return_index=True)
            self.passages[size] = unique, np.append(first, len(order)), owners[order]


    def matches(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Look up all passages of each size in the suffix array of some texts' words.

        Yields the size, and each match's word, text and passage, in text order.
        """
        hashes, begin = SubstringHashes(words, self.powers), np.cumsum(counts) - counts
        for size, (keys, _, _) in self.passages.items():
            suffixes = mix(hashes.each(size))
            array = np.argsort(suffixes)
            ordered = suffixes[array]
            low, high = np.searchsorted(ordered, keys, "left"), np.searchsorted(ordered, keys, "right")
            hit = np.flatnonzero(high > low)
            times = (high - low)[hit]
            key = np.repeat(hit, times)
            at = array[np.arange(len(key)) - np.repeat(np.cumsum(times) - times, times) + low[key]]
            text = np.searchsorted(begin, at, "right") - 1
            order = np.argsort(at)
            order = order[(at + size <= begin[text] + counts[text])[order]]  # inside one text
            yield size, at[order], text[order], key[order]

    def found_items(self, size: int, keys: np.ndarray) -> set[str]:
        _, first, owners = self.passages[size]
        return {self.items[o] for k in np.unique(keys) for o in owners[first[k] : first[k + 1]]} - {None}


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[Block]:
    """The benchmark in blocks of about ``block_bytes``, each fetched by itself."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    numbered = benchmark.where("text is not null").withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n)))
    out = []
    for i in range(n):
        rows = numbered.where(F.col("block") == i).select("item", "text").distinct().collect()
        out.append(Block([r.item for r in rows], [r.text for r in rows], window))
    return out


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])]).astype(np.int64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in text order, and the number of words per text."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _LETTERS[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:][np.diff(offsets) > 0]  # a text's edge is a word's edge
    starts[filled] = inside[filled]
    ends[filled - 1] = inside[filled - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = mix(SubstringHashes(BYTE_VALUES[data], powers).between(starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _search(block: Block, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, "text"):
            words, counts = word_hashes(data, offsets, powers)
            begin = np.cumsum(counts) - counts
            old = {name: rows.column(rows.schema.get_field_index(name)).to_pylist() for name in ("first", "last", "items")}
            for size, at, text, key in block.matches(words, counts):
                for i, (a, b) in _runs(text):
                    place = at[a:b] - begin[i]  # ascending
                    gaps = np.flatnonzero(np.diff(place) > size)
                    old["first"][i] = old["first"][i] + place[np.append(0, gaps + 1)].tolist()
                    old["last"][i] = old["last"][i] + (place[np.append(gaps, -1)] + size - 1).tolist()
                    old["items"][i] = sorted(block.found_items(size, key[a:b]).union(old["items"][i]))
            columns = {
                "id": rows.column(rows.schema.get_field_index("id")),
                "n_words": pa.array(counts.astype(np.int64)),
                "first": pa.array(old["first"], pa.list_(pa.int32())),
                "last": pa.array(old["last"], pa.list_(pa.int32())),
                "items": pa.array(old["items"], pa.list_(pa.string())),
            }
            if keep_text:
                columns["text"] = rows.column(rows.schema.get_field_index("text"))
            yield pa.record_batch(columns)

    return run


def _clean_rows(block: Block, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, text_column):
            clean = np.ones(rows.num_rows, bool)
            for _, _, text, _ in block.matches(*word_hashes(data, offsets, powers)):
                clean[text] = False
            yield rows.filter(pa.array(clean))

    return run


def _runs(values: np.ndarray) -> Iterator[tuple[int, tuple[int, int]]]:
    """Each value of a sorted array with the bounds of its run."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]]) if len(values) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(values[a]), (int(a), int(b))


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the matches of all blocks and word counts into the figures per text."""
    for rows in batches:
        column = lambda name: rows.column(rows.schema.get_field_index(name))
        hit, longest = [], []
        for firsts, lasts in zip(column("first").to_pylist(), column("last").to_pylist(), strict=True):
            total = most = 0
            begin, end = 0, -1
            for first, last in sorted(zip(firsts, lasts, strict=True)):
                if first > end + 1:
                    total, begin = total + end - begin + 1, first
                end = max(end, last)
                most = max(most, end - begin + 1)
            hit.append(total + end - begin + 1)
            longest.append(most)
        items = column("items").to_pylist()
        yield pa.record_batch(
            {
                "id": column("id"),
                "n_words": column("n_words"),
                "n_hit": pa.array(hit, pa.int64()),
                "n_items": pa.array([len(x) for x in items], pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items]),
                "contaminated": pa.array([x > 0 for x in hit]),
                "longest_match": pa.array(longest, pa.int64()),
                "items": column("items"),
            }
        )
