"""Exact removal of long passages that occur more than once in a corpus.

Suffixes are ordered only as deep as the threshold, most significant digit
first. The digits of a ``window``-byte string are

1. its anchor: the 32-byte piece with the smallest hash, leftmost on ties;
2. the bytes shared by a short run of neighbouring strings with that anchor;
3. the whole string.

Equal strings have equal digits at equal places, so each pass only carries on
groups with more than one different member, and the groups of equal strings left
by the last pass are exactly the repeated ones. Neighbouring strings travel as
one range while they agree, so a pass handles far fewer rows than bytes, and
copies are counted before they are shuffled, so no group is gathered in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import durable, written
from tillpoint.llm.textbytes import BYTE_VALUES, Powers, SubstringHashes, mix, text_slices

ANCHOR_BYTES = 32
#: Neighbouring strings that the second digit compares together.
RUN = 48
#: Ranges, of some 40 bytes each, up to which they are sent to all workers.
SENT_RANGES = 1_000_000

_RANGES = "common long, whole long, text_key long, start int, last int, anchor int"
_RANGE_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("common", "whole", "text_key")] + [(n, pa.int32()) for n in ("start", "last", "anchor")]
)


def remove_repeated_spans(docs: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string found elsewhere too.

    Texts count as UTF-8 bytes; strings never cross texts, may overlap, and are
    judged on the input. Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (remaining bytes)
    and ``kept_sha256``. A null text counts as empty, a null id stays null, and
    rows repeated verbatim are copies of each other. Other columns are ignored.
    """
    if window < ANCHOR_BYTES + 1:
        raise ValueError(f"window must exceed {ANCHOR_BYTES} bytes")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("id", "text")
    )
    ranges = written(texts.select("text_key", "text").mapInArrow(_anchor_ranges(window), _RANGES), "ranges")
    repeated, open_ranges = _settle(ranges)
    for run in (RUN, 1):
        ranges = written(_with_ranges(texts, open_ranges, "inner").mapInArrow(_split_ranges(window, run), _RANGES), "ranges")
        found, open_ranges = _settle(ranges)
        repeated = repeated.unionByName(found)
    return (
        _with_ranges(texts, repeated, "left")
        .mapInArrow(
            _removal(window),
            "id {}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string".format(
                docs.schema[id_column].dataType.simpleString()
            ),
        )
        .withColumnRenamed("id", id_column)
    )


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges found again as a whole, and one of each kind that needs another pass."""
    kinds = ranges.groupBy("common", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "last", "anchor")).alias("one")
    )
    mixed = kinds.groupBy("common").agg(F.count("*").alias("kinds")).where("kinds > 1").select("common")
    # stored, so that a kind with very many copies can be split between tasks when it is joined
    found = durable(kinds.where("copies > 1").select("common", "whole"))
    again = ranges.join(found, ["common", "whole"], "left_semi")
    return again.select("text_key", "start", "last", "anchor"), kinds.join(mixed, "common", "left_semi").select("one.*")


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Texts with their ranges. Few enough ranges go to the texts; otherwise both are shuffled.

    A text has at most one range for each of its bytes, so the lists are bounded by it.
    """
    ranges = written(ranges, "ranges-of-texts")
    lists = ranges.groupBy("text_key").agg(F.collect_list(F.struct("start", "last", "anchor")).alias("ranges"))
    return texts.join(F.broadcast(lists) if ranges.count() <= SENT_RANGES else lists, "text_key", how)


def _range_batch(common, whole, text_key, start, last, anchor) -> pa.RecordBatch:
    longs = [x.astype(np.uint64).view(np.int64) for x in (common, whole)] + [text_key]
    return pa.record_batch([pa.array(x) for x in longs] + [pa.array(x.astype(np.int32)) for x in (start, last, anchor)], schema=_RANGE_SCHEMA)


def _anchor_ranges(window: int):
    """First digit: ranges of neighbouring strings that have the same anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, "text"):
            if len(data) < window:
                continue
            hashes = SubstringHashes(BYTE_VALUES[data], powers)
            pieces = mix(hashes.each(ANCHOR_BYTES))
            high = np.uint64(0xFFFFFFFF00000000)
            least = _sliding_min((pieces & high) | np.arange(len(pieces), dtype=np.uint64), window - ANCHOR_BYTES + 1)
            anchors = (least & ~high).astype(np.int64)
            text_of = np.repeat(np.arange(rows.num_rows), np.maximum(np.diff(offsets) - window + 1, 0))
            if not len(text_of):
                continue
            lengths = np.bincount(text_of, minlength=rows.num_rows)
            starts = np.arange(len(text_of)) + (offsets[:-1] - np.cumsum(lengths) + lengths)[text_of]
            at = anchors[starts]
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            final = np.append(first[1:], len(at)) - 1
            start, last, anchor, owner = starts[first], starts[final], at[first], text_of[first]
            base = offsets[owner]
            whole = mix(hashes.between(start, last + window) + (anchor - start).astype(np.uint64))
            keys = rows.column(0).to_numpy(zero_copy_only=False)[owner]
            yield _range_batch(pieces[anchor], whole, keys, start - base, last - base, anchor - base)

    return run


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _listed(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The row, start, last and anchor of every listed range, as flat arrays."""
    lists = rows.column(rows.schema.get_field_index("ranges"))
    counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = lists.flatten()
    return np.repeat(np.arange(rows.num_rows), counts), *(
        np.asarray(flat.field(i)).astype(np.int64) for i in range(3)
    )


def _split_ranges(window: int, run_length: int):
    """Next digit: cut ranges at fixed distances from the anchor and hash the parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows, data, offsets in text_slices(batches, "text"):
            owner, start, last, anchor = _listed(rows)
            lowest, highest = (anchor - last) // run_length, (anchor - start) // run_length
            parts = highest - lowest + 1
            part = np.repeat(np.arange(len(parts)), parts)
            place = lowest[part] + np.arange(len(part)) - (np.cumsum(parts) - parts)[part]
            owner, anchor = owner[part], anchor[part]
            # the strings of a part, some of which may not fit into this text
            final = anchor - place * run_length
            first = final - run_length + 1
            size = np.diff(offsets)[owner]
            start, last = np.maximum(first, 0), np.minimum(final, size - window)
            hashes = SubstringHashes(BYTE_VALUES[data], powers)
            base = offsets[owner]
            common = mix(hashes.between(base + final, base + first + window) + place.astype(np.uint64))
            bounds = (start - first) * run_length + (final - last)
            if run_length == 1:  # the common bytes are the whole string
                whole = np.zeros(len(common), np.uint64)
            else:
                whole = mix(hashes.between(base + start, base + last + window) + bounds.astype(np.uint64))
            keys = rows.column(rows.schema.get_field_index("text_key")).to_numpy(zero_copy_only=False)[owner]
            yield _range_batch(common, whole, keys, start, last, anchor)

    return run


def _removal(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            owner, start, last, _ = _listed(rows)
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, offsets[owner] + start, 1)
            np.add.at(edges, offsets[owner] + last + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            totals = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            begins[inner] = gone[inner]
            spans = np.concatenate([[0], np.cumsum(begins)])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch(
                [
                    rows.column(rows.schema.get_field_index("id")),
                    pa.array(np.diff(offsets)),
                    pa.array(totals[offsets[1:]] - totals[offsets[:-1]]),
                    pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                ],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return run
