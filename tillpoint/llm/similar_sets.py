"""Groups of texts with nearly the same shingles, found by parity sketches.

A text's distinct shingles are dealt to parts by their hash, and a part's sketch is the
XOR of its hashes. Each shingle that only one of two texts has changes one part, so two
texts with at most d such shingles agree in at least one of d + 1 parts. Similar texts
have similar sizes: within a band of sizes d has a fixed bound, and so has the number of
parts. Texts that share a part meet in a bucket.

Pairs are judged by sketches of one bit per hash class, whose Hamming distance never exceeds
the number of differing shingles, and what passes by the shingles themselves. Longer texts have
wider sketches, so that few pairs pass that are not similar. Only groups are
wanted, so most pairs need no look: first each text is compared with the one that it meets most
often as the least of a bucket. Buckets whose texts then belong to one group are done. In the
others, each text is compared with the closest one of another group, and at last with all that
are still of other groups. Buckets of the same texts count as one.
A crowded bucket is dealt to blocks, and each two of them meet in a task of their own. No link
is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.graph import connected_components
from tillpoint.llm.storage import durable, written
from tillpoint.llm.textbytes import BYTE_VALUES, Powers, SubstringHashes, mix, text_slices

#: Texts of a bucket that are compared in one block.
BLOCK_TEXTS = 4000
#: Pairs of a bucket that are looked at together.
PAIRS_AT_ONCE = 1 << 16
#: 64-bit words of the shortest sketch, which is also the part of each sketch that meets in buckets.
FIRST_WORDS = 16
#: Keys of compared texts up to which they are sent to all workers rather than shuffled.
SENT_KEYS = 1_000_000

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def similar_text_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    percent: int = 85,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Group texts linked by steps of ``percent`` Jaccard similarity of shingles or more.

    Words are runs without ASCII white space, A-Z in lower case; a text of fewer than
    ``shingle_words`` is one shingle. Returns one row per input row: the id, ``n_shingles``
    (different ones) and ``component_id``, the smallest id of the group, null if none has
    one. A null text and one without words have no shingles and stay alone. Rows that repeat
    an id are grouped each by its own text. Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("text_key", F.xxhash64("id", "text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    sets = written(
        texts.mapInArrow(_describe(shingle_words, percent), f"id {id_type}, text_key long, set_key long, n long, sketch binary, parts array<long>"), "sets"
    )
    met = written(_shared(sets.select(F.explode("parts").alias("part"), "set_key")), "shared-parts")
    known = written(_known_sets(sets, met), "known-sets")
    compare = lambda pairs: _similar(pairs, known, texts, shingle_words, percent)
    links = compare(_likely_pairs(met, known, percent))
    roots = connected_components(links)
    for nearest in (True, False):
        more = compare(_unsettled_pairs(met, known, roots, percent, block_texts, nearest))
        if not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)
    roots = roots.withColumnRenamed("node", "set_key")
    least = sets.where("n > 0").groupBy("set_key").agg(F.min("id").alias("least_id"))
    rooted = least.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = durable(rooted.select("set_key", "root").join(groups, "root").select("set_key", "component_id"))
    return (
        sets.select("id", "set_key", "n")
        .join(members, "set_key", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
    )


# Shingles and parts -----------------------------------------------------------------


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, ascending, and their number per text."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _SOLID[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:][np.diff(offsets) > 0]  # a text's edge is a word's edge
    starts[filled] = inside[filled]
    ends[filled - 1] = inside[filled - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    words = mix(SubstringHashes(BYTE_VALUES[data], powers).between(starts, ends) + (ends - starts).astype(np.uint64))
    counts = np.diff(np.searchsorted(starts, offsets))
    lengths = np.minimum(counts, size)
    shingles = np.where(counts > 0, counts - lengths + 1, 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(text)) + (np.cumsum(counts) - counts - np.cumsum(shingles) + shingles)[text]
    hashes = mix(SubstringHashes(words, powers).between(first, first + lengths[text]) + lengths[text].astype(np.uint64))
    for a, b in pairwise(np.concatenate([[0], np.cumsum(shingles)]).tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(counts))


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Least sizes of the bands, and how many shingles linked sets of a band may not share."""
    lows = [1, 2]
    while lows[-2] <= largest:
        lows.append(max(lows[-1] + 1, lows[-1] * 17 // 10, -(-lows[-1] * 100 // percent)))
    tops = np.array(lows[1:]) - 1
    return np.array(lows[:-1]), 2 * tops * (100 - percent) // (100 + percent)


def part_keys(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and the set that each belongs to.

    Linked sets that are not equal share at least one key. A set has keys in its own band,
    and in the next if a set there can be similar. Sets that leave all but d parts empty
    could agree in empty ones alone, so these share one more key.
    """
    lows, differing = size_bands(percent, int(counts.max(initial=0)))
    own = np.searchsorted(lows, counts, "right") - 1
    owners, keys = [], []
    for step in (0, 1):
        band = own + step
        reach = (counts > 0) & (band < len(lows))
        band = np.where(reach, band, 0)
        reach &= (100 * counts >= percent * lows[band]) & (differing[band] > 0)
        d = np.where(reach, differing[band], 0)
        parts = np.where(reach, d + 2 + d // 8, 0)
        begin = np.cumsum(parts) - parts
        sets = np.repeat(np.arange(len(counts)), np.where(reach, counts, 0))
        dealt = hashes[np.repeat(reach, counts)]
        place = begin[sets] + (mix(dealt + np.uint64(1)) % np.maximum(parts, 1).astype(np.uint64)[sets]).astype(np.int64)
        sketch = np.zeros(parts.sum(), np.uint64)
        np.bitwise_xor.at(sketch, place, dealt)
        owner = np.repeat(np.arange(len(counts)), parts)
        name = ((np.arange(len(owner)) - begin[owner] + 1) << 16) + band[owner]
        filled = sketch != 0
        sparse = np.flatnonzero(reach & (np.bincount(owner[filled], minlength=len(counts)) <= d))
        owners += [owner[filled], sparse]
        keys += [mix(sketch[filled] ^ mix(name[filled])), mix(mix(band[sparse] + (1 << 50)))]
    return np.concatenate(owners), np.concatenate(keys)


def _lists(owners: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    order = np.argsort(owners, kind="stable")
    bounds = np.searchsorted(owners[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(values[order].view(np.int64)))


def _set_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; zero for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(0)).view(np.int64)


def bit_sketches(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A row of bits per set, each of which its shingles of one hash class flip in turn.

    A sketch has at least two bits a shingle. It starts with the sketch of half its width,
    followed by the second half of its own bits, so that sketches of any two widths compare.
    """
    words = FIRST_WORDS << np.ceil(np.log2(np.maximum(counts / (32 * FIRST_WORDS), 1))).astype(np.int64)
    begin = np.cumsum(words) - words
    bit = hashes % np.repeat(64 * words, counts).astype(np.uint64)
    flat = np.zeros(words.sum(), np.uint64)
    np.bitwise_xor.at(flat, np.repeat(begin, counts) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    sketches = []
    for first, width in zip(begin.tolist(), words.tolist(), strict=True):
        sketch = flat[first : first + width]
        while width > FIRST_WORDS:
            width //= 2
            sketch[:width] ^= sketch[width : 2 * width]
        sketches.append(sketch.tobytes())
    return sketches


def sketch_distances(sketches: pa.Array, others: pa.Array) -> np.ndarray:
    """Differing bits of each two sketches, at the width of the narrower one."""
    pairs = list(zip(sketches.to_pylist(), others.to_pylist(), strict=True))
    widths = np.array([min(len(a), len(b)) for a, b in pairs], np.int64)
    distances = np.zeros(len(pairs), np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        a, b = (np.frombuffer(b"".join(pairs[i][side][:width] for i in rows.tolist()), np.uint64).reshape(len(rows), -1) for side in (0, 1))
        differing, words = a ^ b, FIRST_WORDS
        while words < width // 8:
            differing[:, :words] ^= differing[:, words : 2 * words]
            words *= 2
        distances[rows] = np.bitwise_count(differing).sum(axis=1, dtype=np.int64)
    return distances


def _describe(size: int, percent: int):
    """Each text's set. Its sketch and parts are given once per task, whatever the copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), set()
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, counts = distinct_shingles(data, offsets, size, powers)
            keys = _set_keys(hashes, counts)
            new = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if key not in seen:
                    seen.add(key)
                    new[i] = True
            owners, parts = part_keys(hashes[np.repeat(new, counts)], np.where(new, counts, 0), percent)
            sketches = [s if fresh else None for s, fresh in zip(bit_sketches(hashes, counts), new.tolist(), strict=True)]
            names = [rows.column(rows.schema.get_field_index(n)) for n in ("id", "text_key")]
            yield pa.record_batch(
                [*names, pa.array(keys), pa.array(counts), pa.array(sketches, pa.binary()), _lists(owners, parts, len(keys))],
                names=["id", "text_key", "set_key", "n", "sketch", "parts"],
            )

    return run


# Buckets ------------------------------------------------------------------------------


def _shared(parts: DataFrame) -> DataFrame:
    """The parts that different sets have in common, with each set and the least of them."""
    return parts.repartition("part").sortWithinPartitions("part", "set_key").mapInArrow(_meetings, "part long, set_key long, pivot long")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by part and set, without holding a part's rows at once."""
    last_part = last_set = pivot = None
    told = False  # whether the pivot of the open part has been listed
    for rows in batches:
        if not rows.num_rows:
            continue
        part, own = (np.asarray(rows.column(rows.schema.get_field_index(n))) for n in ("part", "set_key"))
        begins = np.append(part[0] != last_part or pivot is None, part[1:] != part[:-1])
        copies = ~begins & np.append(own[0] == last_set, own[1:] == own[:-1])
        group = np.cumsum(begins)
        pivots = np.concatenate([[pivot or 0], own[begins]])
        later = np.flatnonzero(~begins & ~copies)
        opened = np.unique(group[later])
        if told:
            opened = opened[opened > 0]
        names = np.concatenate([[part[0]], part[begins]])
        if len(later):
            yield pa.record_batch(
                {
                    "part": np.concatenate([names[opened], part[later]]),
                    "set_key": np.concatenate([pivots[opened], own[later]]),
                    "pivot": np.concatenate([pivots[opened], pivots[group[later]]]),
                }
            )
        told = bool((group[later] == group[-1]).any()) or (told and group[-1] == 0)
        last_part, last_set, pivot = part[-1], own[-1], int(pivots[group[-1]])


def _known_sets(sets: DataFrame, met: DataFrame) -> DataFrame:
    """Size, sketch and one text of every set that met another, if possible a text that no other row repeats."""
    alive = sets.select("set_key", "text_key", "n", "sketch").join(met.select("set_key").distinct(), "set_key", "left_semi")
    texts = alive.groupBy("set_key", "text_key").agg(F.count("*").alias("copies"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    least = texts.groupBy("set_key").agg(F.min(F.struct("copies", "text_key")).alias("text"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    return least.select("set_key", "text.*", "n", "sketch")


def _likely_pairs(met: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Each set with the one that is the least of most of its buckets, if their sketches are close."""
    counted = met.where("set_key <> pivot").groupBy("set_key", "pivot").count()
    pairs = counted.groupBy(F.col("set_key").alias("a")).agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    return _plausible_pairs(pairs, known, percent)


def _plausible_pairs(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sketches are close enough."""
    side = lambda name: known.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_plausible(percent), "a long, b long")


def _plausible(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            column = lambda name: rows.column(rows.schema.get_field_index(name))
            n, m = np.asarray(column("n_a")), np.asarray(column("n_b"))
            near = may_be_similar(n, m, sketch_distances(column("sketch_a"), column("sketch_b")), percent)
            yield pa.record_batch({name: column(name) for name in ("a", "b")}).filter(pa.array(near))

    return run


def may_be_similar(n: np.ndarray, m: np.ndarray, distance: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles can be similar at the distance of their sketches."""
    return (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (distance * (100 + percent) <= (n + m) * (100 - percent))


def _similar(pairs: DataFrame, known: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that share enough shingles."""
    pairs = durable(pairs)
    named = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_key")
    chosen = durable(known.join(named, "set_key", "left_semi").select("text_key", "copies"))
    found = texts.join(F.broadcast(chosen) if chosen.count() <= SENT_KEYS else chosen, "text_key")
    found = written(found.select("text", "copies").mapInArrow(_list_shingles(size), "set_key long, copies long, shingles array<long>"), "shingles")
    shingles = found.where("copies = 1").union(found.where("copies > 1").dropDuplicates(["set_key"])).drop("copies")
    side = lambda name: shingles.select(F.col("set_key").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - common
    return durable(pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * either).select("a", "b"))


def _list_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), set()
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, counts = distinct_shingles(data, offsets, size, powers)
            keys = _set_keys(hashes, counts)
            new = [not (key in seen or seen.add(key)) for key in keys.tolist()]
            lists = _lists(np.repeat(np.arange(len(counts)), counts), hashes, len(counts))
            copies = rows.column(rows.schema.get_field_index("copies"))
            yield pa.record_batch([pa.array(keys), copies, lists], names=["set_key", "copies", "shingles"]).filter(pa.array(new))

    return run


def _unsettled_pairs(met: DataFrame, known: DataFrame, roots: DataFrame, percent: int, block_texts: int, nearest: bool) -> DataFrame:
    """Pairs that share a part, belong to different groups so far and have close sketches.

    With ``nearest``, at most one for each set of a bucket.
    """
    grouped = met.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select("part", "set_key", F.coalesce("root", "set_key").alias("root"))
    members = F.bit_xor(F.xxhash64("set_key")).alias("members")
    buckets = grouped.groupBy("part").agg(F.count("*").alias("n"), members, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    buckets = buckets.groupBy("members", "n").agg(F.min("part").alias("part"))  # one of those with the same texts
    buckets = durable(buckets.select("part", F.ceil(F.col("n") / block_texts).alias("blocks")))
    dealt = (
        grouped.join(buckets, "part")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "block", "root", "set_key")
    )
    # the start of a sketch settles most pairs, so only that travels with every row
    start = F.substring("sketch", 1, 8 * FIRST_WORDS).alias("sketch")
    sketched = dealt.join(known.select("set_key", "n", start), "set_key")
    columns = ("meeting", "block", "root", "set_key", "n", "sketch")
    met_again = sketched.select(*columns).repartition("meeting").sortWithinPartitions("meeting")
    return _plausible_pairs(met_again.mapInArrow(_close_pairs(percent, nearest), "a long, b long").distinct(), known, percent)


def _close_pairs(percent: int, nearest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            pairs = close_pairs(*bucket, percent, nearest)
            if len(pairs):
                yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks, groups, sets, sizes and sketches of each meeting, from rows sorted by it."""
    meeting, held = None, []
    for rows in batches:
        if not rows.num_rows:
            continue
        names, *columns = (np.asarray(rows.column(rows.schema.get_field_index(c))) for c in ("meeting", "block", "root", "set_key", "n"))
        sketches = rows.column(rows.schema.get_field_index("sketch")).to_pylist()
        columns.append(np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, FIRST_WORDS))
        edges = np.append(np.flatnonzero(np.append(True, names[1:] != names[:-1])), len(names)).tolist()
        for a, b in pairwise(edges):
            if held and names[a] != meeting:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held = []
            meeting = names[a]
            held.append([c[a:b] for c in columns])
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def close_pairs(
    block: np.ndarray, root: np.ndarray, own: np.ndarray, n: np.ndarray, sketches: np.ndarray, percent: int, nearest: bool = False
) -> np.ndarray:
    """Pairs of sets of different groups that may be similar, judged by size and sketch.

    Where two blocks meet, only pairs across them count. The largest group comes last, so
    that its sets are never compared among themselves. With ``nearest``, each set is paired
    with the closest later one alone.
    """
    _, group, sizes = np.unique(root, return_inverse=True, return_counts=True)
    order = np.lexsort((group, sizes[group]))
    block, group, own, n, sketches = block[order], group[order], own[order], n[order].astype(np.int64), sketches[order]
    across = block.min() != block.max()
    out = [np.empty((0, 2), np.int64)]
    end, step = len(own) - int(sizes.max()), max(1, PAIRS_AT_ONCE // len(own))
    for begin in range(0, end, step):
        a = np.arange(begin, min(begin + step, end))[:, None]
        b = np.arange(begin + 1, len(own))
        open_ = (b > a) & (group[b] != group[a]) & may_be_similar(n[a], n[b], np.int64(0), percent)
        if across:
            open_ &= block[b] != block[a]
        a, b = np.nonzero(open_)
        a, b = a + begin, b + begin + 1
        distance = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        near = may_be_similar(n[a], n[b], distance, percent)
        a, b, distance = a[near], b[near], distance[near]
        if nearest:
            order = np.lexsort((distance / (n[a] + n[b]), a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            a, b = a[first], b[first]
        out.append(np.stack([own[a], own[b]], axis=1))
    return np.concatenate(out)
