"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree on some blocks of bits, so those that
share two of four 16-bit blocks meet in a shard. Each shard's distinct fingerprints
form a BK-tree, whose children are keyed by their Hamming distance to the parent;
a search follows only edges within the radius. The tree lives in the task that
holds the shard, since trees of a growing corpus have no size to broadcast safely.
A shard above a limit is cut again by its remaining 32 bits, which bounds every
tree to 65,536 fingerprints without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.graph import connected_components
from tillpoint.llm.storage import durable
from tillpoint.llm.textbytes import text_slices

#: Distinct fingerprints from which a shard is cut again.
SHARD_LIMIT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_limit: int = SHARD_LIMIT,
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``radius`` bits at most.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group (null ids count only if there
    is no other). A text without words, or null, has the fingerprint zero. Rows that
    repeat an id each keep their own fingerprint. Other columns are ignored.
    """
    prints, groups = _grouped(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), shingle_words, radius, shard_limit)
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each group, with all its columns.

    It is the one with the smallest id, null ids last, and of several texts with that id
    the one with the smallest hash. Ids may be missing or repeat: no group is lost.
    """
    text, identity = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column)
    keyed = docs.withColumn("__key", F.concat_ws(":", F.md5(text), identity.cast("string")))
    rank = F.struct(identity.isNull().alias("missing"), identity.alias("id"), F.col("__key").alias("key"))
    _, groups = _grouped(keyed.select(rank.alias("id"), text.alias("text")), shingle_words, radius, SHARD_LIMIT)
    kept = groups.select(F.col("component_id.key").alias("__key")).distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def _grouped(texts: DataFrame, shingle_words: int, radius: int, shard_limit: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint ``bits`` of every id, and the least id of every fingerprint's group."""
    if not 0 <= radius <= 2:
        raise ValueError("shards by two of four blocks find at most two differing bits")
    id_type = texts.schema["id"].dataType.simpleString()
    # written once: several later steps read the fingerprints, none the texts
    prints = durable(texts.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, bits long"))
    distinct = prints.groupBy("bits").agg(F.min("id").alias("least_id"))
    roots = connected_components(_links(distinct.select("bits"), radius, shard_limit)).withColumnRenamed("node", "bits")
    groups = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints, groups.select("bits", "root").join(least, "root").select("bits", "component_id")


def _fingerprints(shingle_words: int):
    """Bits that over half of the shingles' hashes have set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, counts = [], np.zeros(rows.num_rows, np.int64)
            for i in range(rows.num_rows):
                words = data[offsets[i] : offsets[i + 1]].tobytes().lower().split()
                if not words:
                    continue
                text = b" ".join(words)
                size = min(shingle_words, len(words))
                ends = np.cumsum([len(w) + 1 for w in words])
                starts = [0, *ends[: len(words) - size].tolist()]
                own = [digest(text[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
                hashes += own
                counts[i] = len(own)
            yield pa.record_batch(
                [rows.column(rows.schema.get_field_index("id")), pa.array(majority_bits(np.array(hashes, np.uint64), counts).view(np.int64))],
                names=["id", "bits"],
            )

    return run


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that over half of them have set.

    Eight bits of a hash, one in each byte, are added up at once; no byte overflows
    within 255 hashes.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    blocks = -(-counts[filled] // 255)
    begin = np.cumsum(counts[filled]) - counts[filled]
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(begin - first * 255, blocks) + np.arange(blocks.sum()) * 255
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = np.add.reduceat(sums, first) * 2 > counts[filled][:, None]
        for byte in range(8):
            out[filled] |= most[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def _links(distinct: DataFrame, radius: int, shard_limit: int) -> DataFrame:
    """Edges that join all fingerprints within the radius, few enough to span them."""
    shards = distinct.selectExpr("bits", f"posexplode({_shard_keys()}) as (pair, key)")
    large = shards.groupBy("key").count().where(F.col("count") > shard_limit).select("key")
    finer = shards.join(large, "key", "left_semi").selectExpr("bits", f"explode({_finer_keys()}) as key")
    return (
        shards.join(large, "key", "left_anti")
        .select("key", "bits")
        .union(finer.select("key", "bits"))
        .repartition("key")
        .sortWithinPartitions("key", "bits")
        .mapInArrow(_tree_links(radius), "a long, b long")
    )


def _block(width: int, place: int) -> str:
    return f"shiftrightunsigned(bits, {width * place}) & {(1 << width) - 1}"


def _shard_keys() -> str:
    """One key for each pair of 16-bit blocks: a hash of which pair, and what they hold."""
    pairs = enumerate(combinations(range(4), 2))
    return "array({})".format(", ".join(f"xxhash64({n}, {_block(16, i)}, {_block(16, j)})" for n, (i, j) in pairs))


def _finer_keys() -> str:
    """Cut a shard by pairs of the four 8-bit blocks outside its own two."""
    cases = []
    for n, pair in enumerate(combinations(range(4), 2)):
        outside = [2 * place + half for place in range(4) if place not in pair for half in (0, 1)]
        keys = (f"xxhash64(key, {i}, {j}, {_block(8, i)}, {_block(8, j)})" for i, j in combinations(outside, 2))
        cases.append(f"when {n} then array({', '.join(keys)})")
    return f"case pair {' '.join(cases)} end"


def _tree_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _whole_groups(batches):
            links = span_tree(shard, radius)
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[int]]:
    """The fingerprints of every shard that has at least two, from rows sorted by key."""
    key, held = None, []
    for rows in batches:
        keys, bits = (np.asarray(rows.column(i)) for i in range(2))
        if not len(keys):
            continue
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        if keys[0] == key:
            held += bits[: edges[1]].tolist()
            edges = edges[1:]
        if len(edges) == 1:
            continue
        if len(held) > 1:
            yield held
        sizes = np.diff(edges)
        for i in np.flatnonzero(sizes[:-1] > 1):
            yield bits[edges[i] : edges[i + 1]].tolist()
        key, held = keys[-1], bits[edges[-2] :].tolist()
    if len(held) > 1:
        yield held


def span_tree(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links between fingerprints within the radius, without those that close a circle."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = above.get(above[x], above[x])
            x = above[x]
        return x

    mask = (1 << 64) - 1
    tree: dict[int, dict[int, int]] = {}
    links = []
    root = prints[0]
    tree[root] = {}
    for x in prints[1:]:
        if x in tree:
            continue
        open_nodes = [root]
        while open_nodes:
            node = open_nodes.pop()
            distance = ((node ^ x) & mask).bit_count()
            if distance <= radius and (a := top(node)) != (b := top(x)):
                above[b] = a
                links.append((node, x))
            open_nodes += [child for d, child in tree[node].items() if -radius <= d - distance <= radius]
        node = root
        while (d := ((node ^ x) & mask).bit_count()) in tree[node]:
            node = tree[node][d]
        tree[node][d] = x
        tree[x] = {}
    return links
