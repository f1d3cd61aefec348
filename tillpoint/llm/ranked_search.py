"""Ranked lexical search of all texts for a table of queries.

Every batch of texts is a small inverted index over the queries' terms, with the exact
contribution of each term to each text. A query first adds up its short posting lists
term by term. The sums then act as one more list with a known greatest value, and all
lists are read together text by text: as soon as the best texts so far are good enough,
only lists that can still lift a text among them propose texts, and the others are
skipped to where those texts stand. The queries reach the workers in blocks of a fixed
size, with one pass over the texts for each.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.benchmark_overlap import word_hashes
from tillpoint.llm.storage import durable
from tillpoint.llm.textbytes import Powers, text_slices
from tillpoint.session import scratch_path

#: Query text sent to the workers at once.
BLOCK_BYTES = 8 << 20
#: Texts that are scored together.
RANGE = 2048
#: A posting list is short if it holds at most one in so many texts.
SHORT_SHARE = 32


def search_texts(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``most`` best texts for every query: its id, ``rank``, the text's id, ``score``.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
    N texts have terms, L in all; a term in df of them weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A text with n terms, tf of them this one,
    adds ``weight * (10^9 * tf div (1000 * tf + 8m))``, where ``m = 10 + 90 * n * N div L``,
    once per different term of the query. Equal scores go by ascending id, missing ids last.

    Texts and queries without terms, or null, neither find nor are found. A query row that
    repeats another's id is a query of its own; rows that repeat a text are each listed.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = queries.select(F.col(query_column).alias("query_id"), F.col(query_text_column).alias("text")).where("text is not null")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    numbered = wanted.withColumn("block", F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)))
    found = [_search_block(texts, numbered.where(F.col("block") == i).drop("block"), most) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("query_id").alias(query_column), "rank", F.col("id").alias(id_column), "score"
    )


def _search_block(texts: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    spark = texts.sparkSession
    rows = queries.collect()
    terms, wanted = _query_terms([r.text for r in rows])
    path = scratch_path(spark, "term-counts")
    id_type = texts.schema["id"].dataType.simpleString()
    vocabulary = spark.sparkContext.broadcast(terms)
    texts.mapInArrow(_count_terms(vocabulary), f"id {id_type}, length int, terms array<int>, counts array<int>").write.parquet(path)
    index = spark.read.parquet(path)
    n, total = index.agg(F.count("*"), F.sum("length")).first()
    spread = dict(map(tuple, index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))  # at most one row per term
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * spread.get(t, 0) + 1))) for t in range(len(terms))]
    search = spark.sparkContext.broadcast(Search(wanted, np.array(weights, np.int64), n, total or 1, most))
    hits = index.mapInArrow(_find_best(search), f"query int, id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    named = spark.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], f"query int, query_id {queries.schema['query_id'].dataType.simpleString()}")
    return durable(best.join(F.broadcast(named), "query").drop("query"))


class Search(NamedTuple):
    """What the workers need to know of the queries and of all texts."""

    queries: list[np.ndarray]
    weights: np.ndarray
    n_texts: int
    n_terms: int
    most: int


def _query_terms(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all different terms, sorted, and the places of each text's terms there."""
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in raw])]).astype(np.int64)
    hashes, counts = word_hashes(np.frombuffer(b"".join(raw), np.uint8), offsets, Powers())
    terms, place = np.unique(hashes, return_inverse=True)
    return terms, [np.unique(x) for x in np.split(place, np.cumsum(counts)[:-1])] if raw else []


def _count_terms(vocabulary):
    """The number of terms of each text that has any, and how often it holds each wanted one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, wanted = Powers(), vocabulary.value
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, lengths = word_hashes(data, offsets, powers)
            text = np.repeat(np.arange(len(lengths)), lengths)
            place = np.searchsorted(wanted, hashes)
            known = np.flatnonzero(place < len(wanted))
            known = known[wanted[place[known]] == hashes[known]]
            pairs, counts = np.unique(text[known] * max(1, len(wanted)) + place[known], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(lengths) + 1) * max(1, len(wanted))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % max(1, len(wanted)), counts)]
            batch = pa.record_batch(
                [rows.column(rows.schema.get_field_index("id")), pa.array(lengths.astype(np.int32)), *lists], names=["id", "length", "terms", "counts"]
            )
            yield batch.filter(pa.array(lengths > 0))

    return run


class Postings(NamedTuple):
    """Texts in ascending order, what each gains, and the most that any gains."""

    texts: np.ndarray
    gains: np.ndarray
    bound: int


def _find_best(search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_texts, n_terms, most = search.value
        best: list[list[tuple]] = [[] for _ in queries]
        id_type = None
        for rows in batches:
            ids = rows.column(rows.schema.get_field_index("id"))
            id_type = ids.type
            rows = rows.take(pc.sort_indices(ids, null_placement="at_end"))
            ids, length, terms, counts = (rows.column(rows.schema.get_field_index(n)) for n in ("id", "length", "terms", "counts"))
            lists = _index(np.asarray(length), terms, counts, weights, n_texts, n_terms)
            for i, own in enumerate(queries):
                floor = best[i][-1][0] if len(best[i]) == most else 1
                hits = best_texts([lists[t] for t in own.tolist() if t in lists], rows.num_rows, most, floor)
                if hits:
                    named = [(score, ids[text].as_py()) for text, score in hits]
                    best[i] = sorted(best[i] + named, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[:most]
        if id_type is not None:
            flat = [(i, id_, score) for i, own in enumerate(best) for score, id_ in own]
            kinds = (pa.int32(), id_type, pa.int64())
            yield pa.record_batch([pa.array([hit[j] for hit in flat], kind) for j, kind in enumerate(kinds)], names=["query", "id", "score"])

    return run


def _index(length: np.ndarray, terms: pa.Array, counts: pa.Array, weights: np.ndarray, n_texts: int, n_terms: int) -> dict[int, Postings]:
    """The posting list of every term that some of these texts hold."""
    text = np.repeat(np.arange(len(length)), terms.value_lengths().to_numpy(zero_copy_only=False))
    term, count = np.asarray(terms.flatten()), np.asarray(counts.flatten()).astype(np.int64)
    spread = 10 + 90 * length.astype(np.int64) * n_texts // n_terms
    gains = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * spread[text]))
    order = np.argsort(term, kind="stable")
    term, text, gains = term[order], text[order], gains[order]
    edges = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term)).tolist()
    return {int(term[a]): Postings(text[a:b], gains[a:b], int(gains[a:b].max())) for a, b in zip(edges[:-1], edges[1:], strict=True)}


def best_texts(lists: list[Postings], n: int, most: int, floor: int) -> list[tuple[int, int]]:
    """The best of ``n`` texts and their scores, none below ``floor``, best and first ones first."""
    sums = np.zeros(n, np.int64)
    long = []
    for own in lists:
        if len(own.texts) * SHORT_SHARE <= n:
            sums[own.texts] += own.gains
        else:
            long.append(own)
    summed = np.flatnonzero(sums)
    if len(summed):
        long.append(Postings(summed, sums[summed], int(sums.max())))
    long.sort(key=lambda own: own.bound)
    reach = np.cumsum([own.bound for own in long])  # by the lists up to here, alone
    best: list[tuple[int, int]] = []  # a heap of (score, -text)
    for begin in range(0, n, RANGE):
        skipped = int(np.searchsorted(reach, floor))  # texts found only there stay below the floor
        if skipped == len(long):
            break
        scores = np.zeros(min(RANGE, n - begin), np.int64)
        for own in long[skipped:]:
            a, b = np.searchsorted(own.texts, (begin, begin + RANGE))
            scores[own.texts[a:b] - begin] += own.gains[a:b]
        texts = np.flatnonzero(scores)
        scores, texts = scores[texts], texts + begin
        for i in range(skipped - 1, -1, -1):
            open_ = scores + reach[i] >= floor
            scores, texts = scores[open_], texts[open_]
            if not len(texts):
                break
            place = np.minimum(np.searchsorted(long[i].texts, texts), len(long[i].texts) - 1)
            scores = scores + np.where(long[i].texts[place] == texts, long[i].gains[place], 0)
        good = np.flatnonzero(scores >= floor)
        for i in good[np.lexsort((texts[good], -scores[good]))][:most].tolist():
            heapq.heappush(best, (int(scores[i]), -int(texts[i])))
            if len(best) > most:
                heapq.heappop(best)
        if len(best) == most:
            floor = max(floor, best[0][0])
    return [(-text, score) for score, text in sorted(best, reverse=True)]
