"""The Hilbert curve and the shards cut from it."""

import itertools
import zlib
from collections import Counter

import numpy as np

from tillpoint.llm.curve_shards import curve_shards, hilbert_index, write_shards


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_even_shards(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 13), ("en", "de", None)[i % 3], f"s{i % 7}", i % 13) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(7)
    assigned = curve_shards(docs, ["lang", "source", "n_chars"])
    got = assigned.collect()
    assert sorted(r.doc_id for r in got) == list(range(1003))
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(16) for i in range(counts[s])]
    for r in got:
        data = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    # a reader of one source skips most shards
    assert sum(len({r.shard for r in got if r.doc_id % 7 == s}) for s in range(7)) < 7 * 10
    write_shards(docs, assigned, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 1003 and back.select("shard").distinct().count() == 16


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", 2), (1, "a", 2), (None, None, None)], "doc_id long, text string, n long")
    assert sorted(r.slot for r in curve_shards(docs, ["n"]).collect()) == [0, 0, 0]
    assert curve_shards(docs.limit(0), ["n"]).count() == 0
