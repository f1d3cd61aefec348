"""Ranked search against scoring every text for every query."""

import math
import random
import re
from collections import Counter

from tillpoint.llm import ranked_search as rs


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, most):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(x[2] for x in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c, length in counted:
            m = 10 + 90 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if t in c)
            if score:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(("w%d", "W%d,", "é%d.", "-%d\n")) % int(rng.paretovariate(0.7) % 400)
    docs = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(20)] + [(2000, None), (2001, ""), (2002, "..."), (None, docs[3][1]), (2003, "w1 " * 4000)]
    queries = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(30)]
    queries += [(40, docs[3][1]), (41, None), (42, "?"), (43, "unheard of"), (None, "w1"), (5, "w1 w2")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = brute(docs, queries, 10)
    for block_bytes in (rs.BLOCK_BYTES, 700):
        got = rs.search_texts(frame, asked, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_skipping_loses_nothing():
    """Lists of all lengths, many ties, and a floor from earlier texts."""
    import numpy as np

    rng = np.random.default_rng(7)
    n = 3 * rs.RANGE + 5
    for floor in (1, 900, 10**9):
        for _ in range(15):
            lists, full = [], np.zeros(n, np.int64)
            for size in rng.integers(1, n, 6).tolist() + [3, 40]:
                texts = np.sort(rng.choice(n, size, replace=False))
                gains = rng.integers(1, rng.integers(2, 500), size)
                lists.append(rs.Postings(texts, gains, int(gains.max())))
                full[texts] += gains
            order = np.lexsort((np.arange(n), -full))[:7]
            assert rs.best_texts(lists, n, 7, floor) == [(int(i), int(full[i])) for i in order if full[i] >= floor]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = docs.toDF("item_id", "text")
    assert rs.search_texts(docs.limit(0), asked).count() == 0
    assert rs.search_texts(docs, asked.limit(0)).count() == 0
