"""Removal of repeated long passages against a brute-force version."""

import hashlib
import random
from collections import Counter

from tillpoint.llm import repeated_spans
from tillpoint.llm.repeated_spans import remove_repeated_spans


def brute(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    noise = lambda n, letters="abcdefgh é": "".join(rng.choice(letters) for _ in range(n))
    shared, long_shared = noise(130), noise(700)
    texts = [None, "", "short", shared, noise(400) + shared + noise(80), shared[3:110], shared[:99], shared[:100]]
    texts += [noise(200) + long_shared + noise(10), long_shared[200:] + noise(300), long_shared, long_shared]
    texts += ["x" * 350, "y" * 100, "z" * 101, "ab" * 120, noise(50) + "ab" * 90, noise(900, "ab")]
    texts += [noise(60) + shared[20:] + noise(60) + shared[:115] for _ in range(6)]
    edited = list(long_shared)
    for i in range(0, 700, 130):
        edited[i] = "!"
    texts += ["".join(edited), noise(90) + long_shared[300:401], long_shared[300:401] * 2]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges string").repartition(5)
    for sent in (repeated_spans.SENT_RANGES, 0):
        monkeypatch.setattr(repeated_spans, "SENT_RANGES", sent)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_spans(docs, window=100).collect()}
        assert [got[i] for i in range(len(texts))] == brute(texts, 100)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" * 40 + "w" * 80), (1, "q" * 40 + "w" * 80), (None, None)], "doc_id long, text string")
    rows = sorted((r.n_bytes, r.n_removed) for r in remove_repeated_spans(docs, window=100).collect())
    assert rows == [(0, 0), (120, 120), (120, 120)]
    assert remove_repeated_spans(docs.limit(0), window=100).count() == 0
