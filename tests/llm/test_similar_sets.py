"""Groups of similar texts against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from tillpoint.llm import similar_sets as ss


def shingles_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(4, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute(rows):
    sets = [shingles_of(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = [min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    return sorted(((i, len(s), c) for (i, _), s, c in zip(rows, sets, least, strict=True)), key=str)


def invented(rng):
    """Families of texts that lose and change words step by step, about a shared passage."""
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A\tb c\nd", "a b c e"]
    for n in (6, 9, 12, 15, 25, 60, 300, 900):
        for _ in range(3):
            words = [f"w{rng.randrange(400)}" for _ in range(n)] + passage * (n % 2)
            for _ in range(9):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(rng.randrange(1, 2 + n // 60)):
                    at = rng.randrange(len(words))
                    words[at : at + rng.randrange(2)] = [f"x{rng.randrange(99)}"]
    return texts


def test_equals_all_pairs(spark):
    rng = random.Random(6)
    texts = invented(rng)
    rows = [(5000 - i, t) for i, t in enumerate(texts)] + [(None, texts[40]), (None, "only here and nowhere else"), (7, texts[60]), (7, "another text of that id")]
    want = brute(rows)
    assert 20 < len({c for _, _, c in want}) < len(rows) - 50
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(5)
    for block_texts in (ss.BLOCK_TEXTS, 4):
        got = ss.similar_text_groups(docs, block_texts=block_texts).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_linked_sets_share_a_part():
    """All sizes from 1 to 400, with as many differing shingles as a link allows."""
    rng = np.random.default_rng(3)
    for n in range(1, 400):
        pool = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
        for lost in {0, 3 * n // 37, 15 * n // 100}:  # replaced, or only missing
            added = lost if lost * 37 <= 3 * n else 0
            other = np.concatenate([pool[lost:n], pool[n : n + added]])
            if 100 * (n - lost) < 85 * (n + added) or (not lost and not added):
                continue
            owners, keys = ss.part_keys(np.concatenate([pool[:n], other]), np.array([n, len(other)]), 85)
            assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist())


def test_sketches_tell_unlike_sets_apart():
    """Of sets of any size that share a bucket, only those near the limit go on to be compared."""
    rng = np.random.default_rng(4)
    for n, m in ((150, 150), (500, 560), (1000, 1100), (9000, 9000), (16000, 17500)):
        pool = rng.integers(0, 2**63, 2 * m).astype(np.uint64)
        for common in (n, n * 19 // 20, n * 4 // 5):
            sets = np.concatenate([pool[:n], pool[n - common : n - common + m]])
            sketches = ss.bit_sketches(sets, np.array([n, m]))
            distance = ss.sketch_distances(pa.array(sketches[:1]), pa.array(sketches[1:]))
            assert distance[0] <= n + m - 2 * common
            linked = 100 * common >= 85 * (n + m - common)
            assert ss.may_be_similar(np.array([n]), np.array([m]), distance, 85)[0] == linked


def test_bucket_of_unlike_sets_gives_no_pairs():
    """Sets that each lost another tenth of one text have 80 % in common, too little for a link."""
    rng = np.random.default_rng(5)
    base, n = rng.integers(0, 2**63, 150).astype(np.uint64), 60
    sets = [np.concatenate([rng.permutation(base)[:135], rng.integers(0, 2**63, 15).astype(np.uint64)]) for _ in range(n)]
    sets.append(np.concatenate([sets[0][:148], rng.integers(0, 2**63, 2).astype(np.uint64)]))  # links with the first alone
    first = np.array([np.frombuffer(s, np.uint64)[: ss.FIRST_WORDS] for s in ss.bit_sketches(np.concatenate(sets), np.full(n + 1, 150))])
    own = np.arange(n + 1)
    for nearest in (False, True):
        pairs = ss.close_pairs(np.zeros(n + 1, np.int64), own, own, np.full(n + 1, 150), first, 85, nearest)
        assert [sorted(p) for p in pairs.tolist()] == [[0, n]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ss.similar_text_groups(docs).count() == 0
