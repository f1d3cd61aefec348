"""Benchmark passages in texts against a brute-force search."""

import hashlib
import random
import re

from tillpoint.llm.benchmark_overlap import benchmark_overlap, drop_benchmark_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        parts = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in parts:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_brute_force(spark):
    rng = random.Random(1)
    text = lambda n, k=300: " ".join(rng.choice(("w%d", "W%d,", "é%d.", "-%d\n")) % rng.randrange(k) for _ in range(n))
    items = [(i, text(rng.randint(12, 40))) for i in range(20)] + [(31, "Two words"), (32, "!!"), (33, None), (34, ""), (35, text(30, 2)), (3, text(15)), (7, None)]
    docs = [text(60) + " " + rng.choice(items)[1].upper() + "; " + text(20) for _ in range(0)]
    full = [t for _, t in items if t and len(t) > 3]
    docs = [text(40) + "; " + rng.choice(full).upper() + " / " + text(20) for _ in range(25)] + [text(200, 2), None, "", "...", "two", "words two words!", "Two", "words"]
    docs += [" ".join(full[0].split()[:9]), " ".join(full[0].split()[:10]), " ".join(full[0].split()[1:11]), full[1], full[1] * 3]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, items int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 500):
        rows = benchmark_overlap(frame, bench, block_bytes=block_bytes).collect()
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}
        assert got == {i: brute(t, items, 10) for i, t in enumerate(docs)} and len(rows) == len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in benchmark_overlap(docs, bench).collect()] == [False] * 3
    assert benchmark_overlap(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def test_items_without_id_are_searched(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so {passage} it is"), (2, "nothing of that"), (3, "short one")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, passage), (4, "short one"), (None, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_overlap(docs, bench).collect()}
    assert [(rows[i].n_hit, rows[i].contaminated, rows[i]["items"]) for i in (1, 2, 3)] == [(12, True, []), (0, False, []), (2, True, ["4"])]
    assert [r.doc_id for r in drop_benchmark_passages(docs, bench).collect()] == [2]
