"""SimHash groups against direct comparison of all fingerprints."""

import random
import re

import numpy as np
import xxhash

from tillpoint.llm import near_duplicates as nd


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def brute_groups(ids, prints, radius=2):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))]


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("aeiouBCD É") for _ in range(n)) for n in (2, 30, 900, 9000)]
    texts = [None, "", " \t\n", "one", "one two", "One TWO three", "one\ttwo\nthree", *base, *base]
    long = [str(rng.random()) for _ in range(1500)]
    for i in range(25):
        changed = list(long)
        changed[i * 40] = "other"
        texts.append(" ".join(changed))
    rows = [(900 - i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    prints = [brute_print(t) for t in texts]
    groups = brute_groups([r[0] for r in rows], prints)
    want = {r[0]: (f"{p:016x}", g) for r, p, g in zip(rows, prints, groups, strict=True)}
    for limit in (nd.SHARD_LIMIT, 3):
        got = nd.near_duplicate_groups(docs, shard_limit=limit).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want and len(got) == len(rows)
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(groups))


def test_links_of_close_fingerprints(spark):
    """Chains and dense families, with shards small enough to be cut again."""
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        x = rng.getrandbits(64)
        for _ in range(60):
            x ^= 1 << rng.randrange(64)
            x ^= rng.choice((0, 1 << rng.randrange(64), 7 << rng.randrange(61)))
            prints.add(x)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    want = dict(zip(signed, brute_groups(signed, prints), strict=True))
    frame = spark.createDataFrame([(x,) for x in signed], "bits long")
    for limit in (10_000, 5):
        roots = {r.node: r.root for r in nd.connected_components(nd._links(frame, 2, limit)).collect()}
        assert {x: roots.get(x, x) for x in signed} == want


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (None, "a b c d"), (None, "lonely text here")], "doc_id long, text string")
    rows = nd.near_duplicate_groups(docs).collect()
    assert len(rows) == 5 and [r.component_id for r in rows if r.doc_id is not None] == [1, 1, 1]
    left = sorted((str(r.doc_id), r.text) for r in nd.drop_near_duplicates(docs).collect())
    assert left == [("1", "a b c d"), ("1", "x y z"), ("None", "lonely text here")]
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_without_ids_stay(spark):
    texts = ["red green blue", "one two three four", "red green blue", "quite another text", None, ""]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(5, "one two three four")], "doc_id long, text string")
    left = [(r.doc_id, r.text or "") for r in nd.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, "red green blue"), (5, "one two three four"), (None, "quite another text"), (None, "")], key=str)
