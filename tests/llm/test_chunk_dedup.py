"""Content-defined chunks: rolling hash, stability and kept passages."""

import random

import numpy as np

from tillpoint.llm.chunk_dedup import drop_repeated_chunks, gear_hashes
from tillpoint.llm.textbytes import BYTE_VALUES


def test_gear_hash_rolls():
    texts = [b"", b"ab", b"the quick brown fox jumps over the lazy dog" * 3, b"x"]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    want = []
    for text in texts:
        h = 0
        for byte in text:
            h = (2 * h + int(BYTE_VALUES[byte] & np.uint64(0xFFFFFFFF))) % 2**32
            want.append(h)
    assert gear_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist() == want


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdefghiklmnoprstuvé") for _ in range(rng.randint(2, 8))) for _ in range(n))
    passage, line = words(60), "All rights reserved."
    texts = {i: f"{words(80)} {passage} {words(rng.randint(1, 90))} {line}" for i in range(8)}
    texts |= {20 + i: f"{words(150)} {line}" for i in range(8)} | {40: None, 41: "", 42: "short", 43: f"{passage} {words(9)} {passage}"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, digest string").repartition(3)
    got = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert got.keys() == texts.keys()
    middle = passage[100:-100]
    assert sum((r.text or "").count(middle) for r in got.values()) == 1
    for i in [*range(8), 43]:
        assert got[i].n_repeated > 0.4 * len(passage)
    for i in [*range(20, 28), 40, 41, 42]:
        assert got[i].text == (texts[i] or "") and got[i].n_repeated == got[i].n_removed == 0
    assert drop_repeated_chunks(docs.limit(0)).count() == 0


def test_copies_keep_one_text(spark):
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3500))
    docs = spark.createDataFrame([(i, text) for i in range(5)] + [(9, text)] * 2, "doc_id long, text string")
    rows = drop_repeated_chunks(docs).collect()
    assert len(rows) == 7 and sorted({len(r.text) for r in rows})[-1] == len(text)
    assert all(r.n_repeated == len(text) for r in rows)


def test_passages_keep_a_whole_copy(spark):
    """Parts of a passage that occur alone elsewhere neither take its copy nor lose their place."""
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(rng.randint(2, 8))) for _ in range(n))
    passage = words(100)
    parts = [passage[i : i + 90] for i in range(0, len(passage) - 90, 15)]
    texts = {i: f"{words(40)} {passage} {words(40)}" for i in range(3)} | {10 + i: f"{words(30)} {part} {words(30)}" for i, part in enumerate(parts)}
    # unlike the passage, this text is made of short parts that occur in different texts
    texts[99] = " ".join(part[:85] + words(1) for part in parts[::6])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert sum(got[i].text.count(passage[60:-60]) for i in range(3)) == 1
    # overlapping passages at an edge may each keep a copy, a passage's length at most
    assert sum(got[i].n_removed > len(passage) - 250 for i in range(3)) == 2
    assert all(got[i].text == texts[i] and got[i].n_repeated == 0 for i in texts if i >= 10)
