"""Packed pieces against the tokenizer's own output."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillpoint.llm.packing import WordTokenizer, pack_sequences


def test_pieces_hold_every_token_once(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "  \n", "Hello, World!! it's", "é\x1cx y ΣΑΣ ΑΣ. <|endoftext|>a", "x y"] + [f"word{i} the of " * (i * 7 % 90) for i in range(120)]
    texts += ["lorem ipsum, dolor " * 2000, "lorem ipsum, dolor " * 2000]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(7, texts[7], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(6)
    pieces = pack_sequences(docs, path, length=256, open_sequences=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p["offset"], p["length"]))
    assert by_doc.keys() == set(range(len(texts)))
    for i, own in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        copies = 2 if i == 7 else 1
        assert sum(p["length"] for p in own) == copies * len(ids)
        at = sorted({(p.start, p["length"]) for p in own})
        assert [a for a, _ in at] == [0, *np.cumsum([n for _, n in at])[:-1]]
        for p in own:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p["length"]].tobytes())
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 256
    tokens = sum(p["length"] for p in pieces)
    assert tokens > 0.95 * 256 * len(by_sequence)
    assert pack_sequences(docs.limit(0), path).count() == 0


def test_ids_equal_the_tokenizers():
    """Pieces of words, apostrophes, special tokens, controls and letters of other scripts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    own, tokenizer = WordTokenizer(definition), Tokenizer.from_str(definition)
    assert own._split
    rng = random.Random(2)
    signs = ["a", "B", "the", "7", "42", "'", "'s", "'LL", ",", "...", "(", "_", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\x7f", "\u0301", "\u0338", "É", "ß", "Σ", "\u00a0", "»", "²", "字", " ", "\n", "\t "]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(12))) for _ in range(3000)]
    raw = [t.encode() for t in texts]
    ids, bounds = own.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
