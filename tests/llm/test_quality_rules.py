"""Counts of the quality rules against plain Python, and their verdicts."""

import random
import re
from collections import Counter

from tillpoint.llm.quality_rules import quality_rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_counts_equal_brute_force(spark):
    rng = random.Random(9)
    prose = lambda n, k: " ".join(rng.choice("ab é|#\n\t\x0b\x1c z")[:1] + str(rng.randrange(k)) + rng.choice(("", "\n", " ")) for _ in range(n))
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a", " a b c\n a b c\n a b c", "x\r\nx\r\n"]
    texts += [prose(n, k) for n in (5, 60, 300) for k in (2, 5, 40)] + ["same words again " * 4000, prose(20000, 50)]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = quality_rules(docs).collect()
    assert len(rows) == len(texts) and rows[0].words == "w"
    for r in rows:
        assert tuple(r.rules)[:6] == brute(r.text), repr((r.text or "")[:60])
        assert not (r.rules.kept and r.rules.base_failed)


def test_lines_and_verdicts(spark):
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choice("aeiklmnorst") for _ in range(5)) for _ in range(n))
    clean = f"{words(60)}.\n{words(12)}?\nAll rights reserved."
    menu = " | ".join(words(1) for _ in range(80))
    texts = [clean, f"{clean}\nHome | News | Sport | Contact\nWe use cookies to improve this site.", menu, f"{words(5)}.\n" + "!! ".join(words(80).upper().split()), f"{words(30)}. " + words(60).replace(" ", "*** ")]
    got = quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.rules.kept for r in got] == [True, True, False, False, False]
    assert got[0].rules.clean_text == got[1].rules.clean_text == clean
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
