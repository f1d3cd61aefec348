"""Plain spans against Python's patterns, and looser ones judged by the trees.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

from tillpoint.llm.personal_data import count_examples, find_personal_data, redact_personal_data


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}


def test_plain_spans_equal_patterns(spark):
    rng = random.Random(12)
    pieces = ["a.b@c.de", "x@y", "x@y..z", "@", "é@b.co", "a@b.c-d@e.f", "1.2.3.4.5", "0255.1.2.3", "256.1.1.1", "12.34.56.78.90.12.34.56", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "0000000000000", "+1 (434) 555-2368", "+49 1", "+12345678901234567", "+1.2.3.4.5.6.7.8.9", " ", "\n", "é😀", "text", "7", "-", "."]
    texts = [None, "", *("".join(rng.choice(pieces) + rng.choice(("", " ")) for _ in range(rng.choice((3, 12, 200)))) for _ in range(150))]
    texts += ["a@b.co " * 5000, "9" * 50000, "a" * 100000, "1 " * 50000, "x@" + "y." * 30000 + "z"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(4)
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute(texts[r.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, spans in want.items() for a, b in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, want.values())), repr(texts[r.doc_id])[:300]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) <= {*r.spans.split(","), ""}


def test_looser_formats_and_redaction(spark):
    rng = random.Random(3)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    people = [f"my phone is +1 ({number(3)}) {number(3)}-{number(4)} or write to me{i}@mail.example.com today" for i in range(150)]
    other = [f"see version {number(1)}.{number(1)} item A{number(5)} of token x{number(7)}b on page {number(2)}" for _ in range(150)]
    texts = [*people, *other, "call (434) 555-2368 now", "write jo [at] mail.example [dot] com", None, "v1.2 of 2024"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert rows[300].spans == "phone:5:19" and rows[301].spans == "email:6:36"
    assert sum(rows[i].n_added for i in range(300)) == 0
    clean = {r.doc_id: r for r in redact_personal_data(docs).collect()}
    assert clean[0].text == "my phone is [PHONE] or write to [EMAIL] today" and clean[0].found == "x"
    assert clean[300].text == "call [PHONE] now" and clean[301].text == "write [EMAIL]" and clean[302].text is None
    assert all(clean[i].text == texts[i] for i in [*range(150, 300), 303])
    assert redact_personal_data(docs.limit(0)).count() == find_personal_data(docs.limit(0)).count() == 0


def test_national_numbers_among_dates_and_orders(spark):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    people = [f"my phone is +{rng.choice(('49', '33', '44'))} {number(2)} {number(rng.choice((6, 7)))} or write to me{i}@mail.example.com" for i in range(150)]
    other = [f"on 2024-0{number(1)}-1{number(1)} or 1{number(1)}.0{number(1)}.2023 came order {number(8)} paid by {number(4)} {number(4)} {number(4)} {number(3)}" for _ in range(150)]
    found = ["call 030 1234567 now", "mobile 06 12 34 56 78", "write jo at mail dot example dot com"]
    texts = [*people, *other, *found]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [rows[300 + i].spans for i in range(3)] == ["phone:5:16", "phone:7:21", "email:6:36"]
    assert sum(rows[i].n_added for i in range(300)) == 0


def test_trees_learn_from_the_spans_of_all_texts(spark):
    texts = [f"text{i} by someone{i}@mail.example.com" for i in range(5000)]
    examples = count_examples(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    # other numbers: each first word, and the 4990 in them that have two digits or more
    assert {label: sum(e.spans for e in examples if e.label == label) for label in (0.0, 1.0)} == {0.0: 9990, 1.0: 5000}
    assert len(examples) < 100
