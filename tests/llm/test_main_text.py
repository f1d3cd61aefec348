"""Main text of small invented pages."""

import random
import time

from tillpoint.llm.main_text import best_region, extract_main_text, learn_weights, main_text
from tillpoint.llm.sampling import hashed_sample

WEIGHTS = {"": 1.0, "p": -0.5, "a": -2.0, "*": -1.0}
BODY = "<h1>A &amp; B</h1><p>First <b>bold\n  text</b> here.<br><p>Second&nbsp;one<p></p> &lt;last&gt; words"


def test_best_region():
    assert best_region([-1, 2, -1, 3, -5, 3, 1]) == (1, 4)
    assert best_region([-1, -2]) == best_region([]) == (0, 0)
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randrange(9))]
        sums = [sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1)]
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max(sums)


def test_only_the_article():
    want = "A & B\n\nFirst bold text here.\n\nSecond one\n\n<last> words"
    around = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Site name</header><nav><ul><li><a href='/x'>x</a></ul></nav>"
              "<!-- <p>no</p> --><div class='ad'>Buy <div>now</div> this</div>", "<section id=comments><p>I liked it a lot, thank you so much for it</p></section><footer>&copy; us</footer></body></html>")
    for tag in ("article", "main", "div"):
        inner = BODY.replace("<p>Second", "<aside>Also read this</aside><form>Mail: <input></form><p>Second")
        assert main_text(f"{around[0]}<{tag}>{inner}</{tag}>{around[1]}", WEIGHTS) == want
    assert main_text(f"<div class=cookie-notice>We use cookies<article>{BODY}", WEIGHTS) == want
    assert main_text(None, WEIGHTS) == main_text("<p></p>", WEIGHTS) == main_text("<nav>a b c</nav>", WEIGHTS) == ""
    assert main_text("plain text", WEIGHTS) == "plain text"


def test_names_of_wrappers_hide_no_article():
    want = "A & B\n\nFirst bold text here.\n\nSecond one\n\n<last> words"
    menu = "<nav><a href='/x'>x</a></nav>"
    for start, end in (
        ("<article class='post comments-open'>", "</article>"),
        ("<main class='widget'>", "</main>"),
        ("<div class='has-sidebar'>", "</div>"),
        ("<div class='widget'>", "</div>"),
        ("<form id=page>", "</form>"),
        ("<article><ul><li class='share'>Tell a friend</ul>", "</article>"),
        ("<article><ul><li class='share'>Tell a friend<li></ul>", "</article>"),
    ):
        assert main_text(f"<body>{menu}{start}{BODY}{end}<footer>us</footer></body>", WEIGHTS) == want, start
    replies = "<div class='comments'>" + "<p>I liked it a lot, thank you so much</p>" * 9 + "</div>"
    assert main_text(f"<body><div>{BODY}</div>{replies}</body>", WEIGHTS) == want


def test_every_page_has_a_row(spark):
    rows = [(1, "u", f"<body><nav>a b</nav><article>{BODY}</article>", "t"), (2, None, None, "t"), (2, None, "", "t"), (3, "v", "<p>" + "long text " * 30000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.url) for r in got] == [(r[0], r[1]) for r in rows]
    assert [r.n_chars for r in got] == [len(r.text) for r in got] and got[3].n_chars == 299999 and got[1].text == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def page(i: int, named: bool) -> tuple[str, str]:
    """An invented page and its main text; its parts have telling names, or are all ``div``."""
    rng = random.Random(i)
    words = lambda n: " ".join(rng.choice(("tea", "cup", "milk", "bean")) for _ in range(n))
    blocks = [words(rng.randrange(4, 30)) for _ in range(5)]
    menu = "".join(f"<li><a href=/{j}>{words(1)}</a></li>" for j in range(6))
    nav, article, footer = ("nav", "article", "footer") if named else ("div", "div", "div")
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    return f"<body><{nav}><ul>{menu}</ul></{nav}><div>{words(7)}</div><{article}>{body}</{article}><{footer}>{words(6)}</{footer}></body>", "\n\n".join(blocks)


def test_learned_weights_find_articles_without_names(spark):
    weights = learn_weights(spark.createDataFrame([(page(i, True)[0],) for i in range(40)], "html string"))
    for i in range(100, 140):
        for named in (True, False):
            source, want = page(i, named)
            assert main_text(source, weights) == want
        assert main_text(source, {"": 0.001, "*": -50.0}) != want  # the weights decide


def test_broken_pages_take_linear_time():
    tags = ("<script ", "a < b <b ", "<a x='", "<div>", "<b><p></i>", "<div class=comments>x ", "<i></b>")
    for source in (*(tag * (1_000_000 // len(tag)) for tag in tags), "<div>" * 90_000 + "</p>" * 90_000):
        begin = time.monotonic()
        main_text(source, WEIGHTS)
        assert time.monotonic() - begin < 30


def test_sample_is_bounded_and_skips_copies(spark):
    rows = [(f"text {i}",) for i in range(3000)] + [("copy",)] * 3000 + [(None,)]
    texts = spark.createDataFrame(rows, "text string").repartition(5)
    few = [r.text for r in hashed_sample(texts, "text", 100, "few").collect()]
    assert len(few) == len(set(few)) == 100 and None not in few
    assert hashed_sample(texts, "text", 5000, "all").count() == 3001
    assert hashed_sample(texts.limit(0), "text", 10, "none").count() == 0
