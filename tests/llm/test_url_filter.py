"""URL rules, and the models' accuracy on URLs they have not seen."""

import random

from tillpoint.llm.url_filter import filter_urls, fit_url_model

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_odd_urls(spark):
    cases = {
        "http://Example.NET/en/a?b#c": ("example.net", "/en/a", "example.net/en/", "allow"),
        "https://m.example.net/En/": ("m.example.net", "/En/", "net/", "block"),
        "x://badexample.net": ("badexample.net", "", None, "allow"),
        "x://badexample.net/": ("badexample.net", "/", "net/", "block"),
        "http://example.com/de/1#x/y": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://a.org/fr/?q=://net/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.org?x=/fr/": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = filter_urls(pages, RULES, spark.createDataFrame([], "url string, rejected boolean")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())
    assert filter_urls(pages.limit(0), {}, spark.createDataFrame([], "url string, rejected boolean")).count() == 0


def test_models_separate_unseen_urls(spark):
    rng = random.Random(6)  # invented host names
    good, bad = ("garden", "history", "science", "music", "travel", "school"), ("casino", "jackpot", "pills", "betting", "slots", "poker")
    make = lambda words: f"https://{rng.choice(words)}-{rng.choice(words)}{rng.randrange(99)}.example.com/{rng.randrange(999)}"
    examples = spark.createDataFrame([(make(good), False) for _ in range(300)] + [(make(bad), True) for _ in range(200)], "url string, rejected boolean")
    unseen = [(i, make(bad if i % 2 else good).replace("example", "other")) for i in range(200)]
    got = filter_urls(spark.createDataFrame(unseen, "page_id long, url string"), {}, examples).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in got) >= 190


def test_models_count_every_example(spark):
    urls = [(f"http://h{i}.example.com/{i}", i % 2 == 1) for i in range(10_000)]  # invented hosts
    model = fit_url_model(spark.createDataFrame(urls + urls[:50], "url string, rejected boolean"))
    characters = [sum(len(u) - len("http://") + 2 for u, bad in urls if bad == kind) for kind in (False, True)]
    assert model.totals == characters
