"""URL filter: host and path rules first, a character language model for the rest.

Two smoothed variable-order Markov models, one of accepted and one of rejected
URLs, score each URL. It is blocked if the difference of their log-likelihoods per
character exceeds a threshold. Counts and threshold come from all labelled URLs; for
the threshold, each is scored without its own share in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of context, at most.
ORDER = 4
#: Counts of a model. Strings share them by hash, so that its size is fixed.
SLOTS = 1 << 20
#: Weight of the next shorter context's probability, in characters seen.
PRIOR = 4.0
#: Scores per unit that the threshold tells apart.
_STEPS = 1000


def url_host(url: Column) -> Column:
    """The host in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def apply_rules(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    A rule such as ``example.net/en/`` fits the host, all its subdomains, and paths
    that start with ``/en/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        domain, _, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def filter_urls(
    pages: DataFrame, rules: dict[str, str], examples: DataFrame, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Judge every URL by the rules, or else by the models.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``. ``examples`` has
    ``url`` and ``rejected``; the models learn from every different URL of each kind.
    Without examples of both kinds, URLs that no rule
    fits are allowed. Returns one row per input row: the id, ``host``, ``path``,
    ``rule``, ``verdict`` and ``score`` (above zero: rejected by the models). URLs that
    are null or have no ``://`` have an empty host and path. Other columns are ignored.
    """
    model = fit_url_model(examples)
    rows = pages.select(F.col(id_column).alias(id_column), F.coalesce(F.col(url_column), F.lit("")).alias("__url"))
    rows = rows.withColumns({"host": url_host(F.col("__url")), "path": url_path(F.col("__url"))})
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "__verdict": verdict, "score": _scorer(model)("host", "path")})
    judged = F.coalesce("__verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return rows.select(id_column, "host", "path", "rule", judged.alias("verdict"), "score")


class Strings:
    """The strings of 1 to ``ORDER + 1`` characters that end at each character of some texts."""

    def __init__(self, texts: list[str]) -> None:
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.texts = np.repeat(np.arange(len(texts)), self.lengths)
        place = np.arange(len(codes)) - self.starts[self.texts]
        hashed = np.zeros(len(codes), np.uint64)
        self.slots, self.inside = [], []
        for size in range(ORDER + 1):
            hashed = (hashed + np.roll(codes, size) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(32)
            self.slots.append((hashed % np.uint64(SLOTS)).astype(np.int64))
            self.inside.append(place >= size)

    def counts(self) -> np.ndarray:
        return sum(np.bincount(s[i], minlength=SLOTS) for s, i in zip(self.slots, self.inside, strict=True))

    def own_counts(self) -> list[np.ndarray]:
        """How often each string's slot is counted for its own text."""
        keys = np.concatenate([np.where(i, self.texts * SLOTS + s, -1) for s, i in zip(self.slots, self.inside, strict=True)])
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        return np.split(times[which], ORDER + 1)


def _log_likelihoods(counts: np.ndarray, total: int, strings: Strings, own: list[np.ndarray] | None) -> np.ndarray:
    """Of every character, mixing the contexts from the shortest to the longest."""
    probability = np.full(len(strings.texts), 1 / 256)
    before = np.full(len(strings.texts), total)
    if own is not None:
        before = before - strings.lengths[strings.texts]
    for size, (slots, inside) in enumerate(zip(strings.slots, strings.inside, strict=True)):
        seen = counts[slots] if own is None else counts[slots] - own[size]
        mixed = (seen + PRIOR * probability) / (np.maximum(before, seen) + PRIOR)
        probability = np.where(inside, mixed, probability)
        before = np.roll(seen, 1)  # the string that ends one character earlier is the next context
    return np.log(probability)


class UrlModel:
    """Counts of accepted and of rejected URLs, and the threshold between them."""

    def __init__(self, counts: list[np.ndarray], totals: list[int]) -> None:
        self.counts, self.totals, self.threshold = counts, totals, 0.0

    def differences(self, texts: list[str], label: int | None = None) -> np.ndarray:
        """Log-likelihood per character that each text was rejected rather than accepted.

        Texts with a ``label`` are examples of that kind, and judged by the other examples.
        """
        if not texts:
            return np.zeros(0)
        strings = Strings(texts)
        own = None if label is None else strings.own_counts()
        accepted, rejected = (
            _log_likelihoods(self.counts[kind], self.totals[kind], strings, own if kind == label else None) for kind in (0, 1)
        )
        return np.add.reduceat(rejected - accepted, strings.starts) / strings.lengths - self.threshold


def best_cut(scores: list[tuple[float, int, int]]) -> float:
    """The cut with the best mean accuracy of both kinds, halfway between two scores.

    ``scores`` has (score, accepted, rejected) with the numbers of examples.
    """
    scores = sorted(scores)
    accepted, rejected = (sum(s[kind] for s in scores) for kind in (1, 2))
    right = best = 1.0
    cut = scores[0][0] - 1
    for (score, good, bad), following in zip(scores, scores[1:], strict=False):
        right += good / accepted - bad / rejected
        if right > best + 1e-9:
            best, cut = right, (score + following[0]) / 2
    return cut


def model_texts(hosts: pd.Series, paths: pd.Series) -> list[str]:
    return [f"^{host}{path}$" for host, path in zip(hosts, paths, strict=True)]


def fit_url_model(examples: DataFrame) -> UrlModel | None:
    """Count all examples, then score all of them for the threshold. Only sums leave the tasks."""
    urls = examples.select(F.col("rejected").cast("int").alias("kind"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.where("kind is not null and host <> ''").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, SLOTS), np.int64)
        totals = [0, 0]
        for batch in batches:
            for kind, rows in batch.groupby("kind"):
                strings = Strings(model_texts(rows["host"], rows["path"]))
                counts[kind] += strings.counts()
                totals[kind] += len(strings.texts)
        for kind in (0, 1):
            slots = np.flatnonzero(counts[kind])
            yield pd.DataFrame({"kind": kind, "slot": [*slots, -1], "n": [*counts[kind][slots], totals[kind]]})

    found = urls.mapInPandas(count, "kind int, slot int, n long").groupBy("kind", "slot").agg(F.sum("n").alias("n")).toArrow()
    kinds, slots, n = (found[c].to_numpy() for c in ("kind", "slot", "n"))
    counts, totals = np.zeros((2, SLOTS), np.int64), [int(n[(kinds == kind) & (slots < 0)].sum()) for kind in (0, 1)]
    if not all(totals):
        return None
    counts[kinds[slots >= 0], slots[slots >= 0]] = n[slots >= 0]
    model = UrlModel(list(counts), totals)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, rows in batch.groupby("kind"):
                scores = model.differences(model_texts(rows["host"], rows["path"]), kind)
                yield pd.DataFrame({"kind": kind, "step": np.rint(scores * _STEPS).astype(np.int64)})

    steps = urls.mapInPandas(judge, "kind int, step long").groupBy("step").agg(F.count_if(F.col("kind") == 0), F.count_if(F.col("kind") == 1))
    model.threshold = best_cut([(step / _STEPS, good, bad) for step, good, bad in steps.collect()])
    return model


def _scorer(model: UrlModel | None):
    if model is None:
        return lambda *_: F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(np.where(hosts != "", model.differences(model_texts(hosts, paths)), 0.0), dtype="float64")

    return score
