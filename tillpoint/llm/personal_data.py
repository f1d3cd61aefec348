"""Personal data in texts: exact formats, and boosted trees for looser ones.

Spans in the plain formats of e-mail addresses, IPv4 addresses, card and phone
numbers always count. Further generators propose spans in looser formats; boosted
trees judge them by format and context, and a calibrated threshold selects them. The
trees are fitted on the corpus itself: its plain spans, phone numbers also as they are
written within their country, against its other numbers, such as dates, order numbers
and spans that fail a plain format's test. Everything on the texts runs as built-in
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Features count up to this number, so that the spans of any corpus fall into few kinds.
_MOST = 31
#: Lengths summed at once when places are counted.
_BLOCK = 64


@dataclass(frozen=True)
class Format:
    """A pattern of one kind; a match counts if ``valid`` holds for it."""

    kind: str
    pattern: str
    hint: str  # a text without this pattern has no match
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _always(value: Column) -> Column:
    return F.lit(True)


# The quantifiers give nothing back and matches start only where a run starts, or the
# last match ended: that finds the same spans in time proportional to the text.
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PLAIN = (
    Format("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", _always),
    Format("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Format("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _card),
    Format("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
)
_AT = r"(?: ?[(\[{](?:at|AT)[)\]}] ?)"
_DOT = r"(?: ?[(\[{](?:dot|DOT)[)\]}] ?)"
_SPOKEN_AT, _SPOKEN_DOT = " (?:at|AT) ", " (?:dot|DOT) "
_HOST = "[A-Za-z0-9-]++"
_WIDE = r"(?:[./_]| {2}| - )"
#: Digits with up to two separators between them.
_NUMBER = r"\(?[0-9](?:[ ()./-]{0,2}[0-9])++"


def _national(value: Column) -> Column:
    return F.length(_digits(value)).between(7, 12) & ~value.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]")


#: Generators of looser spans, none of which overlaps a plain one.
LOOSE = (
    Format(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++(?:{_AT}{_HOST}(?:(?:\.|{_DOT}|{_SPOKEN_DOT}){_HOST})++|{_SPOKEN_AT}{_HOST}(?:{_SPOKEN_DOT}{_HOST})++)",
        rf"{_AT}|{_SPOKEN_DOT}",
        _always,
    ),
    Format("card", rf"(?<![0-9./_])[0-9]{{4}}(?:(?:{_WIDE}[0-9]{{4}}){{3}}|{_WIDE}[0-9]{{6}}{_WIDE}[0-9]{{5}})(?![./_]?[0-9])", rf"[0-9]{{4}}{_WIDE}[0-9]{{4}}", _card),
    Format("phone", rf"(?<![0-9+][ ()./-]{{0,2}})(?<![A-Za-z_%@.-]){_NUMBER}(?![A-Za-z_%+@]|[.-][A-Za-z])", "[0-9][0-9 ()./-]{5}", _national),
)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the personal data of every text.

    Returns one row per input row: the id; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the plain spans of each kind; ``base_sha256`` of these, written as
    ``kind:start:end`` by kind and start, comma-joined; ``spans``, written alike, with
    those that the trees add; and ``n_added``. Places count code points, ends are
    exclusive. A null text counts as empty. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    accept = fit_trees(texts)
    found = _with_spans(texts, accept)
    plain = {f.kind: F.col(f"plain_{f.kind}") for f in PLAIN}
    every = {k: F.array_sort(F.concat(plain[k], F.col(f"loose_{k}"))) if k != "ip" else plain[k] for k in KINDS}
    return found.select(
        F.col("id").alias(id_column),
        *(F.size(plain[k]).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_written(plain), 256).alias("base_sha256"),
        _written(every).alias("spans"),
        sum((F.size(f"loose_{f.kind}") for f in LOOSE), F.lit(0)).cast("long").alias("n_added"),
    )


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace personal data by its kind, such as ``[PHONE]``; all columns stay.

    Where spans of two kinds overlap, the first kind's is replaced and the rest is
    searched again. A null text stays null.
    """
    accept = fit_trees(docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_column).alias("text"))
    for form in (*PLAIN, *LOOSE):
        if form in LOOSE and accept is None:
            continue
        rows = rows.select("row", "text", _matches(F.col("text"), form).alias("found"))
        marked = F.array_join(F.zip_with(F.split("text", form.pattern), "found", _marked(form, accept)), "")
        rows = rows.select("row", F.when(F.size("found") > 0, marked).otherwise(F.col("text")).alias("text"))
    return rows.select(*(F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))


def _test(form: Format, accept) -> Callable[[Column, Column], Column]:
    """Whether a match counts, from its value and the text before it."""
    if form in PLAIN:
        return lambda value, before: form.valid(value)
    return lambda value, before: form.valid(value) & accept(value, before)


def _marked(form: Format, accept) -> Callable[[Column, Column], Column]:
    test = _test(form, accept)
    return lambda gap, value: F.concat(gap, F.when(value.isNull(), "").when(test(value, gap), f"[{form.kind.upper()}]").otherwise(value))


def _valid_spans(form: Format, accept, spans: Column) -> Column:
    test = _test(form, accept)
    return F.filter(spans, lambda s: test(s["value"], s["before"]))


def _matches(text: Column, form: Format) -> Column:
    """All matches, valid or not; texts without the hint are not searched."""
    none = F.array().cast("array<string>")
    return F.when(text.rlike(form.hint), F.regexp_extract_all(text, F.lit(form.pattern), 0)).otherwise(none)


def _with_spans(texts: DataFrame, accept) -> DataFrame:
    forms = [(f, f"plain_{f.kind}") for f in PLAIN] + [(f, f"loose_{f.kind}") for f in LOOSE]
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    searched = [x for x in forms if accept is not None or x[0] not in LOOSE]
    rows = texts.select("id", "text", *(_matches(F.col("text"), form).alias(f"found_{name}") for form, name in searched))
    columns = []
    for form, name in forms:
        if (form, name) not in searched:
            columns.append(none.alias(name))
            continue
        spans = _places(F.split("text", form.pattern), F.col(f"found_{name}"))
        plain = F.transform(_valid_spans(form, accept, spans), lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end")))
        columns.append(F.when(F.size(f"found_{name}") > 0, plain).otherwise(none).alias(name))
    return rows.select("id", *columns)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def _places(gaps: Column, found: Column) -> Column:
    """Each match with its start and the gap before it, from the lengths up to there.

    Sums of whole blocks keep the work in proportion for texts with many matches.
    """

    def placed(gaps: Column, sizes: Column, blocks: Column) -> Column:
        def place(value: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            before = _sum(F.slice(blocks, F.lit(1), block)) + _sum(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK))
            gap = F.get(gaps, i)
            return F.struct((before + F.length(gap)).alias("start"), value.alias("value"), gap.alias("before"))

        return F.transform(found, place)

    sizes = lambda gaps: F.transform(found, lambda value, i: (F.length(value) + F.length(F.get(gaps, i))).cast("long"))
    blocks = lambda sizes: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(sizes) / _BLOCK).cast("int")), lambda b: _sum(F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK)))
    )
    return _let(gaps, lambda g: _let(sizes(g), lambda s: _let(blocks(s), lambda b: placed(g, s, b))))


def _written(spans: dict[str, Column]) -> Column:
    written = lambda kind: F.transform(spans[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(written, KINDS)), ",")


#: Words near which a number is likely to be somebody's.
_CUES = "phone|tel|call|fax|mobil|card|visa|mail|contact"
_YEAR = "(?:19|20)[0-9]{2}"
_DATES = rf"^(?:{_YEAR}([./-])[0-9]{{1,2}}\1[0-9]{{1,2}}|[0-9]{{1,2}}([./-])[0-9]{{1,2}}\2(?:{_YEAR}|[0-9]{{2}})|{_YEAR}[ /-]{{1,2}}{_YEAR})(?![0-9])"


def _features(value: Column, before: Column) -> dict[str, Column]:
    """Format and context of a span, written as its plain format would be."""
    value = F.regexp_replace(F.regexp_replace(value, f"{_AT}|{_SPOKEN_AT}", "@"), f"{_DOT}|{_SPOKEN_DOT}", ".")
    digits = F.length(_digits(value))
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    near = F.lower(F.right(before, F.lit(24)))
    features = {
        "digits": digits,
        "letters": count("[A-Za-z]"),
        "separators": count("[ ()-]"),
        "dots": count(r"\."),
        "ats": count("@"),
        "others": count(r"[^A-Za-z0-9 ().@-]"),
        "glued": near.rlike(r"[^ \t-\r]$"),
        "named": near.rlike(_CUES),
        "numbered": near.rlike("order|invoice|version|isbn|page|no\\.|#|id:? *$"),
        "area_code": value.rlike(r"^(?:0|\([0-9]+\))"),
        "dated": value.rlike(_DATES),
    }
    return {name: F.least(column.cast("int"), F.lit(_MOST)).cast("double") for name, column in features.items()}


def _labelled_spans(texts: DataFrame) -> DataFrame:
    """All spans that the trees learn from, as ``s`` (value, text before it) with their ``label``."""

    def places(form: Format) -> Column:
        none = F.array().cast("array<struct<start:bigint,value:string,before:string>>")
        return F.when(F.col("text").rlike(form.hint), _valid_spans(form, None, _places(F.split("text", form.pattern), _matches(F.col("text"), form)))).otherwise(none)

    def national(s: Column) -> Column:
        local = F.regexp_replace(F.regexp_replace(s["value"], r"^\+1[ .-]*", ""), r"^\+(?:7|[2-9][0-9])[ .-]*(?:\(0\) ?)?", "0")
        return F.struct(s["start"].alias("start"), local.alias("value"), s["before"].alias("before"))

    plain = texts.select(*(places(form).alias(form.kind) for form in PLAIN))
    personal = plain.select(F.explode(F.concat(*(f.kind for f in PLAIN), F.transform("phone", national))).alias("s"), F.lit(1.0).alias("label"))
    rest = texts.select("text")
    for form in PLAIN:
        found = rest.select("text", _matches(F.col("text"), form).alias("found"))
        without = lambda gap, value: F.concat(gap, F.when(value.isNull(), "").when(form.valid(value), " ").otherwise(value))
        blanked = F.array_join(F.zip_with(F.split("text", form.pattern), "found", without), "")
        rest = found.select(F.when(F.size("found") > 0, blanked).otherwise(F.col("text")).alias("text"))
    word = r"(?<![^ \t-\r])[^0-9 \t-\r]*+[0-9][^ \t-\r]*+"  # with a digit
    others = F.concat(*(_places(F.split("text", x), F.regexp_extract_all("text", F.lit(x), 0)) for x in (word, rf"\+?{_NUMBER}")))
    others = rest.where(F.col("text").rlike("[0-9]")).select(F.explode(others).alias("s"), F.lit(0.0).alias("label"))
    return personal.union(others.where(~F.lower(F.right("s.before", F.lit(24))).rlike(_CUES)))


def count_examples(texts: DataFrame) -> DataFrame:
    """How many spans of all texts share their features, their label, and the part held out."""
    features = _features(F.col("s.value"), F.col("s.before"))
    held = F.pmod(F.xxhash64("s.value"), F.lit(5)) == 0
    spans = _labelled_spans(texts).select("label", held.alias("held"), *(c.alias(n) for n, c in features.items()))
    return spans.groupBy(*spans.columns).agg(F.count("*").alias("spans"))


def fit_trees(texts: DataFrame):
    """A test of (span, text before it) by boosted trees, or None without examples.

    The trees learn from the spans of all texts: equal features are counted first, which
    leaves few rows however large the corpus is. At most one in a hundred of the held-out
    numbers that are no personal data score above the threshold, which is at least even
    odds. Numbers near a word such as "phone" are no such examples, as they may well be
    personal.
    """
    examples = count_examples(texts).cache()
    try:
        train = examples.where("not held")
        if train.select("label").distinct().count() < 2:
            return None
        features = [c for c in examples.columns if c not in ("label", "held", "spans")]
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        model = GBTClassifier(maxIter=6, maxDepth=3, seed=7, weightCol="spans").fit(assembler.transform(train))
        trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

        def score(inputs: list[Column]) -> Column:
            return sum((_tree(node, inputs) * weight for weight, node in trees), F.lit(0.0))

        limit = examples.where("held and label = 0").agg(F.percentile(score([F.col(n) for n in features]), F.lit(0.99), F.col("spans"))).first()[0]
    finally:
        examples.unpersist()
    threshold = max(0.0, limit or 0.0)
    return lambda value, before: score(list(_features(value, before).values())) > threshold


def _tree(node, inputs: list[Column]) -> Column:
    """A fitted regression tree as a conditional expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), inputs)).otherwise(_tree(node.rightChild(), inputs))
