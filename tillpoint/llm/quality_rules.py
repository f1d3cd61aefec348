"""Line-first cleaning of texts, in built-in expressions only.

Each line is judged by itself: is it mostly punctuation, a menu, or boilerplate?
Failing lines go, and a text that loses too much with them is rejected. So are texts
that are short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^ \t-\r]"
_GAP = r"[ \t-\r]+"
_SYMBOLS = r"[#*$%&|<>]+"

#: Text that a line may hold only if it is part of a page's frame, in lower case.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "we use cookies", "this site uses cookies", "cookie policy",
    "enable javascript", "javascript is disabled", "subscribe to our newsletter", "sign up for our newsletter",
    "privacy policy", "terms of use", "terms and conditions", "terms of service", "skip to content", "skip to main content",
    "back to top", "click here to", "share on facebook", "share on twitter", "log in to comment", "read more...",
)


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_lost_percent: int = 40,
) -> DataFrame:
    """Clean every text line by line and judge it.

    Words are separated by ASCII white space. Returns all columns of the input and
    ``rules``, a struct: ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that
    equal an earlier one; ``n_repeat_words``, words in three-word windows that occur
    twice or more in the text; ``base_failed``, if it has under ``min_words`` words or
    repeats more than ``max_repeated_percent`` of them; ``kept``, false if that fails or
    more than ``max_lost_percent`` of the word characters stood in failing lines; and
    ``clean_text``, the remaining lines. A null text has no words and is not kept.
    """
    # a struct keeps the steps apart from the input's columns
    text = F.coalesce(F.col(text_column), F.lit(""))
    steps = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    steps = steps.withColumns({"words": F.array_remove(F.split("text", _GAP), ""), "lines": F.split("text", "\n")})
    steps = steps.withColumns(
        {
            "n": F.size("words"),
            "bits": F.length(F.bin(F.size("words").cast("long"))),  # enough for a word's place
            "filled": F.filter("lines", lambda line: line.rlike(_WORD)),
            "clean": F.filter("lines", lambda line: ~line_fails(line)),
        }
    )
    # each window's hash with its place in the low bits: sorted, equal windows are neighbours
    window = "xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))"
    steps = steps.withColumn(
        "windows",
        F.expr(f"if(n < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, n - 3), i -> shiftleft({window}, bits) | i)))"),
    )
    steps = steps.withColumn(
        "repeats",
        F.expr(
            """sort_array(transform(
                 filter(windows, (x, i) -> shiftright(x, bits) = shiftright(get(windows, i - 1), bits)
                                        or shiftright(x, bits) = shiftright(get(windows, i + 1), bits)),
                 x -> x & (shiftleft(1L, bits) - 1)))"""
        ),
    )
    steps = steps.withColumns(
        {
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "clean_text": F.array_join("clean", "\n"),
            "n_repeat_words": F.expr(
                # a window adds the words up to the next one, three at most
                """aggregate(zip_with(repeats, slice(repeats, 2, size(repeats)), (a, b) -> if(a is null, 0L, least(b - a, 3L))),
                             0L, (sum, x) -> sum + x)"""
            ),
        }
    )
    base_failed = (F.col("n") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n"))
    left = F.length(F.regexp_replace("clean_text", _GAP, ""))
    lost = 100 * (F.col("word_chars") - left) > max_lost_percent * F.col("word_chars")
    # exploded from an array of one, so that a filter on the verdict is not pushed below the steps
    rules = F.explode(
        F.array(F.struct(
            F.col("n").cast("long").alias("n_words"),
            "word_chars",
            (F.length("text") - F.length(F.regexp_replace("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & ~lost).alias("kept"),
            "clean_text",
        ))
    )
    return steps.select("row.*", rules.alias("rules"))


def line_fails(line: Column) -> Column:
    """Whether a line is punctuation, navigation or boilerplate rather than prose."""
    punctuation = F.length(line) - F.length(F.regexp_replace(line, r"[#*$%&|<>=_~^{}\\]+|[!?]{2,}", ""))
    # the cheap tests come first, and the line is put in lower case once
    separated = F.lit(False)
    for mark in "|»›·•>":
        separated = separated | line.contains(mark)
    menu = separated & line.rlike(r"(?:^|\s)(?:[^|»›·•>]{1,30}\s[|»›·•>]\s){3}")

    def framed(lower: Column) -> Column:
        found = F.lit(False)
        for phrase in BOILERPLATE:
            found = found | lower.contains(phrase)
        return found

    boilerplate = (F.length(line) < 200) & F.exists(F.array(F.lower(line)), framed)
    return (10 * punctuation > F.length(line)) | menu | boilerplate
