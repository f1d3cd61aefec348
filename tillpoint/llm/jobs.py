"""Corpus jobs over stored tables: each takes (spark, tables_dir).

They read ``documents``, ``pages`` and ``benchmark`` from Parquet, apply one operator
to the whole table and return its result as flat columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    benchmark_overlap,
    chunk_dedup,
    curve_shards,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    ranked_search,
    repeated_spans,
    similar_sets,
    url_filter,
)

SHARDS = 16
#: Host and path rules of the URL filter; the longest that fits wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host name that make its URLs examples of rejected ones.
REJECTED_HOST_WORDS = ("adult", "porn", "xxx", "casino", "bet", "bets", "poker", "pills", "viagra", "spam", "ads", "warez")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def drop_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with every repeated passage left standing once."""
    return chunk_dedup.drop_repeated_chunks(_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.quality_rules(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur elsewhere."""
    return repeated_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"), 400).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of equal row counts along a curve through language, source and length."""
    docs = _table(spark, tables_dir, "documents")
    assigned = curve_shards.curve_shards(docs, ["lang", "source", "n_chars"], SHARDS)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page.

    The models learn from the pages' own URLs: hosts named by a word that stands for
    unwanted content are the rejected examples.
    """
    pages = _table(spark, tables_dir, "pages")
    named = url_filter.url_host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(REJECTED_HOST_WORDS)})([.-]|$)")
    return url_filter.filter_urls(pages, URL_RULES, pages.select("url", named.alias("rejected")))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    found = benchmark_overlap.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("items")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return packing.pack_sequences(_table(spark, tables_dir, "documents"), tokenizer_path(), 2048)


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of texts that share most of their four-word shingles, for every document."""
    return similar_sets.similar_text_groups(_table(spark, tables_dir, "documents"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search_texts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
