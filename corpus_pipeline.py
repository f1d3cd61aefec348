"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before kept:
junk goes, one of each group of near duplicates stays, documents with benchmark
passages go, personal data is masked, and the rest is packed into sequences. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.benchmark_overlap import drop_benchmark_passages
from tillpoint.llm.jobs import tokenizer_path
from tillpoint.llm.near_duplicates import drop_near_duplicates
from tillpoint.llm.packing import pack_sequences
from tillpoint.llm.personal_data import redact_personal_data
from tillpoint.llm.quality_rules import quality_rules
from tillpoint.session import scratch_path


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, without their failing lines."""
    kept = quality_rules(docs).where("rules.kept")
    return _measured(kept.withColumn("text", F.col("rules.clean_text")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign all tokens to sequences of 2048."""
    return pack_sequences(docs, tokenizer_path(), 2048)


def _measured(docs: DataFrame) -> DataFrame:
    """The column ``n_chars``, if there is one, follows the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
