"""A training corpus from raw documents: identify languages, remove repeats and leaks, pack sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.decontamination import MIN_WORDS, contaminated
from chainmart.llm.language_id import UNKNOWN, identify, learn_languages
from chainmart.llm.line_dedup import delete_repeated_lines
from chainmart.llm.packing import pack_documents
from chainmart.llm.simhash_dedup import one_of_each
from chainmart.llm.tables import stage
from chainmart.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text has a letter. ``lang`` is filled in where it is null, if other rows teach a language."""
    parser = learn_languages(docs)
    if not parser.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, parser).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages that stand earlier in the corpus."""
    found = delete_repeated_lines(docs)
    length = F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each(docs, shingle_words=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark of at least ``MIN_WORDS`` words; shorter items prove nothing."""
    leaks = contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark"))).filter(F.col("n_words") >= MIN_WORDS)
    return docs.join(stage(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Whole texts packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", as_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; each stage is a written table for the next."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name)
    return docs
