"""Runnable jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm import centroid_clusters, decontamination, embedding_dedup, language_id, language_model, lexical_search, line_dedup
from chainmart.llm import packing, personal_data, sharding, simhash_dedup, toxicity, url_filters
from chainmart.runtime import new_run_folder
from chainmart.sources.tables import table_path

SHARDS = 24
#: Sections of sites that are kept or left out whatever the host list says.
ADDRESS_RULES = (
    url_filters.Rule("net", "/", "block"),
    url_filters.Rule("example.net", "/en/", "allow"),
    url_filters.Rule("example.com", "/de/", "block"),
    url_filters.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def line_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus."""
    return line_dedup.delete_repeated_lines(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and place of each document, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shard_records(records, SHARDS, new_run_folder(spark, "slot-map"), "doc_id", "text_crc32")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, component and keep flag of each embedding among those of its label."""
    return embedding_dedup.near_vectors(_table(spark, source_dir, "embeddings"), threshold=0.98)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of fixed length, near duplicates in different ones."""
    docs = _table(spark, source_dir, "documents")
    return packing.pack_documents(docs, near=simhash_dedup.near_duplicates(docs, shingle_words=3, distance=3))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash_dedup.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in documents; clean documents give no row."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def _remainder(divisor: int) -> F.Column:
    """The part of the documents a row belongs to; it decides what is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    parser = language_id.learn_languages(docs.filter(_remainder(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), parser)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", "toxic")
    machine = toxicity.learn_toxicity(docs.filter(_remainder(5) != 0).join(labels, "doc_id"))
    found = toxicity.score_toxicity(docs, machine)
    return found.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of each document under the language model; a seventh of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    found = language_model.score_texts(docs, _remainder(7) != 2)
    return found.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "code_length")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of what the fixed formats find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    fixed = F.filter("spans", lambda s: s["kind"] < 4)

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{personal_data.KINDS[kind]}")

    return found.select(
        "doc_id", *map(counted, range(4)), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep, by their address alone."""
    return url_filters.judge_addresses(_table(spark, source_dir, "pages"), ADDRESS_RULES)


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each embedding, with sums of distances and a digest of the cluster's centroid."""
    found = centroid_clusters.cluster_vectors(_table(spark, source_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
