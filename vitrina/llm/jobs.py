"""One job per corpus operator: ``job(spark, data_dir) -> DataFrame`` over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (clusters, decontaminate, filter_audit, language, lines, mixing, passages, quality, repeats, secrets,
               toxicity)
from . import near_duplicates as duplicates


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, next to its source's size and target."""
    return mixing.mix_sources(_read(spark, data_dir, "documents")).drop("row_key")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the learned rules keep it."""
    return quality.score_quality(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and all spans of likely secrets in each document."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents"))

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.describe(F.col("known")), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages, and a digest of the items they come from."""
    found = decontaminate.find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document had and lost, and a digest of the text that is left."""
    cleaned = lines.drop_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to: three-word shingles, 85% similar."""
    return duplicates.near_duplicates(_read(spark, data_dir, "documents"), n=3, percent=85)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    return toxicity.score_toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document inside strings of 400 bytes found elsewhere too, and a digest of the rest."""
    left = repeats.remove_repeats(_read(spark, data_dir, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, small differences allowed."""
    return passages.shared_passages(_read(spark, data_dir, "documents"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language each text is written in, learned from the documents that name theirs."""
    return language.identify_language(_read(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, how tight it is, and a digest of its centroid."""
    members, centres = clusters.cluster_vectors(_read(spark, data_dir, "embeddings"))
    total = centres.agg(F.sum("inertia")).first()[0]
    described = centres.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                               F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove of the documents, per language, in every order."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
