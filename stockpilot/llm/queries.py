"""One job for each operator: tables of a folder in, result rows out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm import (bit_planes, byte_pairs, decontamination, line_runs, neighbours, personal_data, quality,
                            similar_documents, toxicity, word_merges)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark passages."""
    found = decontamination.contaminated_words(_table(spark, data_dir, "documents"),
                                               _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds."""
    kept = line_runs.dedupe(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as token ids, and the bytes that these decode to."""
    encoded = byte_pairs.encode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return (byte_pairs.decode(encoded.select("doc_id", "ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def word_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as ids of a vocabulary of whole words, and the text that
    these decode to."""
    encoded = word_merges.encode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return (word_merges.decode(encoded)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def _held_out(parts: int, part: int):
    """Rows kept from training, by a hash of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the labels stays unseen."""
    documents = _table(spark, data_dir, "documents")
    model = quality.train(documents, _table(spark, data_dir, "labels").where(~_held_out(4, 2)))
    return quality.score(documents, model, 0.7).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels stays unseen."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(~_held_out(5, 0)))
    return toxicity.score(documents, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers, and secrets."""
    found = personal_data.find(_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.WELL_FORMED)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other, exact or near."""
    return similar_documents.groups(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where(F.col("id") % 100 == 0), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of embeddings, by exact distances."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return bit_planes.cluster(vectors).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centre").cast("array<string>")), 256).alias("centroid_sha256"))
