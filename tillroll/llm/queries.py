"""Ready-made queries over a folder of corpus tables.

Each takes a Spark session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as ``<name>.parquet``, and works on whole tables.
Tokenizer files are found through ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    decontamination,
    language_model,
    line_dedup,
    neighbours,
    quality,
    ranked_search,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tillroll.session import materialize, new_work_dir

CONTEXT_TOKENS = 4096
SHARDS = 8


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fifth(id_column: str) -> Column:
    """Splits rows into five parts by a checksum of their id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    counts = token_counts.token_counts(_table(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return byte_bpe.round_trip_digests(_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with every later copy of a line run removed."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels is held out of the training."""
    docs = _table(spark, sf_dir, "documents")
    classifier = toxicity.train(docs, _table(spark, sf_dir, "labels"), _fifth("doc_id") != 0)
    scored = toxicity.toxicity(docs, classifier)
    return scored.select("doc_id", (_fifth("doc_id") == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weights of all documents and the sample drawn by them."""
    return quality.resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with few edits."""
    return decontamination.benchmark_copies(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language model scores of all documents. A fifth is held out of the training."""
    scored = language_model.log_probabilities(_table(spark, sf_dir, "documents"), _fifth("doc_id") != 1)
    return scored.select("doc_id", (_fifth("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for the text of every benchmark item."""
    return ranked_search.best_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, out of eight of near equal bytes, and its place there."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", checksum)
    assigned = materialize(sharding.assign_slots(docs).drop("text"), "slots")
    maps = new_work_dir(spark, "slot-maps")
    sharding.store_map(sharding.edit_map(sharding.slot_sizes(assigned), SHARDS), maps)
    placed = sharding.place_in_shards(assigned, sharding.read_map(spark, maps))
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", F.col("position").alias("slot"), none, "virtual_slot")
