"""A corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before kept and writes its result to the
shared folder of the cluster (``spark.checkpoint.dir``), where the next one reads it.

Ids may be null or repeated. The first stage gives every row a key of its own, by which all
stages tell documents apart: rows are judged one by one, and equal rows are copies of each
other. Keys are ordered by id, null first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from tillroll.session import materialize


KEY = "document_key"


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select(KEY), KEY, "left_semi").select(docs.columns)


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key for each row. They are written at once, because row numbers
    could differ when they are computed again."""
    return materialize(docs.withColumn(KEY, F.struct("doc_id", F.monotonically_increasing_id().alias("row"))), "documents")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier leaves out of its sample."""
    docs = with_keys(docs)
    drawn = quality.resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), carried=[KEY])
    return _keep(docs, drawn.filter("kept"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out line runs that an earlier document holds. Documents of which nothing is
    left go; their whole content stays in earlier ones."""
    cleaned = line_dedup.remove_repeated_lines(docs, id_column=KEY)
    return cleaned.filter((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != "")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest key."""
    return _keep(docs, simhash.near_duplicates(docs, id_column=KEY).filter(F.col(KEY) == F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Items of a few words are common
    phrases and drop nothing."""
    leaks = decontamination.benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=KEY)
    leaks = leaks.filter(F.col("item_words") >= decontamination.LEAST_WORDS)
    return docs.join(leaks.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document with the byte offset of every token."""
    return byte_bpe.encode(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
