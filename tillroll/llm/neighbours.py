"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns unit
vectors; each falls into the bucket of its nearest signed axis. Several tables with other
signs are built. A query also looks into the buckets of its next-nearest axes, until
enough rows are covered, and the candidates are ranked exactly on the original vectors.

Equal vectors are searched once and listed afterwards. Large buckets are cut into blocks
for both sides, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

TABLES = 8
# Buckets that a query reads in each table, and more until they hold this many rows.
PROBES = 8
LEAST_CANDIDATES = 1000
BLOCK_ROWS = 20_000
SEED = 20


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of a table, on rows padded with zeros to a power of two."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        turned *= sign
        step = 1
        while step < size:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), size)
            step *= 2
    return turned


def nearest_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """All signed axes of a table for each vector, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], 1), axis=1, kind="stable")


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1) if len(values) else np.zeros((0, 1))


def searchable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has only finite components, not all zero, and the usual length."""
    v = F.col(vector_column)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = vectors.filter(F.coalesce(F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False)))
    usual = good.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size(v) == (usual["n"] if usual else 0))


def _buckets(classes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for table in range(TABLES if len(vectors) else 0):
                axis = nearest_axes(vectors, table)[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(axis), table, np.int32)), pa.array(axis.astype(np.int32)), *batch.select(["class", "vector"]).columns],
                    names=["table", "axis", "class", "vector"],
                )

    return classes.select("class", "vector").mapInArrow(run, f"table int, axis int, class long, vector {classes.schema['vector'].dataType.simpleString()}")


def _probes(classes: DataFrame, counts: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for table in range(TABLES if len(vectors) else 0):
                axes = nearest_axes(vectors, table)
                before = np.cumsum(counts[table][axes], axis=1) - counts[table][axes]
                row, rank = np.nonzero((np.arange(axes.shape[1]) < PROBES) | (before < LEAST_CANDIDATES))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), table, np.int32)), pa.array(axes[row, rank].astype(np.int32)), batch.column("class").take(pa.array(row)), batch.column("vector").take(pa.array(row))],
                    names=["table", "axis", "class", "vector"],
                )

    return classes.select("class", "vector").mapInArrow(run, f"table int, axis int, class long, vector {classes.schema['vector'].dataType.simpleString()}")


def _best_of_block(k: int):
    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        asked, held = _matrix(queries["vector"]), _matrix(members["vector"])
        found = []
        for i in range(0, len(asked) if len(held) else 0, 500):
            rough = asked[i : i + 500] @ held.T
            if rough.shape[1] > k:
                least = np.partition(rough, rough.shape[1] - k, axis=1)[:, rough.shape[1] - k]
                row, col = np.nonzero(rough >= least[:, None] - 1e-9)
            else:
                row, col = (x.ravel() for x in np.indices(rough.shape))
            found.append((row + i, col, (asked[row + i] * held[col]).sum(1)))
        row, col, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2 + (np.zeros(0),)
        ids = lambda table, at: pa.array(table["class"].to_numpy()[at], pa.int64())
        return pa.table({"query": ids(queries, row), "class": ids(members, col), "score": pa.array(score, pa.float64())})

    return run


def _blocks(counts: np.ndarray) -> Column:
    """Blocks for each bucket, as an expression over ``table`` and ``axis``."""
    blocks = [[int(-(-n // BLOCK_ROWS)) or 1 for n in row] for row in counts]
    return F.lit(blocks)[F.col("table")][F.col("axis")]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row that ``is_query``
    selects: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``.

    A row is no neighbour of itself; ties go to the smaller id. Null, zero and non-finite
    vectors, and rows with a null id, take no part. Tables of up to
    :data:`LEAST_CANDIDATES` rows are searched exhaustively. Ids should be unique; of
    equal ids with other vectors each row is searched, and none finds the others.
    """
    usable = searchable(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null"), "vector")
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"), F.bool_or("asks").alias("asks")), "vector-classes")
    width = classes.select(F.size("vector")).first()
    size = 1 << max(1, (width[0] if width else 1) - 1).bit_length()

    members = materialize(_buckets(classes), "vector-buckets")
    counts = np.zeros((TABLES, 2 * size), np.int64)  # at most one number for each table and axis
    for row in members.groupBy("table", "axis").count().collect():
        counts[row["table"], row["axis"]] = row["count"]
    asked = _probes(classes.filter("asks"), counts)

    blocks = _blocks(counts)
    own = lambda: F.pmod(F.xxhash64("class"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    keys = ["table", "axis", "member_block", "query_block"]
    asked = asked.withColumn("query_block", own()).withColumn("member_block", every)
    members = members.withColumn("member_block", own()).withColumn("query_block", every)
    pairs = asked.groupBy(keys).cogroup(members.groupBy(keys)).applyInArrow(_best_of_block(k + 1), "query long, class long, score double")

    best = pairs.groupBy("query", "class").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    best = best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1).drop("place")

    # Back from distinct vectors to rows: up to k + 1 copies of each, smallest ids first.
    rows = usable.join(classes.select("vector", "class"), "vector").select("class", "id", "asks")
    copies = rows.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("id"))).filter(F.col("place") <= k + 1)
    listed = best.join(copies.select("class", "id"), "class")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    listed = listed.withColumn("place", ranked).filter(F.col("place") <= k + 1)
    queries = rows.filter("asks").select(F.col("class").alias("query"), F.col("id").alias("query_id")).distinct()
    own_rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return (
        queries.join(listed, "query")
        .filter("id != query_id")
        .withColumn("rank", own_rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
