"""The trie of conversation prefixes: which openings conversations share, and what a cache of
them would save.

A node is a distinct sequence of first turns. Most nodes belong to a single conversation, so
they are found without shuffling them: a count-min sketch of all prefix digests is spread to
the tasks, and an estimate of one proves that no other conversation has the prefix. Only
prefixes with a higher estimate are grouped exactly.

Long conversations are cut into parts by their order. A value that runs along a conversation,
such as the digest of its prefix, is computed within the parts and carried over from one part
to the next, so no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# Counters in each of the sketch's two rows; a bit of each reaches every task (8 MB in all).
# More of them keep more prefixes from being shuffled, with the same results.
COUNTERS = 1 << 25
PART = ["conv_id", "part"]
PATH = ["path1", "path2"]
PARENT = ["parent1", "parent2"]
NO_ENDS = hashlib.sha256().hexdigest()


def running(rows: DataFrame, values: dict[str, Column], order: list[str], fold: Callable, join: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with each value folded from the start of the conversation up to the row."""
    totals = rows.groupBy(*PART).agg(*[fold(v).alias(f"_{n}") for n, v in values.items()])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*PART, *[F.coalesce(fold(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in values])
    within = Window.partitionBy(*PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    folded = rows.withColumns({n: fold(v).over(within) for n, v in values.items()}).join(carried, PART)
    return folded.withColumns({n: join(F.col(n), F.col(f"_{n}")) for n in values}).drop(*[f"_{n}" for n in values])


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``depth``, their place in the conversation from 1, and its ``part``.

    Turns are ordered by ``turn``, null first; turns of equal number keep the order in which
    they are read. Null roles and texts become empty. Turns without ``conv_id`` belong to no
    conversation and are left out.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", F.monotonically_increasing_id().alias("row"), *texts)
    ordered = rows.repartitionByRange("conv_id", "turn", "row").withColumn("part", F.spark_partition_id())
    return running(materialize(ordered, "turns"), {"depth": F.lit(1)}, ["turn", "row"], F.sum, Column.__add__).drop("turn", "row")


def prefixes(numbered: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation: its digest, its parent's digest and the
    bytes of its last text."""
    own = [F.xxhash64(F.lit(n), "depth", "role", "text").alias(f"own{n}") for n in (1, 2)]
    tagged = numbered.select(*PART, "depth", F.octet_length("text").cast("long").alias("bytes"), *own)
    # Digests of single turns depend on their place, so their XOR stands for the sequence.
    folded = running(tagged, {"path1": F.col("own1"), "path2": F.col("own2")}, ["depth"], F.bit_xor, Column.bitwiseXOR)
    parents = [F.col(f"path{n}").bitwiseXOR(F.col(f"own{n}")).alias(f"parent{n}") for n in (1, 2)]
    return folded.select(*PART, "depth", "bytes", *PATH, *parents)


def _cells(digests: list[str], counters: int) -> list[Column]:
    """The counter of a digest in each row of the sketch."""
    return [F.pmod(F.col(d), F.lit(counters)) + n * counters for n, d in enumerate(digests)]


def shared_counters(paths: DataFrame, counters: int) -> np.ndarray:
    """The sketch as a bitmap: a set bit marks a counter of two or more."""
    counted = paths.select(F.explode(F.array(*_cells(PATH, counters))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    cell = F.col("cell") + 1  # buckets start at one
    held = counted.filter("n > 1").groupBy(F.bitmap_bucket_number(cell)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)))
    width = 32768 // 8
    bitmap = np.zeros(-(-2 * counters // 32768) * width, np.uint8)
    for bucket, bits in held.collect():
        bitmap[(bucket - 1) * width : bucket * width] = np.frombuffer(bits, np.uint8)
    return bitmap


def screen(paths: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``paths`` with ``shared`` and ``parent_shared``: false if the sketch proves that only one
    conversation has the prefix. The empty prefix counts as shared."""
    bitmap = paths.sparkSession.sparkContext.broadcast(shared_counters(paths, counters))
    cells = [c.alias(f"cell{n}") for n, c in enumerate(_cells(PATH, counters) + _cells(PARENT, counters))]
    plain = paths.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.stack([c.to_numpy() for c in batch.columns[len(plain) :]])
            often = (bitmap.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
            first = batch.column("depth").to_numpy() == 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(plain)], pa.array(often[0] & often[1]), pa.array(often[2] & often[3] | first)], names=[*plain, "shared", "parent_shared"]
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    return paths.select("*", *cells).mapInArrow(run, f"{schema}, shared boolean, parent_shared boolean")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order. They
    pass through one task, a batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            paths = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            ids = batch.column(2).to_pylist()
            starts = [0, *(np.flatnonzero((paths[1:] != paths[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            done = []
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                joined = ",".join(map(str, ids[start:end])).encode()
                if node == tuple(paths[start]):
                    digest.update(b"," + joined)
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = tuple(paths[start]), hashlib.sha256(joined)
            yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(*node, digest.hexdigest())])

    ordered = ends.select(*PATH, "conv_id").repartition(*PATH).sortWithinPartitions(*PATH, "conv_id")
    return ordered.mapInArrow(run, "path1 long, path2 long, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"path1": pa.int64(), "path2": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, counters: int = COUNTERS) -> DataFrame:
    """One row for every node of the trie of conversations (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that starts with the node's ``depth`` turns, and
    ``parent_conv_id`` that of the parent, null for the root. ``n_convs`` counts the
    conversations, ``n_children`` the nodes one turn deeper and ``n_leaves`` the childless
    nodes of the subtree. ``saved_tokens`` sums over the subtree the bytes of a node's last text
    for each conversation but the first, which need not be read again. ``ends_sha256`` is the
    digest of the ids, joined by commas, of the conversations that end at the node.

    ``ids`` may name conversations in a column ``conv_id``; those without turns end at the
    root. See :func:`number_turns` for nulls and ties. Without conversations there is no node.
    Other columns are ignored. Ids must be integers.
    """
    numbered = materialize(number_turns(turns), "numbered-turns")
    paths = materialize(prefixes(numbered), "prefixes")
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("last"))
    if ids is not None:
        last = last.join(ids.filter(F.col("conv_id").isNotNull()).select("conv_id").distinct(), "conv_id", "full_outer").fillna(0, ["last"])
    last = materialize(last, "conversation-lengths")
    none = F.lit(0).cast("long")
    roots = last.select("conv_id", F.lit(-1).alias("part"), none.alias("depth"), none.alias("bytes"), *[none.alias(c) for c in (*PATH, *PARENT)])
    screened = screen(paths, counters).unionByName(roots.withColumns({"shared": F.lit(True), "parent_shared": F.lit(False)}))
    rows = materialize(screened.join(last, "conv_id").withColumn("ends", F.col("depth") == F.col("last")).drop("last"), "screened-prefixes")
    single, shared = rows.filter("NOT shared"), rows.filter("shared")

    grouped = shared.groupBy(*PATH).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "bytes", *PARENT)]
    )
    grouped = materialize(grouped, "shared-prefixes")
    below = grouped.filter("depth > 0").select(*PARENT).union(single.filter("parent_shared").select(*PARENT))
    children = below.groupBy(*[F.col(c).alias(p) for c, p in zip(PARENT, PATH)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(grouped.join(children, PATH, "left").fillna(0, ["n_children"]), "shared-nodes")

    # A subtree is counted by its conversations: each stands for the nodes of which it is the
    # smallest conversation, and these lie at the end of its path.
    leaves = nodes.filter("n_children = 0").select("conv_id").union(single.filter("ends").select("conv_id")).withColumn("leaf", F.lit(1))
    saved = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    valued = shared.select(*PART, "depth", *PATH).join(saved, ["conv_id", "depth"], "left").fillna(0, ["saved"])
    valued = materialize(valued, "saved-bytes")
    until = running(valued, {"until": F.col("saved")}, ["depth"], F.sum, Column.__add__)
    whole = valued.groupBy("conv_id").agg(F.sum("saved").alias("whole")).join(leaves, "conv_id", "left")
    deeper = until.join(whole, "conv_id").groupBy(*PATH).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.col("whole") - F.col("until") + F.col("saved")).alias("saved_tokens")
    )
    held = nodes.join(deeper, PATH).join(id_digests(shared.filter("ends")), PATH, "left").fillna(NO_ENDS, ["ends_sha256"])

    alone = single.select(
        "conv_id",
        "depth",
        *PARENT,
        "parent_shared",
        F.lit(1).alias("n_convs"),
        F.when(F.col("ends"), 0).otherwise(1).alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
    )
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    hung = held.withColumn("parent_shared", F.col("depth") > 0).select("conv_id", "depth", *PARENT, "parent_shared", *figures)
    linked = hung.unionByName(alone.filter("parent_shared"))
    parents = nodes.select(*[F.col(p).alias(c) for c, p in zip(PARENT, PATH)], F.lit(True).alias("parent_shared"), F.col("conv_id").alias("parent_conv_id"))
    linked = linked.join(parents, [*PARENT, "parent_shared"], "left")
    # A prefix may seem shared though the sketch proves its parent single.
    linked = linked.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")))
    chained = alone.filter("NOT parent_shared").withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures]
    return linked.select(columns).unionByName(chained.select(columns)).withColumns({c: F.col(c).cast("long") for c in columns[:-1]})
