"""Near copies by SimHash fingerprints, searched through segment bit counts.

A 64-bit fingerprint is cut into 32 segments of two bits. The numbers of set bits in them
are a point on a small grid. The Manhattan distance of two points never exceeds the number
of differing bits. The coordinates are dealt into a few groups; two points within the limit
agree in all but that many groups. A cell of the grid fixes the coordinates of a choice of
groups, so fingerprints within the limit share a cell, and pairs from a cell are verified
on the bits themselves.

Many fingerprints in a cell mean that they are close to each other. So that no cell lists
all its pairs, each member is first linked to the cell's smallest fingerprint. Pairs are
compared only where a cell still holds several groups, and of these only the members
outside the cell's largest group against the others.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.components import components
from tillroll.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
# More groups make cells rarer and smaller, but put each fingerprint into more of them.
# Six serve tens of millions of distinct fingerprints, eight some billions.
GRID_GROUPS = 6
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles as a signed 64-bit number; zero without words.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set if it is set
    in more than half of the shingles' hashes, repeats counted.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)])
    bits = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, len(table), 1 << 16):
        bits += np.unpackbits(table[i : i + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(table)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``fingerprint`` of every whole text (null: as an empty one)."""
    return map_texts(docs, [id_column], text_column, "fingerprint long", lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def cells(prints: DataFrame, max_bits: int = MAX_BITS, groups: int = GRID_GROUPS) -> DataFrame:
    """``prints`` (with a column ``print``) once for each grid cell that holds it."""
    odd = F.lit(0x5555555555555555)
    one, two = F.col("print").bitwiseAND(odd), F.shiftrightunsigned("print", 1).bitwiseAND(odd)
    # The sum of both bits in each segment, without a carry that could overflow.
    point = one.bitwiseXOR(two).bitwiseOR(F.shiftleft(one.bitwiseAND(two), 1))
    masks = [sum(3 << 2 * i for i in range(g, 32, groups)) for g in range(groups)]
    chosen = [sum(c) for c in combinations(masks, groups - max_bits)]
    keys = [F.struct(F.lit(i).alias("choice"), F.col("point").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("at")) for i, m in enumerate(chosen)]
    return prints.withColumn("point", point).select(*prints.columns, F.explode(F.array(*keys)).alias("cell"))


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS, grid_groups: int = GRID_GROUPS) -> DataFrame:
    """Columns ``node`` and ``root`` for the distinct 64-bit values of the column ``print``
    that differ from another one in at most ``max_bits`` bits, directly or over others."""
    if not 0 <= max_bits < grid_groups:
        raise ValueError("the grid needs more groups than bits may differ")
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    placed = cells(prints, max_bits, grid_groups)
    centres = placed.groupBy("cell").agg(F.min("print").alias("centre"), F.max("print").alias("largest")).filter("centre != largest").drop("largest")
    stars = placed.join(centres, "cell").filter((F.col("print") != F.col("centre")) & close("print", "centre"))
    stars = materialize(stars.select(F.col("print").alias("a"), F.col("centre").alias("b")).distinct(), "stars")

    groups = components(stars)
    grouped = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select("print", F.coalesce("root", "print").alias("group"))
    placed = cells(materialize(grouped, "groups"), max_bits, grid_groups)
    sizes = placed.groupBy("cell", "group").agg(F.count(F.lit(1)).alias("members"))
    mixed = sizes.groupBy("cell").agg(F.max_by("group", F.struct("members", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    minor = placed.join(mixed, "cell").filter("group != main").select("cell", F.col("print").alias("other"), F.col("group").alias("other_group"))
    bridges = minor.join(placed, "cell").filter((F.col("group") != F.col("other_group")) & close("print", "other"))
    bridges = bridges.select(F.col("other_group").alias("a"), F.col("group").alias("b")).distinct()
    return components(stars.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))).unionByName(bridges))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    grid_groups: int = GRID_GROUPS,
) -> DataFrame:
    """For every row its id, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest id among the documents reachable over fingerprints that differ in at most
    ``max_bits`` bits.

    Texts without words, null ones included, have fingerprint zero and are linked like any
    other. Repeated rows are kept and share a component. Rows with a null id take part; a
    component of only such rows has a null ``component_id``.

    ``grid_groups`` changes the cost, never the result; see :data:`GRID_GROUPS`.
    """
    printed = materialize(fingerprints(docs, shingle_words, id_column, text_column).withColumnRenamed("fingerprint", "print"), "fingerprints")
    smallest = printed.groupBy("print").agg(F.min(id_column).alias("first"))
    groups = near_groups(printed.select("print").distinct(), max_bits, grid_groups)
    rooted = smallest.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(named, "root").select("print", "component_id")
    return printed.join(labels, "print").select(
        F.col(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
