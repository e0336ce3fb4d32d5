"""Sharding by fixed virtual slots, balanced by bytes.

Every document belongs to one of thousands of slots, for good, by a hash of its id. A small
versioned map says which shard holds a slot. To rebalance, or to change the number of shards,
only the map is edited: slots move from shards that hold too much to those that hold too
little, and all others stay where they are.

A slot also holds many rows of one id only if they are few next to the slot: ids (null is one,
too) with more bytes than an average slot are dealt over all slots by the place of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import path_exists

SLOTS = 4096


def assign_slots(docs: DataFrame, slots: int = SLOTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``size``, the UTF-8 bytes of the text and one for its end, and
    ``virtual_slot``. Null texts have no bytes. Columns that have these names are replaced.

    Write the result before using it more than once: rows of ids that are dealt by place
    would get other slots if the rows were read in another order.
    """
    key, size = F.xxhash64(id_column), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    ids = docs.groupBy(key.alias("_key")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    # Fewer ids than slots can hold more than an average slot.
    large = ids.filter((F.col("bytes") > total / slots) & (F.col("rows") > 1)).select("_key", F.lit(True).alias("_large"))
    marked = docs.withColumns({"size": size, "_key": key, "_row": F.monotonically_increasing_id()}).join(F.broadcast(large), "_key", "left")
    place = F.xxhash64("_key", F.when(F.col("_large"), F.col("_row")))
    return marked.withColumn("virtual_slot", F.pmod(place, F.lit(slots)).cast("int")).drop("_key", "_row", "_large")


def slot_sizes(assigned: DataFrame) -> DataFrame:
    """Rows and bytes of every slot that has some."""
    return assigned.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))


def edit_map(sizes: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The map from ``virtual_slot`` to ``shard`` for a number of shards.

    Slots stay in their shard of the ``previous`` map, largest first, until it has its share
    of all bytes and ``slack`` more. The rest, or all slots of a first map, go one by one from
    the largest down to the shard that has least. The map has one row for each slot; nothing
    here grows with the documents.
    """
    every = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    known = every.join(sizes.select("virtual_slot", "bytes"), "virtual_slot", "left").fillna(0, ["bytes"])
    if previous is None:
        known = known.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = known.join(previous.select("virtual_slot", "shard"), "virtual_slot", "left")
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0))
    stays = F.coalesce((F.col("shard") < shards) & (filled <= share * (1 + slack)), F.lit(False))
    # Slots that stay come first, then the others, largest first.
    judged = known.select(F.struct((~stays).alias("moves"), (-F.col("bytes")).alias("less"), "virtual_slot", "shard").alias("slot"))
    ordered = judged.agg(F.sort_array(F.collect_list("slot")).alias("slots"))

    def give(state, slot):
        shard = F.when(slot["moves"], state["lightest"]).otherwise(slot["shard"])
        loads = F.transform(state["loads"], lambda load, i: load - F.when(i == shard, slot["less"]).otherwise(0))
        lightest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        return F.struct(loads.alias("loads"), lightest.alias("lightest"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.lit(0).alias("lightest"), F.array().cast("array<int>").alias("shards")
    )
    dealt = ordered.select("slots", F.aggregate("slots", start, give)["shards"].alias("shards"))
    return dealt.select(F.explode(F.arrays_zip("slots", "shards")).alias("x")).select("x.slots.virtual_slot", F.col("x.shards").alias("shard"))


def store_map(slot_map: DataFrame, folder: str) -> int:
    """Store a map as the newest version in ``folder`` and return its number. Earlier
    versions stay readable."""
    spark = slot_map.sparkSession
    version = 1 + (spark.read.parquet(folder).agg(F.max("version")).first()[0] if path_exists(spark, folder) else -1)
    # A single file appears at once or not at all.
    slot_map.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(folder)
    return version


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored map, by default the newest."""
    maps = spark.read.parquet(folder)
    return maps.filter(F.col("version") == (maps.agg(F.max("version")).first()[0] if version is None else version)).drop("version")


def place_in_shards(assigned: DataFrame, slot_map: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``assigned`` with ``shard`` and ``position``, the row's place in its shard, which counts
    from 0 without gaps. Rows are numbered within their slot, after all rows of the shard's
    earlier slots, so no shard is ever gathered in one task."""
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(slot_sizes(assigned), "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_column))
    numbered = assigned.drop("shard", "position").withColumn("_place", place)
    placed = numbered.join(F.broadcast(offsets), "virtual_slot")  # a row for each slot
    return placed.withColumn("position", F.col("_offset") + F.col("_place") - 1).drop("_offset", "_place")


def write_shards(assigned: DataFrame, slot_map: DataFrame, folder: str) -> None:
    """Write every row into the folder of its shard, ``shard=<n>``."""
    held = assigned.drop("shard").join(F.broadcast(slot_map), "virtual_slot")
    held.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
