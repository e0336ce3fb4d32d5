"""Virtual slots: balance, gapless places, and few moves when the map is edited."""

import pytest

from tillroll.llm import sharding
from tillroll.session import materialize

SLOTS = 256


@pytest.fixture(scope="module")
def assigned(spark):
    """Documents of mixed length. A third of all rows has one id, some have none."""
    rows = [(i, "é" * (i % 50)) for i in range(2000)] + [(7, "again")] * 1200 + [(None, None)] * 300 + [(5000, "x" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS shard", "1 AS position").repartition(5)
    return materialize(sharding.assign_slots(docs, SLOTS), "assigned")


def shard_bytes(assigned, slot_map):
    held = assigned.drop("shard").join(slot_map, "virtual_slot").groupBy("shard").sum("size")
    return dict(map(tuple, held.collect()))


def test_shards_are_near_equal_and_places_have_no_gaps(spark, assigned):
    slot_map = materialize(sharding.edit_map(sharding.slot_sizes(assigned), 8, SLOTS), "map")
    assert sorted(r.virtual_slot for r in slot_map.collect()) == list(range(SLOTS))
    sizes = shard_bytes(assigned, slot_map)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) < 1000
    placed = sharding.place_in_shards(assigned, slot_map).collect()
    assert len(placed) == 3501
    for shard in range(8):
        places = sorted(r.position for r in placed if r.shard == shard)
        assert places == list(range(len(places)))
    assert {r["size"] for r in placed if r.text is None} == {1}
    assert {r["size"] for r in placed if r.doc_id == 3} == {7}


@pytest.mark.parametrize("shards, most_moved", [(8, 0), (9, 0.2), (5, 0.5)])
def test_editing_moves_few_slots(spark, assigned, shards, most_moved):
    sizes = sharding.slot_sizes(assigned)
    first = materialize(sharding.edit_map(sizes, 8, SLOTS, slack=0.05), "map")
    second = materialize(sharding.edit_map(sizes, shards, SLOTS, previous=first, slack=0.05), "map")
    old, new = dict(map(tuple, first.collect())), dict(map(tuple, second.collect()))
    assert sum(old[s] != new[s] for s in range(SLOTS)) <= most_moved * SLOTS
    held = shard_bytes(assigned, second)
    assert sorted(held) == list(range(shards)) and max(held.values()) <= 1.1 * sum(held.values()) / shards


def test_maps_are_kept_by_version(spark, assigned, tmp_path):
    folder, sizes = f"{tmp_path}/maps", sharding.slot_sizes(assigned)
    assert [sharding.store_map(sharding.edit_map(sizes, n, SLOTS), folder) for n in (2, 3)] == [0, 1]
    shards = lambda version=None: sharding.read_map(spark, folder, version).select("shard").distinct().count()
    assert (shards(), shards(0), shards(1)) == (3, 2, 3)
    sharding.write_shards(assigned, sharding.read_map(spark, folder), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().count() == 3
    assert spark.read.parquet(f"{tmp_path}/shards").count() == assigned.count()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assigned = sharding.assign_slots(docs, SLOTS)
    assert sharding.place_in_shards(assigned, sharding.edit_map(sharding.slot_sizes(assigned), 8, SLOTS)).isEmpty()
