"""Search for benchmark items in documents, allowing for edits.

Texts are sequences of words, without case and signs; in scripts that are written without
spaces, every character is a word. Windows as long as an item start at every word. A window can only be within the allowed edit distance if it shares enough word
pairs with the items, so a fixed-size table of the items' pairs rules out nearly all.

The rest are embedded by a random walk: it copies the current word again and again, and
moves on when a hash of step and word says so. Sequences at a small edit distance come out
at a small Hamming distance. Several tables each sample a few positions of the walk as a
key. Windows and items with a common key are compared by their exact edit distance.

Items of few words are found where all their words stand in a row, unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import groups_by_length
from tillroll.llm.hashing import Words, mix, words
from tillroll.session import materialize

# Edits that a copy may have, per word of the item.
EDIT_SHARE = 0.2
# Shorter items must be held word for word: an edit would leave too little of them.
LEAST_WORDS = 6
# Words of windows that are embedded at once.
WORDS_PER_BLOCK = 1 << 18
# Thai to Myanmar, Khmer, kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Three positions in each of 24 tables find copies with edits in a tenth of their words in
# about 99 of 100 cases, exact copies always.
TABLES = 24
POSITIONS = 3
PAIR_BITS = 24
SEED = 9


def text_words(texts: list[str]) -> Words:
    return words([t if t.isascii() else UNSPACED.sub(r" \1 ", t) for t in texts], "dropped")


def size_class(n: np.ndarray) -> np.ndarray:
    """Window length for items of ``n`` words: the largest not above n of a series that
    grows by a quarter."""
    return np.asarray(_series(int(np.max(n, initial=LEAST_WORDS))))[np.searchsorted(_series(int(np.max(n, initial=LEAST_WORDS))), n, "right") - 1]


def _series(most: int) -> list[int]:
    sizes = [LEAST_WORDS]
    while sizes[-1] <= most:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 5 // 4))
    return sizes


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """Keys of equally long word sequences (one in each row), one for each table. A zero
    stands for the end of a shorter sequence."""
    count, size = windows.shape
    draw = np.random.default_rng([SEED, size])
    sampled = draw.integers(0, 2 * size, (TABLES, POSITIONS))
    salts = draw.integers(0, 1 << 63, (2 * size, TABLES, 1), dtype=np.uint64)
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], 1)
    rows, at = np.arange(count), np.zeros((TABLES, count), np.int64)
    keys = np.repeat(np.arange(TABLES, dtype=np.uint64)[:, None] + np.uint64(size << 8), count, 1)
    for step in range(int(sampled.max()) + 1):
        word = padded[rows, at]
        taken = (sampled == step).any(1)
        keys[taken] = mix(keys[taken] * np.uint64(5) + word[taken])
        at = np.minimum(at + (mix(word ^ salts[step]) >> np.uint64(63)).astype(np.int64), size)
    return keys.T


def edit_distance_within(item: list[int], region: list[int]) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``region``, and where that part
    ends. All cells of a column are kept in the bits of two numbers."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance, 0
    for end, word in enumerate(region, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, (distance, end))
    return best


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = text_words(batch.column("text").to_pylist())
        at = found.offsets()
        rows = []
        for i, item in enumerate(batch.column("item").to_pylist()):
            own = found.hashes[at[i] : at[i + 1]]
            if len(own) >= LEAST_WORDS:
                size = int(size_class(np.array([len(own)]))[0])
                rows.append((item, own.view(np.int64), size, np.unique(walk_keys(own[None, :size])).view(np.int64), np.unique(_pair_slots(own))))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (batch.schema.field("item").type, pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["item", "words", "size", "keys", "pairs"])


def suspect_windows(texts: list[str], pairs: np.ndarray, sizes: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Words of the texts, the text bounds in them, and for each window length the starts
    of windows with enough known word pairs. ``sizes`` holds window lengths, each with the
    number of pairs that they need."""
    found = text_words(texts)
    bounds, total = found.offsets(), len(found.hashes)
    if total < 2:
        return found.hashes, bounds, {}
    known = np.append(pairs[_pair_slots(found.hashes)], False)
    known[bounds[1:][found.counts > 0] - 1] = False  # a pair lies in one text
    before = np.concatenate([[0], np.cumsum(known)])
    starts = np.flatnonzero(known)
    text_end = bounds[np.searchsorted(bounds, starts, "right")]
    return found.hashes, bounds, {size: starts[before[np.minimum(starts + size - 1, text_end)] - before[starts] >= least] for size, least in sizes}


def window_keys(hashes: np.ndarray, at: np.ndarray, ends: np.ndarray, owner: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of the windows of ``size`` words that start ``at`` some words, block by block, for
    each ``owner``. ``ends`` bounds each window by the end of its text."""
    rows = max(1, WORDS_PER_BLOCK // size)
    for i in range(0, len(at), rows):
        cells = at[i : i + rows, None] + np.arange(size)
        made = walk_keys(np.where(cells < ends[i : i + rows, None], hashes[np.minimum(cells, len(hashes) - 1)], np.uint64(0)))
        own = owner[i : i + rows]  # ascending
        for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            yield int(own[part[0]]), np.unique(made[part])


def _regions(pairs: np.ndarray, sizes: list[tuple[int, int]], longest: int):
    """Batches of documents to the stretches of them that hold suspect windows, with the
    keys of these windows."""
    margin = int(longest * (1 + EDIT_SHARE)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, regions, keys = batch.column("text").to_pylist(), [], []
            for first, last in groups_by_length(texts):
                hashes, bounds, found = suspect_windows(texts[first:last], pairs, sizes)
                if not any(map(len, found.values())):
                    continue
                starts = np.unique(np.concatenate(list(found.values())))
                text = np.searchsorted(bounds, starts, "right") - 1
                opens = np.append(True, (np.diff(starts) > margin) | (np.diff(text) > 0))
                region = np.cumsum(opens) - 1 + len(regions)
                for a, b in zip(np.flatnonzero(opens), np.append(np.flatnonzero(opens)[1:], len(starts)), strict=True):
                    low, high = max(bounds[text[a]], starts[a] - margin), min(bounds[text[a] + 1], starts[b - 1] + 2 * margin)
                    regions.append((first + text[a], low - bounds[text[a]], hashes[low:high]))
                    keys.append([])
                for size, at in found.items():
                    ends = bounds[np.searchsorted(bounds, at, "right")]
                    for owner, made in window_keys(hashes, at, ends, region[np.searchsorted(starts, at)], size):
                        keys[owner].append(made)
            doc = batch.column("doc").take(pa.array([r[0] for r in regions], pa.int64()))
            merged = [np.unique(np.concatenate(k)).view(np.int64) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array([r[1] for r in regions], pa.int64()), pa.array([r[2].view(np.int64) for r in regions], pa.list_(pa.int64())), pa.array(merged, pa.list_(pa.int64()))],
                names=["doc", "start", "region", "keys"],
            )

    return run


def _whole_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A key for each sequence of ``size`` neighbouring words."""
    keys = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        keys = mix(keys * np.uint64(5) + hashes[i : i + len(keys)])
    return keys


def _short_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = text_words(batch.column("text").to_pylist())
        at, rows = found.offsets(), [i for i, n in enumerate(found.counts.tolist()) if 0 < n < LEAST_WORDS]
        keys = [_whole_keys(found.hashes[at[i] : at[i + 1]], int(found.counts[i]))[0] for i in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item").take(pa.array(rows, pa.int64())), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(found.counts[rows], pa.int32())],
            names=["item", "key", "item_words"],
        )


def _short_matches(known: np.ndarray, sizes: list[int]):
    """Batches of documents to the keys of short items in them, at their first places.
    ``known`` marks the key's last bits, so a few other sequences come along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, docs, keys, ends = batch.column("text").to_pylist(), [], [], []
            for first, last in groups_by_length(texts):
                found = text_words(texts[first:last])
                bounds = found.offsets()
                for size in sizes:
                    made = _whole_keys(found.hashes, size)
                    at = np.flatnonzero(known[made & np.uint64(len(known) - 1)])
                    text = np.searchsorted(bounds, at, "right") - 1
                    inside = at + size <= bounds[text + 1]
                    at, text = at[inside], text[inside]
                    # Of equal matches in a text, the first one stays.
                    _, kept = np.unique(np.stack([text.astype(np.uint64), made[at]]), axis=1, return_index=True)
                    docs.append(text[kept] + first)
                    keys.append(made[at[kept]])
                    ends.append(at[kept] - bounds[text[kept]] + size)
            if docs:
                doc = batch.column("doc").take(pa.array(np.concatenate(docs)))
                yield pa.RecordBatch.from_arrays([doc, pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ends))], names=["doc", "key", "last_word"])

    return run


def short_copies(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Items of fewer than :data:`LEAST_WORDS` words that documents hold word for word."""
    id_type, item_type = texts.schema["doc"].dataType.simpleString(), known.schema["item"].dataType.simpleString()
    items = materialize(known.mapInArrow(_short_items, f"item {item_type}, key long, item_words int"), "short-items")
    marks, sizes = np.zeros(1 << PAIR_BITS, bool), set()
    for row in items.groupBy(F.col("key").bitwiseAND(F.lit(len(marks) - 1)).alias("mark"), "item_words").count().toArrow().to_pylist():
        marks[row["mark"]] = True
        sizes.add(row["item_words"])
    if not sizes:  # nothing to look for, so the documents aren't read
        return items.select(F.lit(None).cast(id_type).alias("doc"), "item", F.lit(0).alias("edits"), "item_words", F.lit(0).cast("long").alias("last_word")).limit(0)
    found = texts.mapInArrow(_short_matches(marks, sorted(sizes)), f"doc {id_type}, key long, last_word long")
    return found.join(items, "key").select("doc", "item", F.lit(0).alias("edits"), "item_words", "last_word")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        rows = []
        for doc, start, region, item, own in zip(*columns, strict=True):
            distance, end = edit_distance_within(own, region)
            if distance <= EDIT_SHARE * len(own):
                rows.append((doc, item, distance, len(own), start + end))
        made = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (batch.schema.field("doc").type, batch.schema.field("item").type, pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(made, kinds, strict=True)], names=["doc", "item", "edits", "item_words", "last_word"])


def benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Items found in documents: the document's id, ``item_id``, ``edits`` (word edits from
    the item to the nearest part), ``item_words``, and ``last_word``, the number of the
    document's word that ends this part.

    A copy has at most :data:`EDIT_SHARE` edits per word. Each document and item give one
    row, the place with the fewest edits. Items with fewer than :data:`LEAST_WORDS` words are
    found without edits only; such items may be common phrases, so see ``item_words`` before
    acting on them. Items without words, null ones too, are never found, and null texts hold
    nothing. Of repeated rows one result is returned.
    """
    known = benchmark.select(F.col(item_id).alias("item"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    id_type, item_type = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    items = materialize(known.mapInArrow(_items, f"item {item_type}, words array<long>, size int, keys array<long>, pairs array<long>"), "benchmark-items")
    # Both are of bounded size: one row for each window length, one for each slot at most.
    longest = {r["size"]: r["longest"] for r in items.groupBy("size").agg(F.max(F.size("words")).alias("longest")).collect()}
    pairs = np.zeros(1 << PAIR_BITS, bool)
    for batch in items.select(F.explode("pairs").alias("pair")).distinct().toArrow().to_batches():
        pairs[batch.column("pair").to_numpy()] = True
    # An edit breaks two pairs at most.
    sizes = [(size, max(1, size - 1 - 2 * int(EDIT_SHARE * most))) for size, most in sorted(longest.items())]

    texts = docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    search = _regions(pairs, sizes, max(longest.values(), default=0))
    regions = materialize(texts.mapInArrow(search, f"doc {id_type}, start long, region array<long>, keys array<long>"), "suspect-regions")
    regions = regions.withColumn("place", F.struct("doc", "start", F.xxhash64("region").alias("content")))
    met = regions.select("place", F.explode("keys").alias("key")).join(items.select("item", F.explode("keys").alias("key")), "key").select("place", "item").distinct()
    candidates = met.join(regions.select("place", "doc", "start", "region").dropDuplicates(["place"]), "place").join(items.select("item", "words"), "item")
    # Few bytes but much work: a fixed number of tasks, as they would be merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checked = candidates.select("doc", "start", "region", "item", "words").repartition(tasks).mapInArrow(_verify, f"doc {id_type}, item {item_type}, edits int, item_words int, last_word long")
    best = checked.unionByName(short_copies(texts, known)).groupBy("doc", "item").agg(F.min(F.struct("edits", "last_word", "item_words")).alias("best"))
    return best.select(F.col("doc").alias(id_column), F.col("item").alias(item_id), "best.edits", "best.item_words", "best.last_word")
