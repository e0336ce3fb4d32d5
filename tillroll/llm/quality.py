"""Choice of good documents by importance resampling.

Two generative models over hashed word n-grams are counted: one from texts labelled as
good, the target, and one from all texts. The target's model is smoothed by the other one. The
importance weight of a document is the ratio of its probabilities under the two. Documents are drawn without replacement in proportion
to the weights: Gumbel noise is added to each log weight, and the k largest sums win. The
noise comes from a hash of the id, or of the text where the id is null, so a draw can be
repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import groups_by_length, map_texts
from tillroll.llm.hashing import mix, words
from tillroll.session import materialize

SLOT_BITS = 13
# Texts labelled as good that the target model is counted from at most.
TARGET_TEXTS = 20_000
# Each slot's count in the target is mixed with the count that texts of all kinds would give,
# and with so many more. So chance in few counts says little, and a language that the labelled
# texts hold slightly too seldom doesn't add up against long documents.
PRIOR_COUNTS = 5.0
SEED = 8


# All pairs of a word with itself count as one pair, so that stuttering texts stand out.
SAME_WORD_TWICE = np.uint64(0xD1B54A32D192ED03)


def ngram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the single words and word pairs of texts, and the text of each."""
    found = words(texts, "apart")
    text = np.repeat(np.arange(len(texts)), found.counts)
    first, second = found.hashes[:-1], found.hashes[1:]
    pairs = np.where(first == second, SAME_WORD_TWICE, mix(first * np.uint64(3) + second))[text[:-1] == text[1:]]
    slot = np.concatenate([found.hashes, pairs]) >> np.uint64(64 - SLOT_BITS)
    return slot.astype(np.int64), np.concatenate([text, text[:-1][text[:-1] == text[1:]]])


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        texts, good = batch.column("text").to_pylist(), batch.column("good").to_numpy(zero_copy_only=False)
        for start, end in groups_by_length(texts):
            slot, text = ngram_slots(texts[start:end])
            counts[0] += np.bincount(slot, minlength=1 << SLOT_BITS)
            counts[1] += np.bincount(slot[good[start:end][text]], minlength=1 << SLOT_BITS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["slot", "all", "target"])


def log_ratios(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """For each slot, the log of its probability in the target over that in all texts."""
    good = labels.filter(F.col(label_column) == 1).select(F.col(id_column).alias("id")).distinct()
    good = good.orderBy(F.xxhash64("id"), "id").limit(TARGET_TEXTS).withColumn("good", F.lit(True))
    marked = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(good), "id", "left")
    marked = marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
    summed = marked.mapInArrow(_count_slots, "slot long, all long, target long").groupBy("slot").agg(F.sum("all").alias("all"), F.sum("target").alias("target"))
    counts = np.zeros((2, 1 << SLOT_BITS))
    for row in summed.collect():  # one row for each slot at most
        counts[:, row["slot"]] = row["all"], row["target"]
    if not counts[1].any():
        return np.zeros(1 << SLOT_BITS)
    every = counts[0] / counts[0].sum()
    expected = every * counts[1].sum()
    ratio = (counts[1] + expected + PRIOR_COUNTS) / (2 * expected + PRIOR_COUNTS)
    return np.log(ratio / (every * ratio).sum())  # the target's probabilities add up to one


def log_weights(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """``id_column``, the ``carried`` columns and the ``log_weight`` of every whole text; 0
    for one without words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # its size is fixed by SLOT_BITS

    def make():
        def run(texts):
            slot, text = ngram_slots(texts)
            return [np.bincount(text, weights=shared.value[slot], minlength=len(texts))]

        return run

    return map_texts(docs, [id_column, *carried], text_column, "log_weight double", make)


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value of a column, without sorting it.

    The range that holds it is cut into bins and narrowed until few distinct values are
    left, so the Spark driver never sees more than a bounded number of rows.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while True:
        inside = rows.filter(value.between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width <= low:
            return high
        bins = inside.groupBy(F.least(F.floor((value - low) / width), F.lit(999)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r["low"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if row["n"] <= few:
            values = [r[0] for r in rows.filter(value.between(low, high)).select(value).collect()]
            return sorted(values, reverse=True)[k - 1]


def noise(id_column: str, text_column: str, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on a seed and the id alone, or on the text where
    the id is null, so that documents without an id are drawn one by one."""
    text = F.when(F.col(id_column).isNull(), F.col(text_column))  # a null adds nothing to a hash
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, labels: DataFrame, k: int | None = None, id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """For every row its id, the ``carried`` columns, ``log_weight``, ``sample_key`` and
    whether it is ``kept``.

    ``k`` documents with the largest keys are kept, more only if keys are equal, as in
    repeated rows. By default k is the sum of all weights, none counted above 1: the size
    of a sample that takes every document at least as likely in the target as among all
    texts. Without labels every weight is 1 and all rows are kept. Texts without words,
    null ones too, weigh 1.
    """
    ratios = log_ratios(docs, labels, id_column, text_column)
    weighted = log_weights(docs.withColumn("_noise", noise(id_column, text_column)), ratios, id_column, text_column, [*carried, "_noise"])
    keyed = materialize(weighted.withColumn("sample_key", F.col("log_weight") + F.col("_noise")).drop("_noise"), "sample-keys")
    total, size = keyed.agg(F.sum(F.least(F.lit(1.0), F.exp(F.least("log_weight", F.lit(0.0))))), F.count(F.lit(1))).first()
    if k is None:
        k = round(total or 0)
    least = kth_largest(keyed, "sample_key", k) if 0 < k < size else float("-inf" if k else "inf")
    return keyed.withColumn("kept", F.col("sample_key") >= F.lit(least))
