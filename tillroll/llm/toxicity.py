"""Toxicity scores by a linear classifier over character n-grams.

A text is the set of its n-grams of lower-cased bytes, hashed into slots. Each slot is
scaled by its naive Bayes log-count ratio, how much more often toxic texts hold it, and a
logistic regression is fitted on the scaled slots. It learns from a sample of labelled
texts of bounded size; every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.session import materialize

NGRAM_BYTES = (4, 5, 6)
SLOT_BITS = 19
# Labelled texts of each class that the classifier learns from at most.
SAMPLE_PER_CLASS = 2500
# Slots held by fewer texts of the sample are not used.
LEAST_TEXTS = 4
# ... and neither are those whose count among toxic texts is within so many standard
# deviations of chance, unless only toxic texts hold them.
LEAST_DEVIATIONS = 3.5
PENALTY = 0.02
STEPS = 150


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each text to be toxic; an empty one gets that of no evidence."""
        encoded = [t.encode().lower() for t in texts]
        ends = np.cumsum([len(t) for t in encoded])
        used, found = self.weights != 0, []
        for n, slot in ngram_slots(b"".join(encoded)):
            at = np.flatnonzero(used[slot])
            text = np.searchsorted(ends, at, "right")
            inside = at + n <= ends[text]
            found.append(text[inside] << SLOT_BITS | slot[at[inside]].astype(np.int64))
        held = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        evidence = np.bincount(held >> SLOT_BITS, weights=self.weights[held & (1 << SLOT_BITS) - 1], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + evidence, -500, 500)))


def ngram_slots(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the slot of the n-gram that starts at each byte."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    rolling = np.zeros(len(raw), np.uint64)
    for n in range(1, min(len(raw), max(NGRAM_BYTES)) + 1):
        rolling = rolling[: len(raw) - n + 1] * np.uint64(0x100000001B3) + raw[n - 1 :] + np.uint64(1)
        if n in NGRAM_BYTES:
            yield n, (rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def slots(text: str) -> np.ndarray:
    """The distinct slots of a text's n-grams, sorted."""
    seen = np.zeros(1 << SLOT_BITS, bool)
    for _, slot in ngram_slots(text.encode().lower()):
        seen[slot] = True
    return np.flatnonzero(seen)


def log_count_ratios(held: np.ndarray, toxic: np.ndarray, texts: int, toxic_texts: int) -> np.ndarray:
    """How much more often toxic texts hold each slot, as a log ratio; zero for slots that
    tell nothing. ``held`` and ``toxic`` count the texts, and the toxic ones, of each slot."""
    ratio = np.log((toxic + 1) / (toxic_texts + 2)) - np.log((held - toxic + 1) / (texts - toxic_texts + 2))
    # Slots whose share differs clearly between the classes, or that only toxic texts hold.
    share, base = held / texts, toxic_texts / texts
    spread = np.sqrt(np.maximum(held * base * (1 - base) * (1 - share), 1e-9))
    telling = (np.abs(toxic - held * base) >= LEAST_DEVIATIONS * spread) | (toxic == held)
    return np.where((held >= LEAST_TEXTS) & telling, ratio, 0)


def fit(texts: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> Classifier:
    """Fit on the slots of labelled texts (label 1: toxic), scaled by their log-count ratios."""
    size, y = 1 << SLOT_BITS, np.asarray(labels, float)
    if len(texts) == 0 or y.min() == y.max():
        return Classifier(np.zeros(size), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))) if len(texts) else 0.0)
    slot = np.concatenate(texts)
    row = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    scale = ratio[slot]
    weights, bias, momentum, shift = np.zeros(size), 0.0, np.zeros(size), 0.0
    # Steps follow each slot's own curvature, so that rare telling n-grams learn as fast.
    squares = np.zeros(size)
    for step in range(STEPS):
        z = bias + np.bincount(row, weights=weights[slot] * scale, minlength=len(y))
        error = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y) / len(y)
        slope = np.bincount(slot, weights=error[row] * scale, minlength=size) + PENALTY * weights / len(y)
        squares = 0.99 * squares + 0.01 * slope**2
        momentum = 0.9 * momentum + 0.1 * slope
        fix1, fix2 = 1 - 0.9 ** (step + 1), 1 - 0.99 ** (step + 1)
        weights -= 0.003 * (momentum / fix1) / (np.sqrt(squares / fix2) + 1e-5)
        shift = 0.9 * shift + 0.1 * error.sum()
        bias -= 0.5 * shift
    return Classifier(weights * ratio, bias)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, toxic = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            own = slots(text.as_py())
            held[own] += 1
            toxic[own] += label
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used]), pa.array(toxic[used])], names=["slot", "held", "toxic"])


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Classifier:
    """Learn from up to :data:`SAMPLE_PER_CLASS` labelled texts of each class whose
    ``labels`` row satisfies ``may_learn``, taken by a hash of the id.

    Several texts under one id count as texts of their own, equal ones once. The slots that
    tell the classes apart are chosen from counts; only these leave the executors.
    """
    known = labels.filter(may_learn & F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"))
    picked = [known.filter(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    # At most twice the sample size of ids and labels, whatever the size of the table.
    sample = F.broadcast(picked[0].unionByName(picked[1]).distinct())
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).join(sample, "id")
    texts = texts.withColumn("hash", F.xxhash64("text"))
    keys = texts.select("id", "hash", "label").distinct()
    keys = [keys.filter(F.col("label") == c).orderBy(F.xxhash64("id"), "id", "hash").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    texts = texts.join(F.broadcast(keys[0].unionByName(keys[1])), ["id", "hash", "label"]).dropDuplicates(["id", "hash", "label"])
    texts = materialize(texts.select("text", "label"), "labelled-texts")

    n, toxic_texts = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = np.zeros((2, 1 << SLOT_BITS))
    telling = F.col("held") >= LEAST_TEXTS
    summed = texts.mapInArrow(_count_slots, "slot long, held long, toxic long").groupBy("slot").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    for batch in summed.filter(telling).toArrow().to_batches():  # one row for each slot at most
        counts[:, batch.column("slot").to_numpy()] = batch.column("held").to_numpy(), batch.column("toxic").to_numpy()
    ratio = log_count_ratios(*counts, n, toxic_texts) if n else counts[0]
    shared = docs.sparkSession.sparkContext.broadcast(ratio != 0)

    def make():
        used = shared.value
        return lambda ts: [[(own := slots(t))[used[own]].astype(np.uint32).tobytes() for t in ts]]

    rows = map_texts(texts, ["label"], "text", "slots binary", make).collect()
    return fit([np.frombuffer(r["slots"], np.uint32) for r in rows], np.array([r["label"] for r in rows]), ratio)


def toxicity(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row.

    Null texts count as empty ones. Nothing but the text is used.
    """
    weights = docs.sparkSession.sparkContext.broadcast(classifier)  # its size is fixed by SLOT_BITS

    def make():
        model = weights.value
        return lambda texts: [model.scores(texts)]

    scored = map_texts(docs, [id_column], text_column, "score double", make)
    return scored.select(id_column, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
