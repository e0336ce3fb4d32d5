"""Log probabilities of texts under a weighted backoff automaton.

Word sequences of up to :data:`LONGEST` words are counted over all training texts. Those
seen at least :data:`LEAST_COUNT` times are arcs: from the state of all their words but the
last, taking the last one. Every word is a state, and so is every sequence of an arc but the
longest ones. A state's failure arc leads to the state without its first word, in the end to
the root, and takes no word. The root has an arc for every word and one for unknown words. Discounted counts are interpolated with what the
shorter state gives, so that a failure arc carries just the weight that the discounts free.

A text is read once from left to right. Each word takes its arc from the current state, or
failure arcs until there is one, and the logarithms of all arcs taken add up to the score.

States and arcs grow with the corpus, so no task holds them all. Texts are read in blocks. A
block asks the distributed table for the counts of its own sequences, builds the part of the
automaton that it can reach, and walks through that. Only sequences with a fixed share of the
tokens, whose number is bounded by it, are known to every task.

Sequences take several times the room of their texts. They are counted, and texts are scored, in
a few passes that each shuffle one share of them, and whose shuffle files go before the next.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import groups_by_length
from tillroll.llm.hashing import mix, words
from tillroll.session import materialize_in_turn, short_lived_shuffles

# Words in the longest sequences.
LONGEST = 3
# Least share of the training tokens for counts that every task knows. There are at most
# 1 / share of them for each length. Blocks ask for all others.
STATE_SHARE = 2e-6
# A sequence seen once says little about the next text.
LEAST_COUNT = 2
DISCOUNT = 0.75
# Closes every text and stands before it.
END = np.uint64(0x5851F42D4C957F2D)
# The root, which is the state before single words.
ROOT = np.uint64(0)
# Characters read before their sequences are dealt out, and characters of the corpus for each
# part that they are dealt to, which bounds the memory of a task.
CHARS_PER_BLOCK = 2_000_000
CHARS_PER_PART = 12_000_000
# Passes that count sequences, each a share of them, and passes that score texts.
COUNT_PASSES = 3
SCORE_PASSES = 3
# Bytes of a hash that questions leave out. Six suffice among the few million sequences of a part.
UNASKED = 2


class Known(NamedTuple):
    """Sequences by ascending hash, with their counts and the weight (in counts) that their
    failure arcs carry. A zero closes both, so that index -1 means an unknown sequence."""

    keys: np.ndarray
    n: np.ndarray
    left: np.ndarray


class Model(NamedTuple):
    """``counts`` has a row for every word and every arc: ``key``, the hash of the whole
    sequence; ``state``, the one it leaves (:data:`ROOT` for single words); and its count
    ``n``. ``states`` has ``key``, ``n`` and ``left``, the weight of the failure arc in counts."""

    tokens: int
    types: int
    unknown: float  # probability of all unknown words together
    counts: DataFrame
    states: DataFrame
    known: Known

    def share(self) -> float:
        """What the root gives a word for each time it was seen."""
        return (1 - self.unknown) / max(1, self.tokens)


class Sequences(NamedTuple):
    """The different sequences of one length in a block of texts."""

    keys: np.ndarray  # ascending
    states: np.ndarray  # the state that each one leaves
    last: np.ndarray  # position of the last word in one of its places
    n: np.ndarray
    of_token: np.ndarray  # index of the sequence that ends with each token, or -1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text with :data:`END` after them, and the number of both in each text."""
    found = [words(texts[start:end]) for start, end in groups_by_length(texts)]
    hashes, counts = (np.concatenate([getattr(f, name) for f in found]) for name in ("hashes", "counts"))
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def occurrences(found: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All places of sequences of one word, of two and so on, each within one text and the end
    before it: position of the last word, state that the sequence leaves, and its hash."""
    opens = np.cumsum(sizes) - sizes
    closed = np.zeros(len(found) + 1, bool)
    closed[opens] = closed[-1] = True
    at = np.arange(len(found))
    yield at, np.full(len(found), ROOT), found
    states = np.roll(found, 1)
    states[opens] = END
    while True:
        keys = mix(states * np.uint64(3) + found[at])
        yield at, states, keys
        longer = ~closed[at + 1]
        at, states = at[longer] + 1, keys[longer]


def sequences(found: np.ndarray, sizes: np.ndarray) -> Iterator[Sequences]:
    """The different sequences of one word, of two and so on."""
    for at, states, keys in occurrences(found, sizes):
        unique, index, n = np.unique(keys, return_inverse=True, return_counts=True)
        place = np.zeros(len(unique), np.int64)
        place[index] = np.arange(len(keys))
        of_token = np.full(len(found), -1)
        of_token[at] = index
        yield Sequences(unique, states[place], at[place], n, of_token)


def _up_to(length: int, *block) -> list[Sequences]:
    return list(islice(sequences(*block), length))


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that gets some of the keys, with their indexes in order."""
    part = (keys % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for i in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(i), order[ends[i - 1] if i else 0 : ends[i]]


def _packed(values: np.ndarray, dropped: int = 0) -> bytes:
    """Numbers byte by byte, all first bytes before all second ones, without the ``dropped``
    lowest. Small numbers and the upper bytes of ascending hashes then take a fraction of
    their size in a shuffle."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8)[:, dropped:].T.tobytes(), 1)


def _unpacked(values: pa.BinaryScalar, kind: type, dropped: int = 0) -> np.ndarray:
    """Numbers of eight bytes as they were packed, with zeros for the dropped ones."""
    read = np.frombuffer(zstandard.decompress(values.as_buffer()), np.uint8).reshape(8 - dropped, -1)
    return np.pad(read.T, ((0, 0), (dropped, 0))).ravel().view(kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _summed(keys: np.ndarray, states: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of equal sequences added up."""
    order = np.argsort(keys)
    opens = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return keys[order[opens]], states[order[opens]], np.add.reduceat(n[order], opens) if len(n) else n


def _counts(texts: DataFrame, parts: int, longest: int, turn: int, turns: int) -> DataFrame:
    """``key``, ``state`` and ``n`` of the words and arcs whose turn it is."""
    block = pa.schema([("part", pa.int32()), ("key", pa.binary()), ("state", pa.binary()), ("n", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for start, end in groups_by_length(rows, CHARS_PER_BLOCK):
                made = []
                for _, states, keys in islice(occurrences(*tokens(rows[start:end])), longest):
                    mine = (keys >> np.uint64(32)) % np.uint64(turns) == turn  # parts go by the lower bits
                    made.append((keys[mine], states[mine]))
                keys, states = map(np.concatenate, zip(*made, strict=True))
                keys, states, n = _summed(keys, states, np.ones(len(keys), np.int64))
                yield _batch([(i, _packed(keys[at]), _packed(states[at]), _packed(n[at])) for i, at in _dealt(keys, parts)], block)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)), []
        merged = lambda: _summed(*(np.concatenate(x) for x in zip(total, *waiting, strict=True)))
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("key", "state", "n")), strict=True):
                waiting.append([_unpacked(cell, kind) for cell, kind in zip(row, (np.uint64, np.uint64, np.int64), strict=True)])
            if sum(len(x[0]) for x in waiting) > max(1_000_000, len(total[0])):
                total, waiting = merged(), []
        keys, states, n = merged()
        kept = (states == ROOT) | (n >= LEAST_COUNT)
        yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (keys.view(np.int64), states.view(np.int64), n)], names=["key", "state", "n"])

    blocks = texts.mapInArrow(count, "part int, key binary, state binary, n binary")
    return blocks.repartitionById(parts, "part").mapInArrow(add, "key long, state long, n long")


def _parts(texts: DataFrame) -> int:
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // CHARS_PER_PART)


def _added(keys: np.ndarray, n: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of equal sequences added up."""
    unique, index = np.unique(keys, return_inverse=True)
    return unique, np.bincount(index, n, len(unique)).astype(np.int64), np.bincount(index, left, len(unique))


def _known(keys: np.ndarray, n: np.ndarray, left: np.ndarray) -> Known:
    order = np.argsort(keys.view(np.uint64))
    return Known(keys.view(np.uint64)[order], np.append(n[order], 0), np.append(left[order], 0.0))


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Count the word sequences of all texts of ``docs``."""
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
    parts = _parts(texts)
    counts = materialize_in_turn([_counts(texts, parts, LONGEST, i, COUNT_PASSES) for i in range(COUNT_PASSES)], "sequence-counts")
    single = F.col("state") == int(ROOT)
    total, types, once = counts.filter(single).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()

    # A state is left as often as it is seen, by the end of its text if by nothing else.
    taken = counts.filter(~single).groupBy(F.col("state").alias("key")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    left = (F.col("n") - F.coalesce("taken", F.lit(0.0))).alias("left")
    states = counts.join(taken, "key", "left").select("key", "n", left)
    frequent = F.col("n") >= max(LEAST_COUNT, STATE_SHARE * total)  # bounds what is gathered
    with short_lived_shuffles(docs.sparkSession):
        known = _known(*(c.to_numpy() for c in states.filter(frequent).toArrow().columns))
    return Model(int(total), int(types), (once + 0.5) / (total + 1) if total else 1.0, counts, states, known)


class Automaton(NamedTuple):
    """The part of the automaton along the words of a block. A state is known by its number of
    words, which are the ones just read; the root has none. Both tables have a row for every
    word to read and a column for every state that it may be read in."""

    weights: np.ndarray  # of all failure arcs up to the first state with an arc for the word, and of that arc
    leads_to: np.ndarray  # the state behind that arc

    def score(self, start: int, end: int, state: int) -> float:
        """Read words from left to right and add up the weights of all arcs taken."""
        weights, leads_to, total = memoryview(self.weights), memoryview(self.leads_to), 0.0
        for word in range(start, end):
            total += weights[word, state]
            state = leads_to[word, state]
        return total


def automaton(found: list[Sequences], n: np.ndarray, left: np.ndarray, unknown: float, share: float) -> Automaton:
    """Build the states and arcs for the sequences of a block from their counts ``n`` and the
    weights ``left``, which follow each other by length."""
    size, text = len(found[0].keys), found[0].of_token
    weights, leads_to = np.empty((len(text), len(found))), np.empty((len(text), len(found)), np.int8)
    chance = np.where(n[:size] > 0, n[:size] * share, unknown)
    weights[:, 0], leads_to[:, 0] = np.log10(chance)[text], (n[:size] > 0)[text]
    carried = np.where(n > 0, left / np.maximum(n, 1), 1.0)
    start = size
    for length, (shorter, s) in enumerate(zip(found, found[1:], strict=False), 1):
        own = n[start : start + len(s.keys)]
        if length == 1:
            state = _lookup(shorter.keys, s.states)  # the first word of a text follows an end
        else:
            state = start - len(shorter.keys) + shorter.of_token[s.last - 1]
        lower = shorter.of_token[s.last]  # an arc's shorter sequence is an arc too
        chance = np.maximum(own - DISCOUNT, 0) / np.maximum(n[state], 1) + carried[state] * chance[lower]
        # No word is read in a state that doesn't stand before it, so those rows stay as they are.
        weights[:, length], leads_to[:, length] = weights[:, length - 1], leads_to[:, length - 1]
        at = np.flatnonzero(s.of_token >= 0)
        sequence = s.of_token[at]
        is_arc = (own >= LEAST_COUNT)[sequence]
        weights[at, length] = np.where(is_arc, np.log10(chance)[sequence], np.log10(carried[state])[sequence] + weights[at, length - 1])
        if length + 1 < len(found):  # the longest sequences have no arcs and fail at no cost
            leads_to[at[is_arc], length] = length + 1
        start += len(s.keys)
    return Automaton(weights, leads_to)


def _told(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row with a part's share of the counts. What several rows say of a sequence adds up."""
    said = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    parts = set()
    for batch in batches:
        parts.update(batch.column("part").to_pylist())
        for row in zip(*(batch.column(name) for name in ("keys", "n", "left")), strict=True):
            said.append([_unpacked(cell, kind) for cell, kind in zip(row, (np.int64, np.int64, float), strict=True)])
    table = _known(*_added(*map(np.concatenate, zip(*said, strict=True))))
    yield _batch([(part, None, None, None, *map(_packed, (table.keys, table.n[:-1], table.left[:-1]))) for part in parts], schema)


def _answers(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Answer each block's questions from the part's share of the counts, which comes first."""
    table = _known(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    short = table.keys
    for batch in batches:
        rows = []
        for i, (part, block) in enumerate(zip(batch.column("part").to_pylist(), batch.column("block").to_pylist(), strict=True)):
            cell = lambda name: batch.column(name)[i]
            if block is None:
                table = _known(*(_unpacked(cell(name), kind) for name, kind in (("keys", np.int64), ("n", np.int64), ("left", float))))
                short = table.keys >> np.uint64(8 * UNASKED)
            elif cell("ids").is_valid:
                rows.append((part, block, cell("ids").values, cell("texts").as_py(), None, None))
            else:
                at = _lookup(short, _unpacked(cell("keys"), np.uint64, UNASKED) >> np.uint64(8 * UNASKED))
                rows.append((part, block, None, None, _packed(table.n[at]), _packed(table.left[at])))
        yield _batch(rows, schema)


def log_probabilities(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows that ``may_learn`` selects and score every whole text.

    For every row: its id, ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (sum of decimal log shares of
    single tokens, half a count added to each) and ``score`` (decimal log probability of
    the text). A null or empty text is just an end. All unknown words are one event.
    Without training texts every token is unknown and certain.
    """
    model = train(docs.filter(may_learn), text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model.known)
    total, types, unknown, share, longest = model.tokens, model.types, model.unknown, model.share(), LONGEST

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    parts = _parts(texts)
    id_type = docs.schema[id_column].dataType.simpleString()
    asked = StructType.fromDDL(f"part int, block long, ids array<{id_type}>, texts binary, keys binary, n binary, left binary")
    asked_schema = to_arrow_schema(asked)
    answered = StructType([f for f in asked if f.name != "keys"])
    answered_schema = to_arrow_schema(answered)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.keys
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in groups_by_length(rows, CHARS_PER_BLOCK):
                keys = np.concatenate([s.keys for s in _up_to(longest, *tokens(rows[start:end]))])
                keys = keys[_lookup(known, keys) < 0]
                made = [(block % parts, block, ids[start:end], zstandard.compress(json.dumps(rows[start:end], ensure_ascii=False).encode(), 1), None, None, None)]
                made += [(i, block, None, None, _packed(keys[x], UNASKED), None, None) for i, x in _dealt(keys, parts)]
                yield _batch(made, asked_schema)
                block += 1

    def deal_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.keys
        for batch in batches:
            keys, states, n = (c.to_numpy() for c in batch.columns)
            arc = states.view(np.uint64) != ROOT
            # An arc tells its own count, and its state what the arc takes of the state's.
            told = np.concatenate([keys, states[arc]]), np.concatenate([n, 0 * n[arc]]), np.concatenate([n, DISCOUNT - n[arc]])
            asked_for = _lookup(known, told[0].view(np.uint64)) < 0
            keys, n, left = _added(*(x[asked_for] for x in told))
            yield _batch([(i, None, None, None, *map(_packed, (keys[x], n[x], left[x]))) for i, x in _dealt(keys.view(np.uint64), parts)], asked_schema)

    def read(table: pa.Table) -> pa.Table:
        mine = table.filter(table["ids"].is_valid())
        ids = mine["ids"].combine_chunks().flatten()
        hashes, sizes = tokens(json.loads(zstandard.decompress(mine["texts"][0].as_buffer())))
        known = shared.value
        found = _up_to(longest, hashes, sizes)
        text = found[0].of_token
        keys = np.concatenate([s.keys for s in found])
        at = _lookup(known.keys, keys)
        n, left = known.n[at], known.left[at]
        open_questions = np.flatnonzero(at < 0)
        answers = table.filter(table["ids"].is_null())
        row_of = {part: i for i, part in enumerate(answers["part"].to_pylist())}
        for part, x in _dealt(keys[open_questions], parts):
            row = row_of[part]
            n[open_questions[x]], left[open_questions[x]] = _unpacked(answers["n"][row], np.int64), _unpacked(answers["left"][row], float)

        walk = automaton(found, n, left, unknown, share)
        first = int(n[_lookup(found[0].keys, np.array([END]))[0]] > 0)
        ends = np.cumsum(sizes)
        scores = [walk.score(end - size, end, first) for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
        seen = n[: len(found[0].keys)][text]
        base = np.log10((seen + 0.5) / (total + 0.5 * (types + 1)))
        sums = [np.add.reduceat(x, ends - sizes) for x in ((seen > 0).astype(np.int64), base)]
        return pa.table([ids, pa.array(sizes, pa.int64()), *sums, scores], names=["id", "n_tokens", "n_known", "base_score", "score"])

    shares = model.counts.mapInArrow(deal_counts, asked).repartitionById(parts, "part")
    told = materialize_in_turn([shares.mapInArrow(lambda batches: _told(batches, asked_schema), asked)], "dealt-counts")

    def score(some: DataFrame) -> DataFrame:
        questions = some.mapInArrow(ask, asked).unionByName(told)
        dealt = questions.repartitionById(parts, "part").sortWithinPartitions("block")
        answers = dealt.mapInArrow(lambda batches: _answers(batches, answered_schema), answered)
        return answers.groupBy("block").applyInArrow(read, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")

    turn = F.pmod(F.xxhash64("id", "text"), F.lit(SCORE_PASSES))
    scored = materialize_in_turn([score(texts.filter(turn == i)) for i in range(SCORE_PASSES)], "text-scores")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
