"""Ranked lexical search: the best documents of a whole corpus for each text of a query set.

A term is a run of letters, digits and non-ASCII characters, with only A-Z lower-cased. Rare
terms weigh more, repeats of a term in a document count less and less, and long documents
need more of them.

The corpus is read once. Every document keeps the counts of the terms that some query has.
Tasks then search these counts block by block. For one query, the documents of a block are
grouped by the mask of query terms they hold. A mask bounds the score of all its documents,
so masks are evaluated from the highest bound down until no other one can reach the best
``limit`` scores found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import materialize

# Query texts are broadcast in blocks of about this many bytes; each takes one more pass.
QUERY_BYTES = 4 << 20
# Bytes of a text that are split into terms at once.
SLICE_BYTES = 1 << 20
# A block of documents is searched when it has this many counts of query terms.
BLOCK_COUNTS = 2_000_000
_NO_ID = np.iinfo(np.int64).min  # stands for a null id, which sorts first


def _term_bytes() -> bytes:
    """Translation of bytes that lower-cases A-Z and turns all that ends a term into spaces."""
    kept = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
    return bytes(b if b in kept else 32 for b in range(256)).lower()


TERM_BYTES = _term_bytes()


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Query(NamedTuple):
    """Term numbers of a query text and how often it repeats each."""

    terms: np.ndarray
    repeats: np.ndarray


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, the number of all terms, and the numbers and counts of those in the
    vocabulary as arrays of 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = "doc_id long, n_terms long, terms binary, counts binary"
    names = ["doc_id", "n_terms", "terms", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                total, counts = 0, Counter()
                for part in terms(text.as_py()):
                    total += len(part)
                    counts.update(filter(known.__contains__, part))
                sizes.append(total)
                found.append(counts)
            numbers = [np.array([known[t] for t in c], np.int32).tobytes() for c in found]
            repeats = [np.array(list(c.values()), np.int32).tobytes() for c in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.binary()), pa.array(repeats, pa.binary())], names=names
            )

    return kept.mapInArrow(run, schema)


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(held[term], pa.int64())], names=["term", "n"])

    frequencies = np.zeros(size, np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequencies[row[0]] = row[1]
    return frequencies


class Block:
    """Counts of query terms in a block of documents, ordered by term."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int):
        table = pa.Table.from_batches(batches)
        self.ids = table.column("doc_id").fill_null(int(_NO_ID)).to_numpy()
        held = table.column("terms").to_pylist()
        term = np.frombuffer(b"".join(held), np.int32)
        count = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).astype(np.int64)
        doc = np.repeat(np.arange(len(held)), [len(x) // 4 for x in held])
        length = 75 + (25 * table.column("n_terms").to_numpy() * n_docs) // max(n_terms, 1)
        order = np.argsort(term, kind="stable")
        term, self.docs, count = term[order], doc[order], count[order]
        self.scores = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * length[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, term, self.scores)

    def score(self, docs: np.ndarray, query: Query) -> np.ndarray:
        """Exact scores of some documents, given in ascending order."""
        total = np.zeros(len(docs), np.int64)
        for t, repeats in zip(query.terms, query.repeats):
            held = self.docs[self.starts[t] : self.starts[t + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                total += np.where(held[at] == docs, repeats * self.scores[self.starts[t] + at], 0)
        return total

    def masks(self, query: Query, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, the group of each by the mask of
        terms it holds, and the highest score that each group allows. ``bounds`` has the
        terms' highest scores in descending order."""
        # Documents without any of the first terms can't reach the score by the others.
        left = np.cumsum(bounds[::-1])[::-1]
        needed = int(np.searchsorted(-left, -least, side="right"))
        words = np.zeros((len(self.ids), -(-len(bounds) // 64)), np.uint64)
        some = np.zeros(len(self.ids), bool)
        for i, t in enumerate(query.terms):
            held = self.docs[self.starts[t] : self.starts[t + 1]]
            words[held, i // 64] |= np.uint64(1 << (i % 64))
            if i < needed:
                some[held] = True
        docs = np.flatnonzero(some)
        group, first = np.zeros(len(docs), np.int64), np.zeros(min(len(docs), 1), np.int64)
        for word in words[docs].T:
            values, number = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * len(values) + number, return_index=True, return_inverse=True)
        bits = np.unpackbits(words[docs[first]].astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, : len(bounds)]
        return docs, group, bits.astype(np.int64) @ bounds


class Best:
    """The best documents found so far for one query."""

    def __init__(self, limit: int):
        self.limit = limit
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[kept]]), np.concatenate([self.scores, scores[kept]])
        order = np.lexsort((ids, -scores))[: self.limit]
        self.ids, self.scores = ids[order], scores[order]

    def search(self, block: Block, query: Query) -> None:
        bounds = query.repeats * block.highest[query.terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        query, bounds = Query(query.terms[order], query.repeats[order]), bounds[order]
        if bounds.sum() < self.least:
            return
        docs, group, highest = block.masks(query, bounds, self.least)
        by_group = np.argsort(-highest[group], kind="stable")
        docs, highest = docs[by_group], highest[group][by_group]
        start, size = 0, 4 * self.limit
        while start < len(docs) and highest[start] >= self.least:
            # The documents of a mask have equal bounds and stay together.
            end = int(np.searchsorted(-highest, -highest[min(start + size, len(docs)) - 1], side="right"))
            some = np.sort(docs[start:end])
            self.add(block.ids[some], block.score(some, query))
            start, size = end, 2 * size


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    gathered, counts = [], 0
    for batch in batches:
        gathered.append(batch)
        counts += batch.column(2).nbytes // 4
        if counts >= BLOCK_COUNTS:
            yield gathered
            gathered, counts = [], 0
    if gathered:
        yield gathered


def best_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 20, id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id"
) -> DataFrame:
    """The ``limit`` best documents for every query text: the query's id, ``rank`` from 1,
    ``doc_id`` and ``score``. Equal scores rank by ascending id, null first.

    Only documents that share a term with the query are returned. Null and empty texts have
    no terms. Every row of ``docs`` is a document of its own, repeated rows and ids too; equal
    rows of ``queries`` count once, different texts under one id are ranked separately. Ids of
    documents must be integers. Other columns are ignored.
    """
    asked = queries.select(F.col(query_column).alias("query_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    blocks = max(1, -(-size // QUERY_BYTES))
    found = None
    for n in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == n)
        part = _search(docs, some, limit, id_column, text_column)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("query_id", query_column)


def _search(docs: DataFrame, asked: DataFrame, limit: int, id_column: str, text_column: str) -> DataFrame:
    rows = asked.collect()
    counted = [sum((Counter(part) for part in terms(r["text"])), Counter()) for r in rows]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    queries = [Query(np.array([vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]
    vectors = materialize(term_counts(docs, vocabulary, id_column, text_column), "term-counts")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = document_frequencies(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequencies], np.int64)

    schema = StructType([asked.schema["query_id"], *StructType.fromDDL("query int, doc_id long, score long").fields])
    arrow_schema = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights, [r["query_id"] for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, ids = shared.value
        best = [Best(limit) for _ in queries]
        for gathered in _blocks(batches):
            block = Block(gathered, weights, n_docs, n_terms)
            for one, query in zip(best, queries):
                one.search(block, query)
        for i, one in enumerate(best):
            found = pa.array(one.ids, pa.int64(), mask=one.ids == _NO_ID)
            same = lambda value, kind: pa.array([value] * len(found), kind)
            yield pa.RecordBatch.from_arrays([same(ids[i], arrow_schema.field(0).type), same(i, pa.int32()), found, pa.array(one.scores)], schema=arrow_schema)

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = vectors.filter("length(terms) > 0").mapInArrow(run, schema).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= limit).select("query_id", "rank", "doc_id", "score")
