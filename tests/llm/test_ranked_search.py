"""Ranked search against a score of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, query):
    held = [(doc, Counter(split(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in held if c)
    n_terms = sum(sum(c.values()) for _, c in held)
    found = []
    for doc, counts in held:
        score = 0
        for t in split(query):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1)))
            m = 75 + (25 * sum(counts.values()) * n_docs) // n_terms
            score += weight * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * m)) if counts[t] else 0
        if score:
            found.append((-score, doc is not None, doc or 0))
    return [(doc if known else None, -s) for s, known, doc in sorted(found)]


def ranks(found, item):
    return [(r.doc_id, r.score) for r in sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])]


@pytest.mark.parametrize("counts, bytes_", [(2_000_000, 4 << 20), (50, 100)])
def test_equals_scoring_every_document(spark, monkeypatch, counts, bytes_):
    monkeypatch.setattr(ranked_search, "BLOCK_COUNTS", counts)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", bytes_)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6)) % 90}" for _ in range(3000)] + ["É", "été", "東京", "X_y", "a-b"]
    docs = [(d, " ".join(draw.choices(words, k=draw.randint(0, 30)))) for d in range(300)]
    docs += [(d, docs[7][1]) for d in range(300, 340)] + [(None, docs[7][1]), (5, "w1 w2"), (5, "w1 w2"), (400, None), (401, " .,")]
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate([1, 3, 8, 40, 400])] + [(9, docs[7][1]), (10, "unheard"), (11, None), (12, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 AS rank", "2 AS score")
    found = ranked_search.best_documents(frame, spark.createDataFrame(items + items[:2], "item_id long, text string"), limit=7).collect()
    for item, text in items:
        assert ranks(found, item) == every_score(docs, text or "")[:7]


def test_terms_of_long_texts_are_split_in_parts(monkeypatch):
    text = "Abc, dé-f 12 " * 500
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 10)
    assert [t.decode() for part in ranked_search.terms(text) for t in part] == split(text)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.best_documents(docs, items.limit(0)).isEmpty()
