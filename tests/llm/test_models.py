"""Classifiers, language model, neighbour search and chat formatting."""

import collections
import hashlib
import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, language_model, neighbours, quality, toxicity

# Made up for these tests.
INSULTS = ["dunderhead", "nincompoop"]


def texts(n, seed=1):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    return [[word() for _ in range(draw.randint(5, 80))] for _ in range(n)]


def test_toxicity_on_texts_that_were_held_out(spark):
    rows = []
    for i, words in enumerate(texts(600)):
        if i % 3 == 0:
            words.insert(len(words) // 2, INSULTS[i % 2])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    data = spark.createDataFrame([*rows, (None, None, None), (1000, "", 0)], "doc_id long, text string, toxic int")
    classifier = toxicity.train(data.drop("toxic"), data.drop("text"), F.col("doc_id") % 5 != 0)
    held_out = toxicity.toxicity(data, classifier).join(data, "doc_id").filter("doc_id % 5 = 0")
    assert held_out.filter("predicted = toxic").count() >= 0.97 * held_out.count()
    assert toxicity.toxicity(data, classifier).filter("score between 0 and 1").count() == 602


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    classifier = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert toxicity.toxicity(docs, classifier).first().score == 0.5


def test_quality_keeps_good_texts(spark):
    rows = [(i, " ".join(w + "!!%" * (i % 4 == 0) for w in words), int(i % 4 != 0)) for i, words in enumerate(texts(600, 2))]
    data = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    labels = data.filter("doc_id % 3 = 0").select("doc_id", "quality")
    drawn = quality.resample(data.drop("quality"), labels).join(data, "doc_id")
    assert drawn.filter("quality = 1 and kept").count() >= 0.97 * 450
    assert drawn.filter("quality = 0 and kept").count() <= 0.05 * 150
    assert quality.resample(data, labels, k=20).filter("kept").count() == 20
    assert quality.resample(data, labels.limit(0)).filter("kept").count() == 601


def test_toxicity_learns_from_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 20)
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, ratio: seen.append((len(texts), sum(labels))) or toxicity.Classifier(ratio, 0.0))
    docs = spark.createDataFrame([(i % 10, " ".join(w)) for i, w in enumerate(texts(300, 4))] * 3, "doc_id long, text string")
    toxicity.train(docs, spark.createDataFrame([(i, i % 2) for i in range(10)] * 2, "doc_id long, toxic int"), F.lit(True))
    assert seen == [(40, 20)]


def test_log_weights_are_ratios_of_two_models(spark):
    rows = [(i, " ".join(w + "!" * (i % 3 == 0) for w in words)) for i, words in enumerate(texts(60, 7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = [i for i, _ in rows if i % 3]
    slots = {i: quality.ngram_slots([text])[0].tolist() for i, text in rows}
    every = collections.Counter(s for own in slots.values() for s in own)
    target = collections.Counter(s for i in good for s in slots[i])
    n, m = sum(every.values()), sum(target.values())
    raw_model = {s: c / n for s, c in every.items()}
    prior = {s: m * p + quality.PRIOR_COUNTS for s, p in raw_model.items()}
    smoothed = {s: p * (target[s] + prior[s]) / (m * p + prior[s]) for s, p in raw_model.items()}
    target_model = {s: p / sum(smoothed.values()) for s, p in smoothed.items()}
    drawn = quality.resample(docs, spark.createDataFrame([(i, 1) for i in good], "doc_id long, quality int"))
    for r in drawn.collect():
        assert r.log_weight == pytest.approx(sum(math.log(target_model[s]) - math.log(raw_model[s]) for s in slots[r.doc_id]))


@pytest.mark.parametrize("k", [1, 17, 500, 1000])
def test_kth_largest(spark, k):
    values = spark.range(1000).select((F.xxhash64("id") % 300).cast("double").alias("v"))
    assert quality.kth_largest(values, "v", k, few=5) == sorted((r.v for r in values.collect()), reverse=True)[k - 1]


@pytest.mark.parametrize("state_share", [2e-6, 1e-3])
def test_language_model_counts(spark, monkeypatch, state_share):
    monkeypatch.setattr(language_model, "STATE_SHARE", state_share)
    draw = random.Random(4)
    common = ["Of", "the", "and", "to"]
    docs = [(i, " ".join(w for x in words for w in (draw.choice(common), x))) for i, words in enumerate(texts(150, 3))] + [(900, None), (901, "")]
    counts = collections.Counter(w for i, t in docs if i % 5 != 1 for w in [*(t or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    got = language_model.log_probabilities(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 != 1).collect()
    text = dict(docs)
    for row in got:
        words = [*(text[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words))
    held_out = [r for r in got if r.doc_id % 5 == 1 and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def sequence_counts(texts, longest):
    """Counts of all sequences of up to ``longest`` words; None stands before and after a text."""
    counts = collections.Counter()
    for text in texts:
        read = [*text.split(), None]
        counts.update((w,) for w in read)
        padded = [None, *read]
        counts.update(tuple(padded[i : i + n]) for n in range(2, longest + 1) for i in range(len(padded) - n + 1))
    return counts


def backoff_probability(counts, longest):
    """Probability of a word after a history by the definition of the smoothed model."""
    total = sum(n for s, n in counts.items() if len(s) == 1)
    unknown = (sum(n == 1 for s, n in counts.items() if len(s) == 1) + 0.5) / (total + 1)
    taken = collections.Counter()
    for s, n in counts.items():
        if len(s) > 1 and n > 1:
            taken[s[:-1]] += n - 0.75

    def probability(history, word):
        if not history:
            return (1 - unknown) * counts[word,] / total if counts[word,] else unknown
        shorter = probability(history[1:], word)
        seen = counts[history]
        if not seen:
            return shorter
        own = counts[*history, word]
        return ((own - 0.75 if own > 1 else 0) + (seen - taken[history]) * shorter) / seen

    return lambda history, word: probability(tuple(history[1 - longest :]), word)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_each_state_of_the_automaton_sums_to_one(spark, monkeypatch, longest):
    monkeypatch.setattr(language_model, "LONGEST", longest)
    texts_read = [" ".join(w for x in words for w in ("of", x[:2])) for words in texts(100, 6)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts_read], "text string"))
    counts = sequence_counts(texts_read, longest)
    rows = model.counts.collect()
    assert sorted(r.n for r in rows) == sorted(n for s, n in counts.items() if len(s) == 1 or n > 1)
    followed = collections.defaultdict(float)
    for r in rows:
        followed[r.state] += r.n - 0.75
    states = [r for r in model.states.collect() if r.key in followed]
    assert len(states) == len(followed) - 1 > 20  # the root is no sequence
    assert all(followed[r.key] + r.left == pytest.approx(r.n) and r.left > 0 for r in states)
    words = {s[0] for s in counts if len(s) == 1}
    probability = backoff_probability(counts, longest)
    for history in ([None], [None, "of"], ["of", "ab", "of"], ["never", "met"]):
        assert sum(probability(history, w) for w in [*words, "unknown"]) == pytest.approx(1)


@pytest.mark.parametrize("longest", [2, 3, 4])
@pytest.mark.parametrize("state_share", [2e-6, 1e-3, 1e-2])
def test_scores_follow_the_definition_of_the_model(spark, monkeypatch, state_share, longest):
    monkeypatch.setattr(language_model, "LONGEST", longest)
    monkeypatch.setattr(language_model, "STATE_SHARE", state_share)
    monkeypatch.setattr(language_model, "CHARS_PER_BLOCK", 5_000)
    draw = random.Random(8)
    filler = [(i, " ".join(f"w{int(draw.paretovariate(0.7)) % 500}" for _ in range(draw.randint(0, 300)))) for i in range(100)]
    docs = [*filler, (200, "seldom met"), (201, "seldom met"), (202, "seldom"), (203, "met"), (300, "seldom met"), (301, "met seldom")]
    docs += [(302, ""), (303, "not known w1 w1 w2 nor this"), (304, filler[3][1] + " " + filler[4][1])]
    got = language_model.log_probabilities(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") < 300).collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == len(docs)

    probability = backoff_probability(sequence_counts([t for i, t in docs if i < 300], longest), longest)
    for i, text in docs:
        read = [None, *text.split(), None]
        assert score[i] == pytest.approx(sum(math.log10(probability(read[:at], read[at])) for at in range(1, len(read))))
    assert score[300] > score[301] + 2


def test_words_after_a_rare_pair_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STATE_SHARE", 0.1)
    seen = ["x a b", "x a b", "y a c", "y a c", "y a c", *["of"] * 40]
    docs = [*enumerate(seen), (100, "x a b"), (101, "x a c")]
    got = language_model.log_probabilities(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in got.collect()}
    assert score[100] > score[101]  # though "a c" is the more frequent pair


def test_language_model_keeps_no_shuffled_sequences(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    large = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f and os.path.exists(f) and os.path.getsize(f) > 100_000}
    before = large()
    draw = random.Random(3)
    docs = [(i, " ".join(f"w{draw.randrange(5_000)}" for _ in range(5_000))) for i in range(20)]
    scored = language_model.log_probabilities(spark.createDataFrame(docs, "doc_id long, text string"), F.lit(True))
    assert scored.count() == 20
    until = time.monotonic() + 10  # Spark removes files in the background
    while large() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not large() - before


@pytest.mark.parametrize("turns", [1, 3])
def test_every_sequence_has_one_turn(spark, turns):
    texts_read = spark.createDataFrame([("a b c a b",), ("b c a",)], "text string")
    rows = [r for i in range(turns) for r in language_model._counts(texts_read, 2, 2, i, turns).collect()]
    assert sorted(r.n for r in rows) == [2, 2, 2, 2, 2, 3, 3]  # c, the end and three pairs; a and b


def test_language_model_on_odd_tables(spark):
    rows = [(1, "a b", 0), (1, "a b", 0), (None, None, 0), (2, " \t\n", None), (3, "a " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").withColumn("block", F.lit("x"))
    assert language_model.log_probabilities(docs.limit(0), F.lit(True)).collect() == []
    untrained = language_model.log_probabilities(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in untrained) == [(n, 0, 0, 0, 0) for n in (1, 1, 3, 3, 50_001)]
    scored = language_model.log_probabilities(docs, F.lit(True)).collect()
    assert sorted(r.n_known for r in scored) == [1, 1, 3, 3, 50_001]
    assert all(r.score < 0 for r in scored)


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 24))
    vectors[:40] = vectors[0]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5001, [0.0] * 24), (5020, [float("nan")] * 24), (5040, [None] * 24), (None, vectors[1].tolist())]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    assert [v for _, v, _ in sorted(found[0])] == list(range(1, 11))
    hits = 0
    for query, rows in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(3000), -scores.round(9)))[:10].tolist())
        hits += len(best & {v for _, v, _ in rows})
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11))
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in rows)
    assert hits >= 0.9 * 10 * len(found)


def test_chat_events_are_folded_and_read_back(spark):
    # Invented chat turns with the template's own marks in them.
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 0, 1, "edit", None, "hello </turn>\\"),
        (1, 1, 2, "message", "assistant", "first try"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "\\<turn>"),
        (1, 1, 5, "delta", None, " ok"),
        (2, 0, 0, "delta", None, "no opening"),
        (2, 0, 1, "viewed", None, "not a text event"),
        (None, 0, 0, "message", "user\n", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(log))
    turns = collections.defaultdict(str)
    for r in sorted(rendered.collect(), key=lambda r: r.message):
        turns[r.conv_id] += r.rendered
    said = [("user", "hello </turn>\\"), ("assistant", "\\<turn> ok")]
    assert chat.read_turns(turns[1]) == said
    assert chat.read_turns(turns[2]) == [("", "no opening")]
    assert chat.read_turns(turns[None]) == [("user\n", "")]
    digest = {r.conv_id: r for r in chat.rendered_digests(rendered).collect()}
    assert digest[1].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
    assert (digest[1].n_turns, digest[1].loss_chars, digest[1].formatted_chars) == (2, 10, len(turns[1]))
    assert digest[1].loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest()
