"""Removal of repeated lines, near copies and benchmark items against brute force."""

import random

import numpy as np

from tillroll.llm import decontamination, line_dedup, simhash
from tillroll.llm.components import components


def lines_to_remove(docs, least):
    """Every line within a run of ``least`` characters that started earlier as well."""
    seen, removed = set(), {}
    for doc, text in sorted(docs):
        lines = [(i, line.strip(" \t\r")) for i, line in enumerate(text.split("\n"))]
        lines = [x for x in lines if x[1]]
        removed[doc] = set()
        for a in range(len(lines)):
            runs = [lines[a:b] for b in range(a + 1, len(lines) + 1)]
            runs = [r for r in runs if sum(len(x) for _, x in r) >= least]
            for run in runs:
                if tuple(x for _, x in run) in seen:
                    removed[doc] |= {i for i, _ in run}
            seen |= {tuple(x for _, x in run) for run in runs}
    return removed


def test_repeated_line_runs(spark):
    draw = random.Random(3)
    docs = [(d, "\n".join(draw.choices(["ab", "cde", "f", "  g ", "", "hijklmnop", "q"], k=draw.randint(0, 9)))) for d in range(60)]
    removed = lines_to_remove(docs, 8)
    assert any(removed.values())
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 8).collect()}
    for doc, text in docs:
        assert got[doc].text == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed[doc])


def test_repeated_lines_in_odd_rows(spark):
    passage = "a passage that is long enough to be found again"
    rows = [(2, f"new\n{passage}", 1), (1, passage, 2), (1, passage, 2), (None, None, None), (4, "", 4)]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines int"))
    assert cleaned.columns == ["doc_id", "text", "lines", "removed_lines"]
    assert sorted(map(str, cleaned.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame([(2, "new"), (1, passage), (1, passage), (None, None), (4, "")], "doc_id long, text string").collect())
    )


def test_a_long_text_of_equal_lines(spark):
    first, lines = "a line that is long enough to be a run of its own", "yes\n\nno"
    text = "\n".join([first, *["same"] * 100_000, "new", *["same"] * 10, "", first, "end"])
    got = line_dedup.remove_repeated_lines(spark.createDataFrame([(1, text), (2, f"{lines}\n{first}\nend")], "doc_id long, text string"))
    kept = {r.doc_id: r.text.split("\n") for r in got.collect()}
    # The first ten equal lines are the first run of them.
    assert kept[1] == [first, "same", "new", "", "end"] and kept[2] == ["yes", "", "no"]


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == groups({n for x in links for n in x}, links)


def test_near_groups_find_every_link(spark):
    draw = random.Random(5)
    prints = set()
    for bits in range(7):  # dense and loose neighbourhoods of a few centres
        for centre in (0, 0x123456789ABCDEF0, -1 & 0xFFFFFFFFFFFFFFFF):
            for _ in range(40):
                value = centre
                for b in draw.sample(range(64), bits):
                    value ^= 1 << b
                prints.add(value - (value >> 63 << 64))
    links = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    found = {r.node: r.root for r in simhash.near_groups(spark.createDataFrame([(p,) for p in prints], "print long")).collect()}
    assert {p: found.get(p, p) for p in prints} == groups(prints, links)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "A b c d e", "x"), (3, "a B  c\td e", "y"), (9, None, "z"), (7, " ", "z"), (None, "a b c d e", "n"), (5, "A b c d e", "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("3", 3), ("5", 3), ("5", 3), ("7", 7), ("9", 7), ("None", 3)]
    assert {r.fingerprint for r in found if r.component_id == 7} == {"0" * 16}


def test_benchmark_items_with_edits(spark):
    draw = random.Random(7)
    invent = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    items = [(i, " ".join(invent(draw.randint(8, 50)))) for i in range(30)] + [(99, "not held"), (None, None)]
    docs, holds = [(-1, None), (-2, ""), (-3, " ".join(invent(400)))], {}
    for doc in range(200):
        item, text = items[doc % 30]
        words = text.split()
        for _ in range(len(words) // 10):
            words[draw.randrange(len(words))] = "edited"
        docs.append((doc, " ".join([*invent(doc), *words, *invent(20)]).upper()))
        holds[doc] = item
    found = decontamination.benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_id for r in found}.items() <= holds.items()
    assert len(found) >= 0.98 * len(holds)


def nearest_part(item, text):
    """Fewest edits from the words of an item to a part of a text, and the end of the first
    such part."""
    row = list(range(len(item) + 1))
    best = row[-1], 0
    for end, word in enumerate(text, 1):
        left, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            left, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, left + (own != word))
        best = min(best, (row[-1], end))
    return best


def test_edits_and_places_of_found_items(spark):
    draw = random.Random(9)
    invent = lambda n: [f"w{draw.randint(0, 500)}" for _ in range(n)]
    items = {i: invent(n) for i, n in enumerate([1, 2, 5, 6, 9, 30, 200])}
    chinese = "".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(120))
    docs = {}
    for d in range(40):
        item = items[d % 7]
        copy = list(item)
        if d >= 14 and len(item) >= 6:
            copy[draw.randrange(len(copy))] = "edited"
            del copy[draw.randrange(len(copy))]
        docs[d] = invent(draw.randrange(50)) + copy + invent(30)
    rows = [(d, " ".join(w)) for d, w in docs.items()] + [(50, f"so {chinese[:60]}x{chinese[60:]} end"), (51, "w1"), (52, None)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(9, chinese), (10, " .")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()}
    assert (found[50, 9].edits, found[50, 9].item_words, found[50, 9].last_word) == (1, 120, 122)
    for (d, i), r in found.items():
        if d < 50:
            assert (r.edits, r.last_word, r.item_words) == (*nearest_part(items[i], docs[d]), len(items[i]))
    exact = {(d, i) for d, w in docs.items() for i, item in items.items() if nearest_part(item, w)[0] == 0}
    assert exact <= {*found} and len(found) >= len(exact) + 8


def test_a_long_item_many_times_in_a_text_takes_bounded_blocks(monkeypatch):
    widest = []
    walk = decontamination.walk_keys
    monkeypatch.setattr(decontamination, "walk_keys", lambda w: widest.append(w.size) or walk(w))
    hashes = np.arange(1, 5001, dtype=np.uint64)
    at = np.arange(4000)
    keys = list(decontamination.window_keys(hashes, at, np.full(4000, 5000), at // 1000, 1000))
    assert max(widest) <= decontamination.WORDS_PER_BLOCK and {owner for owner, _ in keys} == {0, 1, 2, 3}
