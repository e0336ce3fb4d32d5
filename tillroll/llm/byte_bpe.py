"""Byte-level byte-pair encoding and decoding with vectorised splitting.

Texts are split into words before pairs are merged. The split is the one of the pattern
:data:`SPLIT_PATTERN`, found without a regular expression: every character gets a class
from one lookup array, and its neighbours' classes tell whether it opens a word. So all
words of a batch are found at once. Each distinct word is merged once and cached as its ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import sys
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.llm.batches import map_texts

# The split pattern of the rank files. It documents what word_starts() finds and serves
# the tests; encoding doesn't run it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_WORDS = 200_000
LETTER, NUMBER, BLANK, OTHER = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """For every code point: letter, number, white space or anything else, by the Unicode
    tables of the installed tokenizer library, which Python's own may lag behind."""
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    everything = "".join(map(chr, points))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which a word starts in texts that lie one after the other.

    ``codes`` holds code points; ``text_starts`` the positions where non-empty texts
    start. Rules in terms of neighbours, equal to the split pattern's:

    - a space goes with a following character that isn't white space;
    - letters, numbers and other signs form runs;
    - of several white-space characters before a word, the last stands apart;
    - an apostrophe that opens a word takes s, t, m, d, re, ve or ll with it.
    """
    n = len(codes)
    kind = character_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = first[n] = True
    blank = kind == BLANK
    before = np.empty(n, np.uint8)
    before[0], before[1:] = BLANK, kind[:-1]
    glued = np.zeros(n, bool)  # right after a space that belongs to the same word
    glued[1:] = (codes[:-1] == 32) & ~blank[1:]
    glued &= ~first[:-1]
    ends_run = np.ones(n, bool)  # a white-space character before a word of the same text
    ends_run[:-1] = ~blank[1:]
    ends_run &= ~first[1:]
    opens = (kind != before) & ~glued | blank & ends_run | first[:-1]

    marks = np.flatnonzero((codes == 39) & opens)
    if len(marks):
        wide = np.concatenate([codes, np.zeros(2, codes.dtype)])
        inside = ~first[np.minimum(marks + 1, n)]
        one, two = wide[marks + 1], wide[marks + 2]
        two = np.where(first[np.minimum(marks + 2, n)], 0, two)
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ((one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        for found, size in ((marks[short], 2), (marks[long], 3)):
            opens[found + 1] = False
            after = found[found + size < n] + size
            opens[after[kind[after] == LETTER]] = True
    return np.flatnonzero(opens[:n])


class Encoded(NamedTuple):
    ids: tuple[int, ...]
    text: str


class _Words(dict):
    """Ids of words, merged at their first use. When full, words not used since the last
    time are forgotten."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.older = ranks, {}

    def __missing__(self, word: str) -> Encoded:
        if len(self) >= MAX_WORDS:
            self.older = dict(self)
            self.clear()
        made = self.older.get(word)
        if made is None:
            ids = merge_pairs(word.encode(), self.ranks)
            made = Encoded(ids, ",".join(map(str, ids)))
        self[word] = made
        return made


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Join the neighbouring parts with the lowest rank, the leftmost first, until no
    neighbours form a token. A long word keeps its pairs in a heap."""
    whole = ranks.get(word)
    if whole is not None:
        return (whole,)
    if len(word) > 64:
        return _merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    rank = ranks.get
    none = len(ranks) + 256
    pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs:
        best = min(pairs)
        if best == none:
            break
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
    return tuple(ranks[p] for p in parts)


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    import heapq

    n = len(word)
    end = list(range(1, n + 1))  # of the part that starts here; 0 if none does
    left = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            left[stop] = i
            if (r := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (before := left[i]) >= 0 and (r := ranks.get(word[before:stop])) is not None:
            heapq.heappush(heap, (r, before, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : end[i]]])
        i = end[i]
    return tuple(out)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = _Words(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode_words(self, texts: list[str]) -> list[list[Encoded]]:
        """For each text, its words with their ids, in order."""
        joined = "".join(texts)
        if not joined:
            return [[] for _ in texts]
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        starts = word_starts(codes, np.concatenate([[0], ends[:-1]])[[bool(t) for t in texts]])
        cuts = np.searchsorted(starts, ends).tolist()
        bounds = [*starts.tolist(), len(joined)]
        words = [self.words[joined[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]
        return [words[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def loaded(ranks_path: str) -> ByteBpe:
    """The encoder of a rank file: lines of a base64 token and its rank."""
    with open(ranks_path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


ENCODED = "ids array<int>, offsets array<int>"


def encode(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, with the byte offset at which each token starts.

    A null or empty text has no ids. Repeated rows and null ids are kept. ``ranks_path``
    defaults to the many-language rank file in ``$TOKENIZER_DIR`` and must be readable on
    every executor.
    """
    path = ranks_path or default_ranks()

    def make():
        coder = loaded(path)
        size = np.zeros(max(coder.tokens) + 1, np.int32)
        size[list(coder.tokens)] = [len(t) for t in coder.tokens.values()]

        def run(texts):
            ids = [np.fromiter((i for w in words for i in w.ids), np.int32) for words in coder.encode_words(texts)]
            return ids, [np.cumsum(size[x]) - size[x] for x in ids]

        return run

    return map_texts(docs, [id_column], text_column, ENCODED, make)


def decode(encoded: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The bytes (``decoded``) that arrays of token ids stand for; null ids give null."""
    path = ranks_path or default_ranks()
    kept = encoded.select(id_column, ids_column)
    schema = StructType([kept.schema[id_column], StructField("decoded", BinaryType())])

    def run(batches):
        import pyarrow as pa

        coder = loaded(path)
        for batch in batches:
            made = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], names=schema.names)

    return kept.mapInArrow(run, schema)


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every whole text and keep digests instead of the ids.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the
    bytes decoded from the ids; ``round_trip`` says that those bytes are the text's.
    """
    path = ranks_path or default_ranks()

    def make():
        coder = loaded(path)

        def run(texts):
            rows = []
            for text, words in zip(texts, coder.encode_words(texts), strict=True):
                ids = [i for w in words for i in w.ids]
                decoded = coder.decode(ids)
                digest = hashlib.sha256(",".join([w.text for w in words]).encode()).hexdigest()
                rows.append((len(ids), digest, hashlib.sha256(decoded).hexdigest(), decoded == text.encode()))
            return list(zip(*rows, strict=True))

        return run

    return map_texts(docs, [id_column], text_column, DIGESTS, make)
