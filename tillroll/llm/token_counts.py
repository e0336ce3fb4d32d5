"""Token counts of a piece vocabulary by a compiled finite-state transducer.

A byte-pair vocabulary of pieces is compiled into a deterministic transducer over
characters. Each transition carries the change in the number of tokens, which is negative
where a longer piece replaces several shorter ones. No piece continues past a space mark
that follows other characters, so the transducer returns to one known state there. A
chunk of text therefore has a small state map: a head that depends on the state at entry,
then a constant count and exit state. Maps compose associatively; a text of any length is
counted by composing the maps of its chunks pairwise, as a parallel prefix scan does.

The states are made when texts first need them and forgotten together once there are
many, so memory stays bounded on any corpus.
"""

from __future__ import annotations

import functools
import os
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.llm.batches import map_texts

SPACE = "▁"
CHUNK_CHARS = 1 << 16
MAX_STATES = 200_000
MAX_WORDS = 400_000
# Longer words are counted each time; their texts would fill the memory.
MAX_WORD_CHARS = 64


class State:
    """A state: the open cuts of the text read so far, and its transitions.

    A cut is a position where a token may still start. It holds the place in the piece
    trie reached since then, the token before the cut, and the number of tokens up to the
    cut relative to the number now. ``run`` is the number of space marks just read.
    """

    __slots__ = ("cuts", "last", "next", "run")

    def __init__(self, cuts: tuple, last: str | None, run: int = 0):
        self.cuts, self.last, self.run, self.next = cuts, last, run, {}


class StateMap(NamedTuple):
    """What a chunk does to any state at its entry.

    The characters of ``head`` run from that state. If ``exit`` is set, the chunk goes on
    in a known way: ``count`` more tokens, ending in the state after ``exit``.
    """

    head: str
    count: int
    exit: str | None


class _Words(dict):
    def __init__(self, count):
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(word) > MAX_WORD_CHARS:
            return self.count(word)
        if len(self) > MAX_WORDS:
            self.clear()
        n = self[word] = self.count(word)
        return n


class Transducer:
    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.trie: dict = {}
        for piece in scores:
            node = self.trie
            for ch in piece:
                node = node.setdefault(ch, {})
            node[""] = piece
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.runs = [self.merge(SPACE * k) for k in range(2 * self._longest_run() + 1)]
        self._forget()
        self.words = _Words(self._word)

    def _longest_run(self) -> int:
        return max((len(p) for p in self.scores if p == SPACE * len(p)), default=1)

    def _forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self._state((), None)

    def _state(self, cuts: tuple, last: str | None, run: int = 0) -> State:
        key = (tuple((id(node), left, delta) for node, left, delta in cuts), last, run)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(cuts, last, run)
        return state

    def merge(self, text: str) -> list[str]:
        """Pair merging of a short text: the best-scored pair first, ties to the left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, left: str | None, piece: str) -> bool:
        """Whether merging leaves ``piece`` as a token right after the token ``left``."""
        key = (left, piece)
        if key not in self.pairs:
            if len(self.pairs) > 5 * MAX_STATES:
                self.pairs.clear()
            self.pairs[key] = self.merge((left or "") + piece) == ([left, piece] if left else [piece])
        return self.pairs[key]

    def _spaces(self, n: int) -> int:
        """Tokens of a run of ``n`` space marks; the longest pieces repeat in it."""
        longest = (len(self.runs) - 1) // 2
        whole = max(0, n // longest - 1)
        return whole + len(self.runs[n - whole * longest])

    def step(self, state: State, ch: str) -> tuple[State, int]:
        """The transition of ``state`` on a character, compiled at its first use."""
        if ch == SPACE:
            n = state.run + 1
            node = self.trie.get(SPACE, {})
            delta = self._spaces(n - 1) - self._spaces(n)
            made = State(((node, None, delta),), SPACE, n)
            if n <= len(self.runs):
                made = self._state(made.cuts, SPACE, n)
            return made, -delta
        if ch not in self.scores:
            return self.start, len(ch.encode())
        found, cuts = None, []
        for node, left, delta in (*state.cuts, (self.trie, state.last, 0)):
            node = node.get(ch)
            if node is None:
                continue
            cuts.append((node, left, delta))
            piece = node.get("")
            if found is None and piece is not None and self._stands(left, piece):
                found = delta + 1, piece
        emitted, last = found
        return self._state(tuple((n, left, d - emitted) for n, left, d in cuts if len(n) > ("" in n)), last), emitted

    def run(self, state: State, text: str) -> tuple[State, int]:
        total = 0
        for ch in text:
            to = state.next.get(ch)
            if to is None:
                if len(self.states) > MAX_STATES:
                    self._forget()
                to = state.next[ch] = self.step(state, ch)
            state, emitted = to
            total += emitted
        return state, total

    def _word(self, word: str) -> int:
        """Tokens of a word with the space marks before it. In a long run of marks the
        longest piece repeats, so all but the last marks are counted at once."""
        longest = (len(self.runs) - 1) // 2
        marks = len(word) - len(word.lstrip(SPACE))
        whole = max(0, (marks - longest - 1) // longest)
        return whole + self.run(self.start, word[whole * longest :])[1]

    def state_map(self, chunk: str) -> StateMap:
        known = re.search(f"(?<=[^{SPACE}]){SPACE}", chunk)
        if known is None:
            return StateMap(chunk, 0, None)
        words = re.findall(f"{SPACE}+[^{SPACE}]*", chunk[known.start() :])
        last = words.pop()
        return StateMap(chunk[: known.start()], sum(map(self.words.__getitem__, words)), last)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two chunks in a row."""
        if first.exit is None:
            joined = self.state_map(first.head + second.head)
        else:
            joined = self.state_map(first.exit + second.head)
            if joined.exit is None:
                joined = StateMap("", 0, joined.head)
            else:  # the exit began at a known state, so its own first word is complete
                joined = StateMap("", joined.count + self.words[joined.head], joined.exit)
            joined = StateMap(first.head, first.count + joined.count, joined.exit)
        if second.exit is None:
            return joined
        if joined.exit is None:
            return StateMap(joined.head, second.count, second.exit)
        return StateMap(joined.head, joined.count + self.words[joined.exit] + second.count, second.exit)

    def count(self, text: str) -> int:
        """Tokens of a whole text. A space mark is put before it, as the library does."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        maps = [self.state_map(marked[i : i + CHUNK_CHARS]) for i in range(0, len(marked), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2], strict=False)]
            maps = pairs + maps[len(maps) - len(maps) % 2 :]
        whole = maps[0]
        return self.words[whole.head] + whole.count + (self.words[whole.exit] if whole.exit is not None else 0)


@functools.lru_cache(maxsize=2)
def compiled(model_path: str) -> Transducer:
    """The transducer of a sentencepiece byte-pair model with byte fallback, one space
    put before each text, and no other normalising."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return Transducer({model.id_to_piece(i): model.get_score(i) for i in ids})


COUNTS = "n_bytes long, n_tokens long"


def token_counts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: ``id_column``, ``n_bytes``, ``n_tokens``.

    A null or empty text has no tokens. Repeated rows and null ids are kept, one result
    for each row. ``model_path`` defaults to the piece model in ``$TOKENIZER_DIR`` and
    must be readable on every executor.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def make():
        transducer = compiled(path)
        return lambda texts: ([len(t.encode()) for t in texts], [transducer.count(t) for t in texts])

    return map_texts(docs, [id_column], text_column, COUNTS, make)
