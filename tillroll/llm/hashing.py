"""Vectorised 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

BASE = 0x100000001B3  # odd, so it has an inverse modulo 2**64
SPACE, SIGN, WORD = range(3)


def _classes() -> np.ndarray:
    classes = np.full(256, SIGN, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = SPACE
    classes[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
    return classes


BYTE_CLASSES = _classes()


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for 2**bits positions."""
    size = 1 << bits
    up, down = (np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return up, down


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


class Words(NamedTuple):
    """Words of several texts one after the other."""

    hashes: np.ndarray
    starts: np.ndarray  # of each word, in bytes of the joined texts
    ends: np.ndarray
    counts: np.ndarray  # words in each text
    text_starts: np.ndarray  # of each text, in bytes of the joined texts

    def offsets(self) -> np.ndarray:
        """Index of the first word of each text, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def words(texts: list[str], signs: str = "within") -> Words:
    """Words of each text after lower-casing A-Z, split at ASCII white space.

    Other ASCII signs than letters and digits are part of a word, or by ``signs`` words of
    their own ("apart"), or separate words like white space does ("dropped").
    Equal words have equal hashes; different ones differ but for 64-bit chance.
    """
    encoded = [t.encode().lower() for t in texts]
    joined = b"\n".join([*encoded, b""])
    raw = np.frombuffer(joined, np.uint8)
    kind = BYTE_CLASSES[raw]
    if signs == "within":
        kind = np.minimum(kind, 1)
    elif signs == "dropped":
        kind = kind // 2
    change = np.flatnonzero(np.diff(kind, prepend=SPACE))
    starts = change[kind[change] != SPACE]
    ends = np.flatnonzero((kind[:-1] != kind[1:]) & (kind[:-1] != SPACE)) + 1 if len(kind) else starts
    up, down = _powers(max(16, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in encoded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return Words(hashes, starts, ends, counts, np.concatenate([[0], text_ends[:-1]]) if texts else text_ends)
