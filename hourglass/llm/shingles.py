"""Word and shingle hashes of many texts at once, straight from Arrow's byte buffers.

A prefix sum of ``table[byte] * base**position`` (modulo 2**64) gives the hash of
any run of bytes by one subtraction, so all words of a batch are hashed without
a loop over words.  Contrived long words could share such a hash, so words beyond
``LONG_WORD`` bytes get a cryptographic one.  The hashes are the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WIDTH = 5  # words in a shingle
LONG_WORD = 64

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Runs(NamedTuple):
    """Words as byte ranges of ``data``; text ``i`` has those from ``bounds[i]`` on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**k`` and ``base**-k`` for k from 0 to n."""
    if len(_POWERS[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, 1 << 20) + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][: n + 1], _POWERS[1][: n + 1]


def runs(texts: pa.Array, split: Callable | None = None) -> Runs:
    """The words of all texts in order, hashed with A-Z lower-cased.

    ``split`` gets the bytes of all texts and may return a mask of further places
    where a word ends and the next begins.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if high == low:
        none = np.zeros(0, np.int64)
        return Runs(np.zeros(0, np.uint8), none, none, none.view(np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    offsets = offsets - low
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:-1], out=sums[1:])
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    if split is not None:
        cut[:-1] = split(data)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[k] : ends[k]].tobytes().lower()  # A-Z only
        hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Runs(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin:
    text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""
    found = runs(texts)
    return found.hashes, found.bounds


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD1342543DE82EF95) + words[k : k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; empty without words."""
    words, bounds = word_hashes(texts)
    return [
        np.unique(shingle_hashes(words[a:b], width)) for a, b in zip(bounds[:-1], bounds[1:])
    ]
