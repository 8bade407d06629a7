"""A minimal perfect hash over 64-bit keys: n keys get the slots 0 .. n - 1.

Keys hash into a bit table; a key alone in its position is placed there, the
others go on to the next, smaller table.  A key's slot is the number of placed
positions before its own, which stored running counts give in constant time.
A key that was not indexed gets some slot or -1, so each slot should hold a
fingerprint of its key.
"""

from __future__ import annotations

import numpy as np

from hourglass.llm.shingles import mix

_ROOM = 2  # positions for each key that is still unplaced


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0xA24BAED4963EE407 & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its position does not depend on."""
    return (mix(keys + np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit tables for distinct ``keys``."""
    tables = []
    while len(keys):
        size = _ROOM * len(keys) + 1
        at = _positions(keys, len(tables), size)
        alone = np.bincount(at, minlength=size) == 1
        tables.append(np.packbits(alone, bitorder="little"))
        keys = keys[~alone[at]]
        if len(tables) > 200:
            raise ValueError("keys of a perfect hash must be distinct")
    return tables


class Slots:
    """Looks keys up in the tables of :func:`build`.  ``sizes`` are their key counts."""

    def __init__(self, tables: list[np.ndarray], n_keys: int):
        self.levels = []
        before, left = 0, n_keys
        for table in tables:
            bits = np.unpackbits(table, bitorder="little")[: _ROOM * left + 1].astype(bool)
            ranks = before + np.cumsum(bits) - 1
            self.levels.append((bits, ranks))
            placed = int(bits.sum())
            before, left = before + placed, left - placed

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            at = _positions(keys[todo], level, len(bits))
            hit = bits[at]
            out[todo[hit]] = ranks[at[hit]]
            todo = todo[~hit]
        return out
