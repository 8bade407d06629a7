"""Token ids of whole texts, encoding each distinct word once per worker.

The vocabulary lower-cases, drops white space and never joins characters across
it, nor a letter with the ASCII punctuation that follows it.  The ids of a text
are therefore the ids of its pieces in order.  A piece goes through the
tokenizers library when it is new; afterwards its ids come from a table that is
looked up for all pieces of a batch at once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourglass.llm.shingles import runs

VOCABULARY = "word_bpe_49k.json"
# Both special tokens of the vocabulary end so; texts with it are encoded in one piece.
_SPECIAL_END = "text|>"
_SLOTS = 1 << 21
_POOL = 12_000_000  # ids kept for known pieces, about 48 MB

_LETTER = np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letter_then_punctuation(data: np.ndarray) -> np.ndarray:
    """Where ASCII punctuation follows a letter of ASCII or U+00C0-U+00FF."""
    letter = _LETTER[data]
    # U+00D7 and U+00F7 (0xC3 0x97, 0xC3 0xB7) are signs, not letters.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    out = np.zeros(len(data), bool)
    out[1:] = letter[:-1] & _PUNCTUATION[data[1:]]
    return out


class WordEncoder:
    """Encodes texts as unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.first = np.zeros(_SLOTS, np.int32)
        self.count = np.zeros(_SLOTS, np.int32)
        self.pool = np.zeros(_POOL, np.uint32)
        self.used = 0

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(ids) for ids in found], np.int64)
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        return flat, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin.  Null texts
        have none."""
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, _SPECIAL_END)).as_py():
            ids, counts = self._library(texts.to_pylist())
            return ids, np.concatenate(([0], np.cumsum(counts)))
        found = runs(texts, _letter_then_punctuation)
        slot = (found.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        fresh = np.flatnonzero(self.keys[slot] != found.hashes)
        pool, first, count = self.pool, self.first[slot], self.count[slot].astype(np.int64)
        if len(fresh):
            hashes, one, each = np.unique(found.hashes[fresh], return_index=True, return_inverse=True)
            raw = found.data.tobytes()
            where = fresh[one]
            spans = zip(found.starts[where].tolist(), found.ends[where].tolist())
            ids, counts = self._library([raw[a:b].decode() for a, b in spans])
            if self.used + len(ids) > _POOL:
                # The table starts anew; this batch still reads what it has found.
                old, base = pool[: self.used], self.used
                self._clear()
                pool = np.concatenate((old, ids))
            else:
                base = self.used
            starts = base + np.cumsum(counts) - counts
            first[fresh], count[fresh] = starts[each], counts[each]
            if pool is self.pool:
                pool[base : base + len(ids)] = ids
                self.used += len(ids)
                to = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
                # Of pieces that share a slot the last one stays, in all three arrays.
                to, last = np.unique(to[::-1], return_index=True)
                last = len(hashes) - 1 - last
                self.keys[to], self.first[to], self.count[to] = hashes[last], starts[last], counts[last]
        ends = np.cumsum(count)
        take = np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate(([0], ends))[found.bounds]
        return pool[take], bounds


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
