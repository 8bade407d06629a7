"""Secrets in texts: fixed patterns, and a random field that tags further tokens.

The field reads the tokens around every cue word ("password", "bearer") and every token
of unusual shape, ordinary words among them, as one sequence.  Tokens farther away have
nothing that could set them apart and stay outside.  The field is trained on a bounded
sample of these sequences, where the fixed patterns provide the tags.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import (
    column,
    read_documents,
    small_batches,
    written,
)
from hourglass.llm.crf import BEGIN, INSIDE, OUTSIDE, TokenTagger
from hourglass.llm.spans import SPANS, digest, n_of, of_kinds, span_list
from hourglass.operators.parallel import spread

BASE_KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
KINDS = (*BASE_KINDS, TAGGED)
MASK = "<secret>"
# The field is fitted on at most this many documents, chosen by a hash of doc_id: half of them
# with matches of the fixed patterns, half without.  Each shows at most SAMPLE_TOKENS tokens.
TRAINING_DOCUMENTS = 5_000
SAMPLE_TOKENS = 1_000
# Sequences without a secret that the field is fitted on, drawn from those documents.
PLAIN_SEQUENCES = 4_000
# Tokens read on either side of a cue word or an unusual token.
WINDOW = 4

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_~-]+(?:\.+[A-Za-z0-9+/_~-]+)*={0,2}")
_CUE_WORDS = ("pass", "secret", "token", "key", "auth", "credential", "bearer", "private", "pwd", "login")
_CUES = re.compile("|".join(_CUE_WORDS), re.IGNORECASE | re.ASCII)
# Digits, capitals inside a word, joined parts, long runs of consonants or of any signs.
_UNUSUAL = re.compile(
    r"[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]|[A-Z]{5}|[A-Za-z][+/_=~][A-Za-z]"
    r"|[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{6}|[A-Za-z+/_~-]{20}"
)
_CONSONANTS = re.compile(r"(?i)[b-df-hj-np-tv-xz]{4}")
_SWITCHES = re.compile(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])")
# Spell a key of digits and hex letters with letters only, or with letters and digits.
_SPELLINGS = (
    str.maketrans("0123456789abcdef", "QzKtRwLmXpbVcHeJ"),
    str.maketrans("02468abcdef", "QkRxLmVpHeJ"),
)
_CODE = re.compile(r"[{};]\s*$|^\s*(?:def|class|import|export|function|const|var|let)\b", re.M)

N_FEATURES = 31


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns, leftmost and not overlapping within a kind."""
    found = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return found


@lru_cache(maxsize=1 << 17)
def _stands_out(token: str) -> bool:
    return _UNUSUAL.search(token) is not None or _CUES.search(token) is not None


def candidate_tokens(text: str) -> list[tuple[int, int, bool]]:
    """``start, end, first`` of the tokens near cue words and unusual tokens.

    ``first`` marks the first token of each stretch without a gap.
    """
    words = _TOKEN.findall(text)
    seeds = {w for w in set(words) if len(w) >= 64 or _stands_out(w)}
    if not seeds:
        return []
    spans = [m.span() for m in _TOKEN.finditer(text)]
    tokens, done = [], 0
    for at in [k for k, w in enumerate(words) if w in seeds]:
        begin, end = max(done, at - WINDOW), min(len(spans), at + WINDOW + 1)
        tokens += [(*spans[k], k == begin and (k > done or not k)) for k in range(begin, end)]
        done = max(done, end)
    return tokens


def _entropy(token: str) -> float:
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())


def _bits(tests: Iterable[bool]) -> int:
    return sum(1 << k for k, test in enumerate(tests) if test)


@lru_cache(maxsize=1 << 15)
def _shape(token: str) -> int:
    """Bits for the look of a token."""
    n = len(token)
    lower = any("a" <= c <= "z" for c in token)
    upper = any("A" <= c <= "Z" for c in token)
    digits = sum("0" <= c <= "9" for c in token)
    entropy = _entropy(token)
    return _bits((
        True,
        n >= 8,
        n >= 16,
        n >= 20,
        n >= 32,
        n > 128,
        not lower and not upper,
        lower and not upper,
        upper and not lower,
        lower and upper,
        digits * 2 > n,
        digits * 8 < n,
        entropy >= 3,
        entropy >= 3.7,
        all(c in "0123456789abcdefABCDEF" for c in token),
        "." in token,
        "/" in token,
        "-" in token,
        token.isalpha() and token[1:].islower(),
        4 * len(_SWITCHES.findall(token)) >= n,
        _CONSONANTS.search(token) is not None,
        "_" in token,
        _CUES.search(token) is not None,
    ))


_N_SHAPES = 23
_QUOTES, _SEPARATORS = frozenset("'\""), frozenset("=:")
_MARKS = sum(1 << (_N_SHAPES + k) for k in (1, 2, 3))
_SURROUNDINGS = _MARKS | sum(1 << (_N_SHAPES + k) for k in (0, 7))


def _place(text: str, start: int, end: int, code: bool) -> int:
    """Bits for a token's neighbours and the file it stands in."""
    before, after = text[max(0, start - 24) : start], text[end : end + 1]
    near, bare = before[-1:], before.rstrip(" \"'=:")
    bits = 64 if code else 0
    if _CUES.search(before):
        bits |= 129 if bare.lower().endswith(_CUE_WORDS) else 1
    if near != " " or after != " ":
        bits |= 4 * (near in _QUOTES) | 8 * (after in _QUOTES) | 16 * (near == "@" or after == "@")
        bits |= 32 * (near == "+" or after == ")")
    if len(bare) < len(before) and before.rstrip()[-1:] in _SEPARATORS:
        bits |= 2
    return bits << _N_SHAPES


def _values(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The secrets themselves, without the names they are assigned to, by start."""
    return sorted((_ASSIGN.match(text, a).start(2) if kind == "assign" else a, b) for a, b, kind in base)


def analyse(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, bool, int, int, int]]]:
    """The fixed spans, and ``start, end, first, bits, tag, other`` of the tokens to tag.

    ``tag`` is what the fixed patterns say.  ``other`` has the bits that a secret would
    have if it were shorter and spelled with other signs.
    """
    base, found = base_spans(text), candidate_tokens(text)
    code = bool(found) and _CODE.search(text) is not None
    values = _values(text, base)
    tokens, k, last = [], 0, None
    for start, end, first in found:
        while k < len(values) and values[k][1] <= start:
            k += 1
        place = _place(text, start, end, code)
        bits = other = _shape(text[start:end]) | place
        tag = OUTSIDE
        if k < len(values) and values[k][0] < end:
            tag = INSIDE if last == k and not first else BEGIN
            short = text[start : min(end, start + 4 + start % 21)]
            other = _shape(short.translate(_SPELLINGS[start // 21 % 2])) | place
        last = k if tag else None
        tokens.append((start, end, first, bits, tag, other))
    return base, tokens


def tagged_spans(base, tagged: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """``base`` and what the field adds outside it, by start and then kind.

    ``tagged`` has ``start, end, tag`` of the tokens that the field does not put outside.
    """
    spans, current = list(base), None
    for start, end, tag in tagged:
        if any(a < end and start < b for a, b, _ in base):
            current = None
        elif tag == INSIDE and current is not None:
            spans[current] = (spans[current][0], end, TAGGED)
        else:
            current = len(spans)
            spans.append((start, end, TAGGED))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _all_spans(bases, bounds, start, end, first, bits, tagger: TokenTagger | None) -> list[list]:
    """The spans of several texts; the tokens of text k are those from ``bounds[k]`` to ``bounds[k + 1]``."""
    if tagger is None or not len(bits):
        return [tagged_spans(base, ()) for base in bases]
    tags = tagger.decode_all(bits, np.flatnonzero(first))
    hits = np.flatnonzero(tags)
    cuts = np.searchsorted(hits, bounds)
    marked = list(zip(start[hits].tolist(), end[hits].tolist(), tags[hits].tolist()))
    return [tagged_spans(base, marked[a:b]) for base, a, b in zip(bases, cuts[:-1], cuts[1:])]


def _arrow_spans(rows) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in row] for row in rows], kind)


_TOKENS = "array<struct<start:int,end:int,first:boolean,bits:long,tag:int,other:long>>"
_TOKEN_FIELDS = {
    "start": pa.int32(), "end": pa.int32(), "first": pa.bool_(),
    "bits": pa.int64(), "tag": pa.int32(), "other": pa.int64(),
}


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        found = [analyse(t) if t else ([], []) for t in column(batch, "text").to_pylist()]
        fields = list(zip(*(t for _, row in found for t in row))) or [()] * len(_TOKEN_FIELDS)
        flat = pa.StructArray.from_arrays(
            [pa.array(f, kind) for f, kind in zip(fields, _TOKEN_FIELDS.values())], list(_TOKEN_FIELDS)
        )
        bounds = np.cumsum([0, *(len(row) for _, row in found)])
        yield pa.RecordBatch.from_arrays(
            [
                column(batch, "doc_id"),
                _arrow_spans(base for base, _ in found),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat),
            ],
            ["doc_id", "base", "tokens"],
        )


def scan_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id, base, tokens``: fixed spans and candidate tokens of every row, written once."""
    found = spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _scan, f"doc_id long, base {SPANS}, tokens {_TOKENS}"
    )
    return written(found, "secret_spans", "tokens")


def _sample(scanned: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``bits, tags, other`` of sequences from documents with fixed matches and from others."""
    marks = F.transform("tokens", lambda t: t["tag"] > 0)
    at = F.array_position(marks, True)
    for some in (at > 0, (at == 0) & (F.size("tokens") > 0)):
        begin = F.greatest(at - SAMPLE_TOKENS // 2, F.lit(1)).cast("int")
        rows = (
            scanned.where(some)
            .select("doc_id", F.slice("tokens", begin, SAMPLE_TOKENS).alias("t"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(TRAINING_DOCUMENTS // 2)
            .select(*[F.col("t")[name].alias(name) for name in ("first", "bits", "tag", "other")])
            .toArrow()
        )
        for batch in rows.to_batches():
            lists = [batch.column(k) for k in range(4)]
            for row in range(batch.num_rows):
                first, *rest = (x[row].values.to_numpy(zero_copy_only=False) for x in lists)
                starts = [0, *(np.flatnonzero(first[1:]) + 1).tolist(), len(first)]
                for a, b in zip(starts[:-1], starts[1:]):
                    for k in range(a, b, 16):
                        yield tuple(x[k : min(b, k + 16)] for x in rest)


def train_tagger(scanned: DataFrame) -> TokenTagger | None:
    """Fit the field on a bounded sample; None if no document has a fixed match to learn from.

    Secrets are also shown shorter and with other signs, without the marks around them,
    and half of them without the words before them, so that the field learns their shape
    as well as their surroundings.
    """
    counts: Counter = Counter()  # equal sequences are common
    turn = 0
    for bits, tags, other in _sample(scanned):
        tags = tuple(tags.tolist())
        shown = [bits]
        if any(tags):
            turn += 1
            shown += [other, other & ~_MARKS]
            if turn % 2:
                shown.append(bits & ~_SURROUNDINGS)
        counts.update((tuple(b.tolist()), tags) for b in shown)
    if not any(any(tags) for _, tags in counts):
        return None
    secrets = [r for r, n in counts.items() if any(r[1]) for _ in range(n)]
    others = [r for r, n in counts.items() if not any(r[1]) for _ in range(min(n, 20))]
    kept = secrets + random.Random(0).sample(others, min(len(others), PLAIN_SEQUENCES))
    length = max(len(tags) for _, tags in kept)
    bits, tags = np.zeros((len(kept), length), np.int64), np.zeros((len(kept), length), np.int64)
    for k, (b, t) in enumerate(kept):
        bits[k, : len(b)], tags[k, : len(t)] = b, t
        if tags[k, 0] == INSIDE:
            tags[k, 0] = BEGIN
    return TokenTagger(N_FEATURES).fit(bits, tags, np.array([len(t) for _, t in kept]))


def _tag(tagger: TokenTagger | None):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = column(batch, "tokens")
            flat = tokens.flatten()
            bounds = np.cumsum([0, *(tokens.value_lengths().to_numpy(zero_copy_only=False))])
            bases = [[(s["start"], s["end"], s["kind"]) for s in base] for base in column(batch, "base").to_pylist()]
            fields = [flat.field(n).to_numpy(zero_copy_only=False) for n in ("start", "end", "first", "bits")]
            rows = _all_spans(bases, bounds, *fields, tagger)
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), _arrow_spans(rows)], ["doc_id", "spans"])

    return task


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for every row of ``docs``.

    Null and empty texts have no spans; repeated rows get a result each; other
    columns are ignored.  Without any match of the fixed patterns there is nothing
    to learn from, and no span is added.
    """
    scanned = scan_tokens(docs)
    return scanned.mapInArrow(_tag(train_tagger(scanned)), f"doc_id long, spans {SPANS}")


def _masked(tagger: TokenTagger | None, mask: str, has_length: bool):
    def clean(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for start, end, kind in spans:
            if kind == "assign":  # the name stays, the value goes
                start = _ASSIGN.match(text, start).start(2)
            if end > done:
                if start >= done:
                    parts += [text[done:start], mask]
                done = end
        return "".join(parts) + text[done:] if parts else text

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            names = batch.schema.names
            texts = column(batch, "text").to_pylist()
            found = [analyse(t) if t else ([], []) for t in texts]
            bounds = np.cumsum([0, *(len(tokens) for _, tokens in found)])
            fields = np.array([t[:4] for _, tokens in found for t in tokens], np.int64).reshape(-1, 4).T
            spans = _all_spans([base for base, _ in found], bounds, *fields, tagger)
            texts = [clean(t, s) for t, s in zip(texts, spans)]
            new = {"text": pa.array(texts, batch.schema.field("text").type)}
            if has_length:
                new["n_chars"] = pa.array([len(t or "") for t in texts]).cast(batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(n, column(batch, n)) for n in names], names)

    return task


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; no row is dropped."""
    tagger = train_tagger(scan_tokens(docs))
    return docs.mapInArrow(_masked(tagger, mask, "n_chars" in docs.columns), docs.schema)


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, with counts and a digest
    to compare two scans."""
    spans = F.col("spans")
    return secret_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[n_of(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
        digest(of_kinds(spans, BASE_KINDS)).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
