"""Personal data in texts, found from anchors.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs, digits,
URL schemes and words that announce an account.  A small parser for each kind
starts at the anchor, finds where the value begins and ends, and validates it.
Text without anchors is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, read_documents, small_batches
from hourglass.llm.spans import SPANS, digest, n_of, of_kinds, span_list
from hourglass.operators.parallel import spread

BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds beyond the four basic ones: an IBAN or account number after a word that
# announces it, and the user and password of a URL.
KINDS = (*BASE_KINDS, "iban", "account", "login")

ACCOUNT_WORDS = ("account", "acct", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\x20:]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(
    r"(?:\x20?(?:number|no|nr|num))?[.:#\x20]{0,4}([0-9][0-9\x20-]{4,24}[0-9])(?![0-9])", re.I
)
_LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@[A-Za-z0-9]")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login"), ("IBAN", "iban")):
        found.add_word(word, (kind, len(word)))
    for word in ACCOUNT_WORDS:
        for form in (word, word.capitalize(), word.upper()):
            found.add_word(form, ("account", len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an IBAN, without spaces, has 15 to 34 characters and right check digits."""
    turned = text[4:] + text[:4]
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of ``text`` by kind in the order of ``KINDS``, then by start.

    Within a kind, matches are leftmost and do not overlap; a match that fails its
    validation is dropped and its characters are not tried again.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended
    last_digit = -2
    for last, (kind, size) in anchors.iter(text):
        at = last - size + 1
        if kind == "digit":
            if at == last_digit + 1:
                last_digit = at
                continue
            last_digit = at
            if at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    found["ip"].append(m.span())
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = _digits(m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                done["email"] = m.end()
                found["email"].append((start, m.end()))
        elif kind == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= len(_digits(m[0])) <= 15:
                    found["phone"].append(m.span())
        else:
            after = at if kind == "login" else last + 1
            pattern = {"login": _LOGIN, "iban": _IBAN, "account": _ACCOUNT}[kind]
            if after >= done[kind] and (m := pattern.match(text, after)):
                if kind != "iban" or iban_valid(m[1].replace(" ", "")):
                    done[kind] = m.end(1)
                    found[kind].append(m.span(1))
    return [(k, a, b) for k in KINDS for a, b in found[k]]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in small_batches(batches, "text"):
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text, anchors)] if text else []
            for text in column(batch, "text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
        )


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for every row of ``docs``.

    Null and empty texts have no spans; repeated rows get a result each; other
    columns are ignored.
    """
    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _scan, f"doc_id long, spans {SPANS}"
    )


def personal_data_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card, phone and
    account numbers, with counts and a digest to compare two scans."""
    spans = F.col("spans")
    return personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[n_of(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
        digest(of_kinds(spans, BASE_KINDS)).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
