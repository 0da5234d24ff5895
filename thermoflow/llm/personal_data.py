"""Personal data in text: patterns propose spans, checks confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
#: Always reported when their checks hold; the others also need ``LEAST``.
CERTAIN = KINDS[:4]
LEAST = 0.6
#: Code points before a span in which a word may speak for its kind.
NEAR = 48
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_PATTERNS = {
    # Runs of digits are tried from their start only, which finds the same spans.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "secret": re.compile(r"(?<=[=:] [\"'])[A-Za-z0-9+/_-]{20,}(?=[\"'])|(?<=[=:][\"'])[A-Za-z0-9+/_-]{20,}(?=[\"'])"),
}
#: Words that speak for a kind.
_WORDS = {
    "email": r"e-?mail|contact|write|correo|courriel",
    "ip": r"ip|address|server|host|client",
    "card": r"card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social|security",
    "secret": r"token|secret|password|passwd|key|credential",
}
_CONTEXT = {kind: re.compile(rf"(?i)(?<![^\W_])(?:{words})(?![^\W\d_])") for kind, words in _WORDS.items()}


class Span(NamedTuple):
    start: int
    order: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of bank account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _confirmed(kind: str, found: str) -> float:
    """How sure the checks of a kind make a span; 0 if they fail."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return 0.7 * all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 0.8 * (14 <= len(digits) <= 19 and luhn(digits))
    if kind == "phone":
        return 0.7 * (10 <= len(digits) <= 15)
    if kind == "iban":
        return 0.9 * (15 <= len(plain := found.replace(" ", "")) <= 34 and mod97(plain))
    if kind == "ssn":
        return 0.4 * (found[:3] not in ("000", "666") and found[0] != "9" and found[4:6] != "00" and found[7:] != "0000")
    return 0.4 * (0 < len(digits) < len(found))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From every @ to both sides, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by start and kind; ends are exclusive, in code points."""
    spans = []
    for order, kind in enumerate(KINDS):
        places = _emails(text) if kind == "email" else (m.span() for m in _PATTERNS[kind].finditer(text))
        for start, end in places:
            score = 0.8 if kind == "email" else _confirmed(kind, text[start:end])
            if score and _CONTEXT[kind].search(text, max(0, start - NEAR), start):
                score = min(1.0, score + 0.3)
            if score and (kind in CERTAIN or score >= LEAST):
                spans.append(Span(start, order, end, score))
    return sorted(spans)


def personal_spans(text: Column | str) -> Column:
    """The personal data in a text column, as an array of spans by start and kind.

    E-mail addresses, IP addresses, card and phone numbers count wherever
    their checks hold; bank accounts, social security numbers and secrets only
    with a score of ``LEAST`` or more.  Spans of different kinds may overlap.
    Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[(KINDS[s.order], s.start, s.end, s.score) for s in find_spans(t.as_py() or "")] for t in texts], kind)

    return spans(text)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, overlapping ones by the first."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"<{KINDS[span.order].upper()}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def masked(text: Column | str) -> Column:
    """A text column with its personal data replaced by ``<EMAIL>`` and the like; nulls stay."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        own = (t.as_py() for t in texts)
        return pa.array([t and mask(t, find_spans(t)) for t in own], pa.string())

    return run(text)
