"""Identifier patterns and the span digests that the scanning operators share.

A span is ``(start, end, kind)`` in code points, end exclusive. Every pattern
is matched leftmost and without overlap within its kind; a match that fails
its check (digit count, checksum, part size) is dropped and not retried at a
later start. The scans are linear in the text length, also for texts that
are one run of digits or letters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

Span = tuple[int, int, str]

PERSONAL_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match always ends its last digit run, so a later one starts at a run's start: the lookbehind
# changes no result and keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterable[Span]:
    """Mail addresses, found from each ``@`` outwards."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _small_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def personal_spans(text: str) -> list[Span]:
    """Mail and IPv4 addresses, card and international phone numbers, in span order."""
    found = list(emails(text))
    if _DIGIT.search(text):
        found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text)
                  if all(map(_small_part, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = _NON_DIGITS.sub("", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), m.end(), "card"))
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text)
                  if 10 <= len(_NON_DIGITS.sub("", m[0])) <= 15]
    return in_order(found, PERSONAL_KINDS)


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans by start, then by the place of their kind in ``kinds``, then by end."""
    place = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[0], place[s[2]], s[1]))


def written(spans: Iterable[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of a string."""
    return hashlib.sha256(text.encode()).hexdigest()
