"""Regex-based detection of PII that can be identified by its format alone."""

from __future__ import annotations

import re

Span = tuple[str, int, int]

# The email and IP patterns also consume incomplete matches, which keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def passes_luhn(digits: str) -> bool:
    """Return True if ``digits`` passes the Luhn checksum used for payment card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind, ordered by ``PATTERN_KINDS``, then by start."""
    matches = []
    if "@" in text:
        matches += [("email", match) for match in _EMAIL.finditer(text) if match[1]]
    if any(digit in text for digit in "0123456789"):
        matches += [
            ("ip", match)
            for match in _IP.finditer(text)
            if match[1] and _is_ip(match[0])
        ]
        matches += [
            ("card", match)
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match))
        ]
        matches += [
            ("phone", m)
            for m in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(m)) <= 15
        ]
    return [(kind, *match.span()) for kind, match in matches]


def _extract_digits(match: re.Match) -> str:
    return "".join(_DIGIT.findall(match[0]))


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
