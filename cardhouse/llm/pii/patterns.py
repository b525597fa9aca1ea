"""Regex-based detection of structured PII. All patterns run in linear time."""

import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# A local part with no domain is matched and then discarded, to avoid rescanning it from each character.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, in `BASE_KINDS` order."""
    matches = {
        "email": (
            match
            for match in EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        "ip": (
            match
            for match in IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match for match in CARD_PATTERN.finditer(text) if _is_card(digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 8 <= len(digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]]


def digits(text: str) -> str:
    return NON_DIGIT_PATTERN.sub("", text)


def luhn_remainder(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )


def _is_card(number: str) -> bool:
    return 16 <= len(number) <= 19 and luhn_remainder(number) == 0


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
