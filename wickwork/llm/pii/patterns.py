"""Rule-based PII detection using regular expressions and digit validation."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds prevent the search from restarting at every character of a long run.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_NON_SPACE_RUN = re.compile("[^ ]+")
# Putting a digit before the lookbehind lets the engine skip non-digits without trying the pattern.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]]


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. Addresses have no spaces, so only words containing @ are searched."""
    stop = 0
    while (at_index := text.find("@", stop)) >= 0:
        start = text.rfind(" ", 0, at_index) + 1
        stop = _NON_SPACE_RUN.match(text, at_index).end()
        while match := _EMAIL.match(text, start, stop) or _NEXT_EMAIL.search(
            text, start, stop
        ):
            yield match
            start = match.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
