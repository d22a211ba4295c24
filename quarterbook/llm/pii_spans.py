"""Find PII spans in a single text: rule-based matches, and high-recall candidates for a model to classify."""

import ipaddress
import re
import string
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from quarterbook.llm.boosting import FEATURE_VALUES

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn", "iban")

# Text that does not match this pattern (RE2 syntax) cannot contain a rule match or a candidate.
PREFILTER_PATTERN = r"(?i)[0-9@]|:[a-f]*:|[\[( ]at[\]) ] ?[a-z-]+(\.[a-z-]| ?[\[( ]dot)"

# Cue words that typically precede each PII kind, and those that precede non-PII numbers.
CUES = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "host", "address", "login"),
    "card": ("card", "visa", "amex", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "transfer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ref",
    "total",
    "date",
    "part",
    "build",
    "tracking",
)

# These are equivalent to the naive patterns for each kind, but avoid repeated backtracking over long runs.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"(?: ?[\[(]at[\])] ?| at | ?@ ?)[a-z0-9-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
    re.I | re.A,
)
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?![\w:])", re.I | re.A
)
_IBAN_PATTERN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_WORD_PATTERN = re.compile(r"[a-z]+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3][0-9][./-][01][0-9][./-](?:19|20)[0-9]{2}"
)
_MAX_DIGIT_GROUPS = 7
_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind's pattern that pass validation, ordered by kind and then by start."""
    spans = list(_find_email_spans(text, _DOMAIN_PATTERN))
    for kind, pattern in (
        ("ip", _IPV4_PATTERN),
        ("card", _CARD_PATTERN),
        ("phone", _PHONE_PATTERN),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if _passes_rule(kind, match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    numeric_spans = (
        _find_numeric_spans(text, run)
        for run in _DIGIT_GROUPS_PATTERN.finditer(text)
        if run.end() - run.start() >= 7
    )
    yield from chain(
        _find_email_spans(text, _OBFUSCATED_DOMAIN_PATTERN), *numeric_spans
    )
    if text.count(":") > 1:
        yield from (Span("ip", *match.span()) for match in _IPV6_PATTERN.finditer(text))
    for match in _IBAN_PATTERN.finditer(text):
        ends = (
            end
            for end in range(match.start() + 15, match.end() + 1)
            if not text[end : end + 1].isalnum()
        )
        yield from (Span("iban", match.start(), end) for end in ends)


def build_feature_matrix(text: str, spans: list[Span]) -> np.ndarray:
    """Build a uint8 matrix with one row of format and context features per span."""
    return np.minimum(
        [_extract_span_features(text, *span) for span in spans], FEATURE_VALUES - 1
    ).astype(np.uint8)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the final check digit is valid."""
    return (
        sum(map(int, digits[-1::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_email_spans(text: str, domain_pattern: re.Pattern) -> Iterator[Span]:
    """Yield email spans by matching each domain and then scanning backwards for the local part."""
    cursor = 0
    for match in domain_pattern.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_PART_CHARS))
        if start < match.start():
            yield Span("email", start, match.end())
        cursor = match.end() if start < match.start() else match.start()


def _passes_rule(kind: str, value: str) -> bool:
    groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == "card":
        return 16 <= len(digits) <= 19 and not luhn_remainder(digits)
    return 8 <= len(digits) <= 15


def _find_numeric_spans(text: str, run: re.Match) -> Iterator[Span]:
    """Yield each range of digit groups whose length fits a PII kind, since one run may hold several numbers."""
    groups = [match.span() for match in _DIGITS_PATTERN.finditer(text, *run.span())]
    for first_group, (start, _) in enumerate(groups):
        digit_count = 0
        for group_count, (group_start, end) in enumerate(
            groups[first_group : first_group + _MAX_DIGIT_GROUPS], 1
        ):
            digit_count += end - group_start
            if digit_count > 19:
                break
            if 7 <= digit_count <= 15:
                prefix = text[max(start - 1, 0) : start]
                yield Span(
                    "phone",
                    start - (prefix == "+" or prefix == "(" and ")" in text[start:end]),
                    end,
                )
            if digit_count >= 13:
                yield Span("card", start, end)
            if digit_count == 9 and group_count in (1, 3):
                yield Span("ssn", start, end)
            if group_count == 4 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)


def _is_valid(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return not luhn_remainder(digits)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ssn":
        return (
            "000" != digits[:3] != "666"
            and digits[0] != "9"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )
    if kind == "email":
        return (
            re.search(r"\W(?:com|org|net|edu|gov|info|[a-z]{2})$", value[-5:].lower())
            is not None
        )
    if kind == "phone":
        return (
            value[0] in "+(0" or len(digits) == 10 and min(digits[0], digits[3]) > "1"
        )
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def _extract_boundary_features(context: str) -> list[int]:
    """Return the adjacent character's class and the distance to the nearest digit.

    ``context`` is ordered outward from the span, so the left context must be reversed.
    """
    adjacent_char = context[:1] or " "
    char_class = (
        0
        if adjacent_char.isspace()
        else 6 if adjacent_char.isalnum() else ".-/+".find(adjacent_char) + 2
    )
    return [
        char_class,
        next(
            (
                index
                for index, character in enumerate(context)
                if character in string.digits
            ),
            3,
        ),
    ]


def _extract_span_features(text: str, kind: str, start: int, end: int) -> list[int]:
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    groups = _DIGITS_PATTERN.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    preceding_words = _WORD_PATTERN.findall(left_context.lower())[-3:]
    return [
        *(kind == known_kind for known_kind in KINDS),
        _is_valid(kind, value, digits),
        len(value),
        len(digits),
        int(digits[:1] or 0),
        len(groups),
        sizes[0],
        sizes[1] if len(sizes) > 1 else 0,
        sizes[-1],
        min(sizes),
        max(sizes),
        *map(value.count, " .-/:+[@"),
        1
        + (value.count("(") > value.count(")"))
        - (value.count("(") < value.count(")")),
        value.count("("),
        value.lower().count("dot"),
        _DATE_PATTERN.search(value) is not None,
        *_extract_boundary_features(left_context[:-4:-1]),
        *_extract_boundary_features(text[end : end + 3]),
        any(word in CUES[kind] for word in preceding_words),
        any(word in NON_PII_CUES for word in preceding_words),
    ]
