"""Detect personally identifiable information (PII) and secrets in text."""

import ipaddress
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

from kerbside.llm.person_names import GENDER_OF_NAME, GENDER_OF_TITLE

FAMILY_NAME = "family_name"
GIVEN_NAME = "given_name"


class Mention(NamedTuple):
    """An entity mention at character span `[start, end)`. Mentions of the same entity share `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits that follow the country code."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _normalise_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _parse_card_number(text: str) -> str | None:
    digits = _normalise_alphanumeric(text)
    return digits if luhn_check_digit(digits[:-1]) == digits[-1] else None


def _parse_iban(text: str) -> str | None:
    iban = _normalise_alphanumeric(text)
    return iban if iban_check_digits(iban[:2], iban[4:]) == iban[2:4] else None


def _parse_ip_address(text: str) -> str | None:
    try:
        return ipaddress.ip_address(text).compressed
    except ValueError:
        return None


@dataclass(frozen=True)
class Detector:
    """A regex that captures a mention in group 1. `value_of` normalises it, or returns None for a false positive."""

    kind: str
    pattern: regex.Pattern
    value_of: Callable[[str], str | None]


def _compile_detector(
    kind: str, pattern: str, parser: Callable[[str], str | None]
) -> Detector:
    return Detector(kind, regex.compile(pattern), parser)


# Earlier detectors take precedence on overlap. Text outside the capture group, such as a country code, is preserved.
DETECTORS = (
    _compile_detector(
        "email", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})\b", str.lower
    ),
    _compile_detector("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", str),
    _compile_detector(
        "secret", r"\b(?:gh[opsu]_|sk_live_|xox[bp]-)([A-Za-z0-9-]{20,})", str
    ),
    _compile_detector(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?([^\s"']{7,}\w)""",
        str,
    ),
    _compile_detector(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    _compile_detector(
        "card",
        r"\b([2-6][0-9]{3}([ -]?)(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5}))\b",
        _parse_card_number,
    ),
    _compile_detector(
        "ssn",
        r"(?<![\w-])([0-8][0-9]{2}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _normalise_alphanumeric,
    ),
    _compile_detector(
        "ipv4", r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?\w)", _parse_ip_address
    ),
    _compile_detector(
        "ipv6",
        r"(?i)(?<![\w:])([0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7})(?![\w:])",
        _parse_ip_address,
    ),
    _compile_detector(
        "phone",
        r"(?<![\w+])\+[0-9]{1,3}[ .-](\(?[0-9](?:\)?[ .-]?[0-9]){6,11})\b",
        _normalise_alphanumeric,
    ),
    _compile_detector(
        "phone", r"(?<![\w+])\+[0-9]{1,3}?([0-9]{8,10})\b", _normalise_alphanumeric
    ),
    _compile_detector(
        "phone",
        r"(?<![\w.-])((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![\w-])",
        _normalise_alphanumeric,
    ),
)

_CAPITALISED_WORD = regex.compile(r"\b\p{Lu}[\p{L}\p{M}]++")
_NAME_PART = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)?"
_GIVEN_NAME_VARIANTS = [
    variant for name in GENDER_OF_NAME for variant in (name.capitalize(), name.upper())
]
_FULL_NAME = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.?|(?P<part>\L<given>))(?: \p{{Lu}}\.)?(?: (?P<part>{_NAME_PART})){{1,2}}",
    titles=list(GENDER_OF_TITLE),
    given=_GIVEN_NAME_VARIANTS,
)

# RE2 prefilters that match a superset of the detector and name patterns, so most lines can skip the slower search.
STRUCTURED_PREFILTER_PATTERN = r"[0-9]{3}|[0-9][.:) -]+\(?[0-9]|@|A[KS]IA|gh._|sk_live_|xox.-|(?i:[0-9a-f]{4}:|passw|secret|token|api.?key)"
NAME_PREFILTER_PATTERN = (
    rf"(?:{'|'.join([*GENDER_OF_TITLE, *_GIVEN_NAME_VARIANTS])})\.? \p{{Lu}}"
)


def find_structured_mentions(text: str, start: int, end: int) -> Iterator[Mention]:
    """Yield structured PII and secrets in a range of complete lines, in precedence order. Mentions may overlap."""
    for detector in DETECTORS:
        for match in detector.pattern.finditer(text, start, end):
            if value := detector.value_of(match[1]):
                yield Mention(*match.span(1), detector.kind, value)


def find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and yield every capitalised occurrence of their words.

    A word is classified as a given name if it is a known one or appears between a title and another name.
    Otherwise it is classified as a family name.
    """
    entities_by_word = {}
    for match in _FULL_NAME.finditer(text):
        parts = match.captures("part")
        if not match["title"] and len(set(parts)) == 1:
            continue
        for index, word in enumerate(_CAPITALISED_WORD.findall(" ".join(parts))):
            word = word.lower()
            title_gender = (
                GENDER_OF_TITLE.get(match["title"])
                if index == 0 and len(parts) > 1
                else None
            )
            gender = GENDER_OF_NAME.get(word, title_gender)
            entities_by_word.setdefault(
                word, (GIVEN_NAME if gender else FAMILY_NAME, word, gender)
            )
    for match in _CAPITALISED_WORD.finditer(text) if entities_by_word else ():
        if entity := entities_by_word.get(match[0].lower()):
            yield Mention(*match.span(), *entity)


def drop_overlapping_mentions(mentions: Iterator[Mention]) -> list[Mention]:
    """Drop each mention that overlaps a previously accepted one, and return the rest sorted by position."""
    accepted: list[Mention] = []
    for mention in mentions:
        index = bisect(accepted, mention.start, key=lambda other: other.end)
        if index == len(accepted) or accepted[index].start >= mention.end:
            accepted.insert(index, mention)
    return accepted
