"""Generate entity surrogates from a secret key, preserving entity type, gender, script and format."""

import hmac
import string
import unicodedata
from collections.abc import Callable
from functools import cache
from random import Random

from kerbside.llm.entities import (
    FAMILY_NAME,
    GIVEN_NAME,
    iban_check_digits,
    luhn_check_digit,
)
from kerbside.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES, script_of

# After this many collisions, a variable-length surrogate grows by one character or name, so candidates never run out.
ATTEMPTS_PER_LENGTH = 4

# Entity types whose normalised values omit the separators that appear in their mentions.
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")

# Classes of interchangeable characters: digits, then vowels and consonants in Latin, Cyrillic and Greek.
_ALPHABETS = "0123456789 aeiou bcdfghjklmnpqrstvwxyz аеиоуя бвгджзклмнпрстфхцчш αεηιου βγδζθκλμνπρστφχ".split()


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a deterministic surrogate for an entity value. It cannot be predicted without the key."""
    random = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    growth = attempt // ATTEMPTS_PER_LENGTH
    if kind == GIVEN_NAME and (
        candidates := _candidate_given_names(key, gender, script_of(value))
    ):
        if attempt == 0 and value in candidates:
            return candidates[candidates.index(value) - 1]
        return "-".join(random.choices(candidates, k=1 + growth))
    return (
        _FIXED_LENGTH_GENERATORS[kind](value, random)
        if kind in _FIXED_LENGTH_GENERATORS
        else _VARIABLE_LENGTH_GENERATORS[kind](value, random, growth)
    )


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the separators and letter case of a mention."""
    if kind in _KINDS_WITH_SEPARATORS:
        surrogate_chars = iter(surrogate.upper())
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention
        )
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in (GIVEN_NAME, FAMILY_NAME):
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, mention.ljust(len(surrogate)))
    )


@cache
def _candidate_given_names(key: bytes, gender: str | None, script: str) -> list[str]:
    """Return the known given names for a gender and script, sorted by keyed hash."""
    names = (name for name in GIVEN_NAMES.get(gender, ()) if script_of(name) == script)
    return sorted(names, key=lambda name: hmac.digest(key, name.encode(), "sha256"))


@cache
def _substitute_chars(sign: str) -> str:
    """Return a character's substitutes: its alphabet, or else nearby code points of the same category and script."""
    if not sign.isalnum():
        return sign
    for alphabet in (*_ALPHABETS, *map(str.upper, _ALPHABETS)):
        if sign in alphabet:
            return alphabet
    block = map(chr, range(ord(sign) & ~0x7F, (ord(sign) | 0x7F) + 1))
    char_class = unicodedata.category(sign), script_of(sign)
    return "".join(
        char
        for char in block
        if (unicodedata.category(char), script_of(char)) == char_class
    )


def _randomise_chars(text: str, random: Random, growth: int = 0) -> str:
    pad_char = next(filter(str.isalnum, text), "0")
    return "".join(
        random.choice(_substitute_chars(char)) for char in text + pad_char * growth
    )


def _generate_name(value: str, random: Random, growth: int) -> str:
    suffix = next(
        (suffix for suffix in GENDERED_ENDINGS if value[2:].endswith(suffix)), ""
    )
    return _randomise_chars(value.removesuffix(suffix), random, growth) + suffix


def _generate_email(value: str, random: Random, growth: int) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_randomise_chars(prefix, random, growth)}.{tld}"


def _generate_secret(value: str, random: Random, growth: int) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(random.choices(alphabet, k=len(value) + growth))
    return _randomise_chars(value, random, growth)


def _generate_card_number(value: str, random: Random) -> str:
    """Generate a Luhn-valid card number, preserving the first digit because it identifies the card type."""
    digits = value[0] + _randomise_chars(value[1:-1], random)
    return digits + luhn_check_digit(digits)


def _generate_iban(value: str, random: Random) -> str:
    country = value[:2]
    account = _randomise_chars(value[4:], random)
    return country + iban_check_digits(country, account) + account


def _generate_ipv4(value: str, random: Random, growth: int) -> str:
    """Generate an IPv4 address, preserving each octet's digit count unless that pattern keeps colliding."""
    by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    return ".".join(
        str(random.choice(range(1, 256) if growth else by_length[len(part)]))
        for part in value.split(".")
    )


def _generate_ipv6(value: str, random: Random) -> str:
    """Generate an IPv6 address, preserving zero groups so that it is compressed at the same position."""
    return ":".join(
        (
            group
            if group in ("", "0")
            else f"{random.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}"
        )
        for group in value.split(":")
    )


_FIXED_LENGTH_GENERATORS: dict[str, Callable[[str, Random], str]] = {
    "card": _generate_card_number,
    "iban": _generate_iban,
    "ipv6": _generate_ipv6,
    "phone": lambda value, random: random.choice("23456789")
    + _randomise_chars(value[1:], random),
    "ssn": lambda value, random: f"{random.randint(1, 665):03}{random.randint(1, 99):02}{random.randint(1, 9999):04}",
}
_VARIABLE_LENGTH_GENERATORS: dict[str, Callable[[str, Random, int], str]] = {
    "email": _generate_email,
    "ipv4": _generate_ipv4,
    "secret": _generate_secret,
    GIVEN_NAME: _generate_name,
    FAMILY_NAME: _generate_name,
}
