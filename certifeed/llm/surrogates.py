"""Format-preserving surrogate values for PII.

A surrogate depends only on a secret key, the entity and the attempt number. It can't be recomputed
without the key, so it can't be used to confirm a guess at the original value.
"""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from certifeed.llm import personal_names as names
from certifeed.llm import streets
from certifeed.llm.pii_detection import iban_remainder, luhn_remainder

# Characters are replaced within their class: digits, then Latin, Cyrillic and Greek vowels and consonants.
_CHAR_CLASSES = (
    string.digits,
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуя",
    "бвгдзклмнпрстфх",
    "αεηιουω",
    "βγδθκλμνπρτφχ",
)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

_FORMATTED_KINDS = ("card", "iban", "phone", "ssn")
_CASE_INSENSITIVE_KINDS = (
    "email",
    "ipv6",
    "mac",
    "street",
    "given_name",
    "family_name",
)
_STREET_WORDS = "|".join(
    streets.ENGLISH + streets.FRENCH + streets.SPANISH + streets.PARTICLES
).lower()
_STREET_PART = re.compile(
    rf"(?P<kept>\b(?:{_STREET_WORDS})\b|(?:{'|'.join(streets.GERMAN)})\b)|(?P<leading>\b\d)|."
)
# After this many attempts each retry adds a character, so collisions can't exhaust a format's value space.
_WORD_ATTEMPTS, _NUMBER_ATTEMPTS = 3, 24


class _KeyedRandom:
    """A deterministic pseudorandom generator seeded by a secret key and context values."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, repr(context).encode(), "sha256")
        self._throws = count()

    def throw(self) -> int:
        return int.from_bytes(
            hashlib.blake2b(
                b"%d" % next(self._throws), key=self._seed, digest_size=8
            ).digest()
        )

    def pick(self, options: Sequence):
        return options[self.throw() % len(options)]

    def like(self, template: str, classes: Sequence[str] = _CHAR_CLASSES) -> str:
        """Replace each character with a random one from its class, falling back to the same script for letters."""
        return "".join(
            self.pick(_get_replacement_chars(char, classes)) for char in template
        )


def detect_script(word: str) -> str:
    return unicodedata.name(word[0], "?").split()[0]


def _get_replacement_chars(char: str, classes: Sequence[str]) -> Sequence[str]:
    unaccented = unicodedata.normalize("NFD", char)[0]
    for char_class in classes:
        if unaccented in char_class:
            return char_class
    if not char.isalpha():
        return char
    nearby_chars = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    category_and_script = unicodedata.category(char), detect_script(char)
    return [
        letter
        for letter in nearby_chars
        if (unicodedata.category(letter), detect_script(letter)) == category_and_script
    ]


def _next_name_in_cycle(key: bytes, name: str, gender: str | None) -> str | None:
    """Return the next name in a keyed cycle of names with the same gender and script, or None if `name` is unlisted."""
    pool = [
        candidate.lower()
        for candidate in names.GIVEN_NAMES.get(gender, ())
        if detect_script(candidate) == detect_script(name)
    ]
    if name not in pool:
        return None
    pool.sort(key=lambda candidate: _KeyedRandom(key, "listed", candidate).throw())
    return pool[(pool.index(name) + 1) % len(pool)]


def _generate_street_address(rng: _KeyedRandom, address: str) -> str:
    """Replace the street name and house number, avoiding a leading zero in the number."""

    def replace(part: re.Match) -> str:
        return part["kept"] or (
            rng.pick("123456789") if part["leading"] else rng.like(part[0])
        )

    return _STREET_PART.sub(replace, address)


def generate_email_local_parts(given: str, family: str) -> list[str]:
    """Return the common e-mail local parts (the text before the '@') for a full name."""
    given, family = (
        re.sub(r"\W", "", unicodedata.normalize("NFD", name))
        for name in (given, family)
    )
    variants = (given, family), (given[:1], family), (family, given)
    return [
        separator.join(parts) for parts in variants for separator in (".", "_", "-", "")
    ]


def generate_surrogate(
    key: bytes,
    kind: str,
    value: str,
    gender: str | None,
    attempt: int,
    owner: str | None = None,
) -> str:
    """Generate a surrogate of the same kind, script, gender and format, with valid check digits.

    An e-mail address based on a known name starts with its `owner`'s surrogate in the same local-part format.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_letters = value[0] * max(attempt + 1 - _WORD_ATTEMPTS, 0)
    extra_digits = rng.like("0" * max(attempt + 1 - _NUMBER_ATTEMPTS, 0))
    match kind:
        case "given_name":
            # If the gender is unknown, keep the last letter, which is its best indicator.
            suffix = names.GIVEN_ENDINGS.get(detect_script(value), {}).get(
                gender, value[-1]
            )
            listed_name = None if attempt else _next_name_in_cycle(key, value, gender)
            return (
                listed_name
                or rng.like(extra_letters + value[: max(len(value) - len(suffix), 2)])
                + suffix
            )
        case "family_name":
            return rng.like(extra_letters + value)
        case "street":
            return _generate_street_address(
                rng,
                re.sub(
                    r"\d+", lambda number_match: number_match[0] + extra_digits, value
                ),
            )
        case "email":
            local_part, _, domain = value.partition("@")
            host, _, tld = domain.rpartition(".")
            # Seed by domain so that addresses sharing a domain also share its surrogate.
            new_host = _KeyedRandom(key, "domain", domain).like(host)
            numeric_suffix = (
                local_part[len(local_part.rstrip(string.digits)) :] + "0" * attempt
            )
            new_local_part = (
                owner + rng.like(numeric_suffix)
                if owner
                else rng.like("x" * len(extra_letters) + local_part)
            )
            return f"{new_local_part}@{new_host}.{tld}"
        case "card":
            body = value[:2] + rng.like(value[2:-1]) + extra_digits
            return body + str(-luhn_remainder(body + "0") % 10)
        case "iban":
            account = rng.like(value[4:], _ALPHANUMERIC) + extra_digits
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "phone":
            return value[0] + rng.like(value[1:]) + extra_digits
        case "ssn":
            area, group, serial = (
                rng.pick(range(1, end)) for end in (666, 100, 10_000)
            )
            return f"{area:03}{group:02}{serial:04}{extra_digits}"
        case "ipv4":
            return (
                ".".join(str(rng.pick(range(1, end))) for end in (224, 256, 256, 255))
                + extra_digits
            )
    is_hexadecimal = not value.strip(string.hexdigits + ":-")
    return (
        rng.like(value, _HEXADECIMAL if is_hexadecimal else _ALPHANUMERIC)
        + extra_digits
    )


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention's separators and prefix, or its letter case."""
    if kind in _FORMATTED_KINDS:
        chars = list(surrogate)
        filled = [
            chars.pop() if chars and char.isalnum() else char
            for char in reversed(original)
        ]
        return "".join(chars + filled[::-1])
    if kind not in _CASE_INSENSITIVE_KINDS:
        return surrogate
    if original.isupper():
        return surrogate.upper()
    uppercase_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in uppercase_indices else char
        for i, char in enumerate(surrogate)
    )
