"""Keyed surrogate values that preserve an entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import unicodedata
from collections.abc import Sequence
from datetime import date
from itertools import count
from string import ascii_lowercase, hexdigits

import regex

from tallycast.llm import entities
from tallycast.llm.entities import (
    GROUPED_KINDS,
    iban_remainder,
    luhn_remainder,
    parse_date,
)

_LETTERS = {
    "LATIN": ascii_lowercase,
    "CYRILLIC": "абвгдежзиклмнопрстуфхцчшэюя",
    "GREEK": "αβγδεζηθικλμνξοπρστυφχψω",
}
# A synthetic name consists of a stem, zero or more syllables, and a suffix specific to its kind.
_NAME_PARTS = {
    "LATIN": {
        "stem": "adr aurel cec clar emil fab flor jul luc marc octav ros sab silv val vit",
        "syllable": "al am an ar el en er id il im in ol om on or ul",
        "female_name": "ella etta ia iana ina",
        "male_name": "ello iano ino io ius",
        "surname": "berg by ford ley man sen son ton wick wood",
    },
    "CYRILLIC": {
        "stem": "бор вел влад град добр злат люб мил рад свет стан яр",
        "syllable": "ал ан ар ел ен ер ил им ин ол он ор",
        "female_name": "ана ина омила ослава",
        "male_name": "имир омил ослав",
        "surname": "ев ин ов",
        "female_surname": "ева ина ова",
    },
    "GREEK": {
        "stem": "αλεξ ανδρ αντ βασ δημ θεοδ καλλ κλε λεων νικ στεφ φιλ",
        "syllable": "αλ αν αρ ελ εν ερ ιλ ιμ ιν ολ ον ορ",
        "female_name": "άνθη ία ίνα ούλα",
        "male_name": "άνδρος ίνος ίων",
        "surname": "άκης ίδης όπουλος",
        "female_surname": "άκη ίδου οπούλου",
    },
}
_FEMALE_SURNAME_ENDINGS = ("ва", "на", "ая", "ου", "η")
_STREET_WORD = "|".join(
    [entities.STREET_SUFFIXES, entities.STREET_PREFIXES, entities.STREET_PARTICLE]
)
_ADDRESS_PART = regex.compile(
    rf"(?P<number>[0-9]+)|\b(?!(?i:{_STREET_WORD})\b)\w+?(?=(?:{entities.STREET_ENDING})?\b)"
)
# From this attempt on, each retry adds a digit so an exhausted value space cannot stall generation.
_FORMAT_PRESERVING_ATTEMPTS = 24


class _KeyedRandom:
    """HMAC-based random generator whose output cannot be reproduced or traced without the key."""

    def __init__(self, key: bytes, topic: str):
        blocks = (
            hmac.digest(key, f"{counter}:{topic}".encode(), "sha512")
            for counter in count()
        )
        self._draws = (
            int.from_bytes(b[i : i + 4]) for b in blocks for i in range(0, len(b), 4)
        )

    def choose(self, options: Sequence):
        return options[next(self._draws) % len(options)]

    def respell(self, text: str) -> str:
        """Randomize letters and digits, preserving their position, case and script."""
        return "".join(self.choose(_replacement_chars(char)) for char in text)

    def respell_hex(self, text: str) -> str:
        digits = hexdigits[:16].upper() if text.isupper() else hexdigits[:16]
        return "".join(
            self.choose(digits) if char in hexdigits else char for char in text
        )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate. Each attempt resamples, and later attempts use a larger value space."""
    rng = _KeyedRandom(key, f"{attempt}:{kind}:{value}")
    if kind.endswith("name"):
        return _generate_name(rng, kind, value, attempt)
    if kind == "address":
        return _generate_address(rng, value, attempt)
    if kind == "birth_date":
        return _generate_birth_date(rng, date.fromisoformat(value), attempt).isoformat()
    padding = "0" * (attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{rng.respell(padding + address)}.{tld}"
    if kind == "ipv4":
        octets = [rng.choose(range(1, limit)) for limit in (224, 255, 255, 255)]
        return ".".join(map(str, octets)) + rng.respell(padding)
    value += padding
    if kind == "card":
        body = value[0] + rng.respell(value[1:-1])
        return next(
            body + digit
            for digit in _replacement_chars(value[-1])
            if not luhn_remainder(body + digit)
        )
    if kind == "iban":
        country = value[:2]
        account = rng.respell(value[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    if kind == "ipv6" or (
        kind == "secret" and not value.strip(hexdigits) and not value.isdigit()
    ):
        return rng.respell_hex(value)
    return rng.respell(value)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the grouping and case of the original mention."""
    if kind in GROUPED_KINDS:
        surrogate_chars = iter(surrogate.upper())
        grouped = [
            next(surrogate_chars) if char.isalnum() else char for char in mention
        ]
        return "".join([*grouped, *surrogate_chars])
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(parse_date(mention)[1])
    if kind == "address":
        word_pairs = zip(mention.split(" "), surrogate.split(" "))
        return " ".join(
            new if old.islower() else new.title() for old, new in word_pairs
        )
    if kind.endswith("name") and not mention.isupper():
        return surrogate.title()
    return surrogate.upper() if mention.isupper() and kind != "secret" else surrogate


def _generate_name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    if (parts := _NAME_PARTS.get(_unicode_script(value[0]))) is None:
        return rng.respell(value + value[-1] * attempt)
    if (
        kind == "surname"
        and "female_surname" in parts
        and value.endswith(_FEMALE_SURNAME_ENDINGS)
    ):
        kind = "female_surname"
    part_options = [
        parts[part].split() for part in ("stem", *["syllable"] * attempt, kind)
    ]
    return "-".join("".join(map(rng.choose, part_options)) for _ in value.split("-"))


def _generate_address(rng: _KeyedRandom, value: str, attempt: int) -> str:
    """Generate a synthetic house number and street name, preserving the street type."""

    def replace_part(match: regex.Match) -> str:
        if number := match["number"]:
            padding = "0" * (attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
            return rng.choose("123456789") + rng.respell(number[1:] + padding)
        return _generate_name(rng, "surname", match[0], attempt)

    return _ADDRESS_PART.sub(replace_part, value)


def _generate_birth_date(rng: _KeyedRandom, birth_date: date, attempt: int) -> date:
    """Generate a date in a nearby year that is day/month ambiguous only if the original is."""
    years = range(
        max(birth_date.year - (5 << attempt), 1000),
        min(birth_date.year + (1 << attempt), 10_000),
    )
    days = range(1, 13) if birth_date.day <= 12 else range(13, 29)
    return date(rng.choose(years), rng.choose(range(1, 13)), rng.choose(days))


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _replacement_chars(char: str) -> Sequence[str]:
    """Return the valid replacements for a character."""
    if char.isdecimal():
        return [chr(ord(char) - int(char) + digit) for digit in range(10)]
    if not char.isalpha():
        return char
    script = _unicode_script(char)
    category = unicodedata.category(char)
    if script in _LETTERS:
        return _LETTERS[script].upper() if char.isupper() else _LETTERS[script]
    candidates = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return [
        c
        for c in candidates
        if _unicode_script(c) == script and unicodedata.category(c) == category
    ]
