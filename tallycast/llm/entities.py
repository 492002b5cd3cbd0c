"""Detect personally identifiable information (PII) and secrets in a single text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from ipaddress import IPv6Address
from typing import NamedTuple

import regex

# Common given names, and titles that precede a name.
GIVEN_NAMES = {
    "female_name": """Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Maria
        María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sophie Susan
        Анна Екатерина Елена Ирина Мария Наталья Ольга Ελένη Μαρία Σοφία""".split(),
    "male_name": """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel
        Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
        Александр Алексей Андрей Дмитрий Иван Михаил Сергей Γιάννης Γιώργος Νίκος""".split(),
}
TITLES = {
    "female_name": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"],
    "male_name": ["Mr", "Herr", "Monsieur", "Señor", "Sr"],
    "surname": ["Dr", "Prof"],
}
# Cue phrases that precede a name or date of birth, and date formats in order of precedence.
_NAME_CUE = r"(?i:my name is|ich heiße|je m['’]appelle|me llamo|меня зовут) "
_BIRTH_CUE = r"(?i:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[oa] el):? "
_DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
# Street types (suffixes, prefixes and compound endings), and particles that precede a street name.
STREET_SUFFIXES = "Street|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd"
STREET_PREFIXES = "[Rr]ue|avenue|boulevard|Calle|Avenida"
STREET_ENDING = "straße|strasse|gasse|allee"
STREET_PARTICLE = "de|del|des|du|la"

_GENDER_BY_WORD = {
    word: kind
    for table in (GIVEN_NAMES, TITLES)
    for kind in table
    for word in table[kind]
}
_GIVEN, _TITLE = ("|".join(sum(table.values(), [])) for table in (GIVEN_NAMES, TITLES))
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)?"
_PERSON = regex.compile(
    rf"(?=\p{{Lu}})\b(?:(?P<title>{_TITLE})\.? (?:(?P<given>{_CAPITALISED}) )?"
    rf"|(?P<given>{_GIVEN}|(?<={_NAME_CUE}){_CAPITALISED}) )"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_CAPITALISED})"
)
_SECRET_LABEL = r"(?i:token|secret|password|passwd|(?:api|access|private)[_-]?key)"
_SECRET_PREFIX = r"AKIA|gh[oprsu]_|sk-|xox[abp]-"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[A-Za-z]?\b"
_PREFIXED_STREET = rf"(?:{STREET_PREFIXES}) (?:(?:{STREET_PARTICLE}) ){{0,2}}{_CAPITALISED}(?: {_CAPITALISED})?"
# Earlier patterns take precedence on overlap. Text before \K is context, excluded from the match.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}",
    "secret": (
        rf"{_SECRET_LABEL}[\"']? ?[:=] ?[\"']?\K[\w+/~-][\w+/.~-]{{6,}}\w"
        rf"|\b(?:{_SECRET_PREFIX})\K[A-Za-z0-9_-]{{16,}}|\b(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{{32,}}+\b"
    ),
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    "ipv4": rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
    "card": r"(?<![\w+]|\d[.,])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}\b",
    "phone": (
        r"(?<![\w-])(?:(?:\+\d{1,3}[ .-]?)?\K(?:\(\d{2,4}\) ?\d{3,4}[ .-]?|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d{1,3}[ .-]\K\d(?:[ .-]?\d){6,11}|\+\d\K\d{7,14}|\d{3}-\d{4})\b"
    ),
    "birth_date": rf"(?=[0-9])(?<=\b{_BIRTH_CUE})[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{1,4}}\b",
    "address": (
        rf"(?=[1-9\p{{Lu}}])\b(?:(?<![0-9][.,]){_HOUSE_NUMBER}"
        rf"(?: (?:{_CAPITALISED} ){{1,3}}(?:{STREET_SUFFIXES})\b|,? {_PREFIXED_STREET})"
        rf"|(?:{_PREFIXED_STREET},?|\p{{Lu}}\p{{Ll}}++(?<={STREET_ENDING})) {_HOUSE_NUMBER})"
    ),
}
_COMPILED_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()
}
_NAME_PART = regex.compile(rf"\b(?:{_CAPITALISED}|\p{{Lu}}{{3,}}+\b)")

# Texts that don't match this pattern contain no entities. Written for Arrow's faster RE2 engine.
PREFILTER_PATTERN = (
    rf"[\p{{Nd}}@]|:[A-Fa-f:]|{_SECRET_LABEL}|{_SECRET_PREFIX}"
    rf"|(?:{_GIVEN}|{_TITLE})\.? |{_NAME_CUE}"
)
# Entity types whose values are normalized by stripping separators.
GROUPED_KINDS = ("iban", "card", "national_id", "phone")


class Mention(NamedTuple):
    """An entity span in code points. All variants of an entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    matched_mask, mentions = bytearray(len(text)), []
    for (start, end), kind in _find_spans(text):
        value = text[start:end] if kind == "secret" else text[start:end].lower()
        if kind in GROUPED_KINDS:
            value = "".join(filter(str.isalnum, value))
        elif kind == "birth_date":
            value = parse_date(value)[0].isoformat()
        if not any(matched_mask[start:end]) and _is_plausible(kind, value):
            matched_mask[start:end] = b"\1" * (end - start)
            mentions.append(Mention(start, end, kind, value))
    return sorted(mentions)


def parse_date(date_str: str) -> tuple[date, str]:
    """Return the parsed date and first matching format, or ``(date.min, "")`` if none matches."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(date_str, date_format).date(), date_format
    return date.min, ""


def luhn_remainder(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_spans(text: str) -> Iterator[tuple[tuple[int, int], str]]:
    """Yield the span and type of each candidate entity.

    A name must appear at least once with a title, a cue phrase or a known given name. Its parts
    are then matched anywhere in the text.
    """
    for kind, pattern in _COMPILED_PATTERNS.items():
        yield from ((match.span(), kind) for match in pattern.finditer(text))
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        kind_by_name.setdefault(
            person["surname"].lower(), _GENDER_BY_WORD.get(person["surname"], "surname")
        )
        if given_name := person["given"]:
            kind_by_name[given_name.lower()] = _GENDER_BY_WORD.get(
                given_name
            ) or _GENDER_BY_WORD.get(person["title"], "surname")
    for word in _NAME_PART.finditer(text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0].lower()):
            yield word.span(), kind


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        # Accept 16 digits even if the Luhn check fails: a mistyped card number is still PII.
        return len(value) == 16 or luhn_remainder(value) == 0
    if kind == "birth_date":
        return value.startswith(("19", "20"))
    if kind == "ipv6":
        try:
            IPv6Address(value)
        except ValueError:
            return False
    return kind != "iban" or iban_remainder(value) == 1
