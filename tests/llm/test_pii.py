"""Tests for PII pseudonymisation. All names, addresses, numbers and secrets are synthetic."""

import re
from ipaddress import ip_address

import pyarrow.compute as pc
import pytest

from tallycast.llm import entities, pii, surrogates
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.rows import table

KEY = b"a key made up for the tests"
# Detection cases as (entity kind, context template, expected mention).
EXAMPLES = [
    ("email", "write to {}.", "Jo.Doe+7@mail.example.org"),
    ("email", "{}", "почта@пример.рф"),
    ("secret", 'API_KEY = "{}"', "made-Up_0123456789"),
    ("secret", "use ghp_{} here", "madeUpMadeUpMadeUp"),
    ("secret", "{}!!", "0123456789ABCDEF" * 2),
    ("iban", "pay {} now", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "from {}.", "192.0.2.17"),
    ("ipv6", "from {} too", "2001:db8::8a2e:7334"),
    ("card", "card {}, thanks", "4111 1111 1111 1111"),
    ("card", "{}$$$", "9000000000000002"),
    ("national_id", "number {}", "000-12-3456"),
    ("phone", "call +1 {} today", "(202) 555-0123"),
    ("phone", "call +49 {}", "30 5550123"),
    ("phone", "{}", "٢٠٢-٥٥٥-٠١٢٣"),
    ("surname", "ask Dr. {} first", "Quillfeather"),
]
CLEAN_TEXTS = [
    "Licensed under CC BY 4.0.",
    "On 2024-03-05 at 12:30:45, 3.1415926535897932",
    "Mary",
]
CLEAN_TEXTS += [
    "born on 31.02.1980 or born 1685-03-21",
    "Baker Street",
    "up 2.5 Wall Street says",
]


def shape(text):
    return re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", text))


def replaced(row):
    return [row.text[span.start : span.end] for span in row.surrogates]


@pytest.mark.parametrize("kind, context, mention", EXAMPLES)
def test_surrogate_preserves_entity_kind_and_format(kind, context, mention):
    text = context.format(mention)
    [detected] = entities.find_mentions(text)
    assert (detected.kind, text[detected.start : detected.end]) == (kind, mention)
    assert pc.match_substring_regex(text, entities.PREFILTER_PATTERN).as_py()

    surrogate = surrogates.match_mention_format(
        mention, kind, surrogates.generate_surrogate(KEY, kind, detected.value, 0)
    )
    [redetected] = entities.find_mentions(context.format(surrogate))
    assert (
        redetected.kind == kind
        and redetected.value != detected.value
        and surrogate.isascii() == mention.isascii()
    )
    if kind.startswith("ip"):
        assert ip_address(surrogate).version == ip_address(mention).version
    elif re.fullmatch("[0-9A-F]{32}", mention):
        assert re.fullmatch("[0-9A-F]{32}", surrogate)
    elif kind != "surname":
        assert shape(surrogate) == shape(mention)
    assert kind != "card" or entities.luhn_remainder(redetected.value) == 0


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1 ", "1-", "@a.", "Aa ", "abcd:", "token="]
)
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    assert len(entities.find_mentions(unit * 100_000)) <= 1


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Mary Quill met John Quill. Ms Quill, said Mary, has MARY@EXAMPLE.ORG and 202-555-0123.",
        f"😀 {prose(1, 30_000)} Mr. John Quill: mary@example.org, +1 (202) 555-0123",
        "Анна Петрова и Иван Петров",
        *CLEAN_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    first, second, russian, *unchanged = (
        pii.pseudonymise(docs_df, KEY).sort("doc_id").collect()
    )
    mary, quill, john, *repeated_names, email, phone = replaced(first)
    assert (
        repeated_names == [quill, quill, mary]
        and len({mary, quill, john, "Mary", "Quill", "John"}) == 6
    )
    assert mary.endswith("a") and john.endswith(("o", "ius"))
    assert first.text == (
        f"{mary} {quill} met {john} {quill}. Ms {quill}, said {mary}, has {email} and {phone}."
    )
    assert replaced(second) == [
        john,
        quill,
        email.lower(),
        f"({phone[:3]}) {phone[4:]}",
    ]
    assert re.fullmatch(
        "[А-Я][а-я]+а [А-Я][а-я]+а и [А-Я][а-я]+[^а] [А-Я][а-я]+[^а]", russian.text
    )
    assert [(row.text, row.surrogates) for row in unchanged] == [
        (text, []) for text in texts[3:]
    ]

    assert (
        collect_by_id(pii.pseudonymise(docs_df.repartition(2), KEY), "text")[0]
        == first.text
    )
    assert (
        collect_by_id(pii.pseudonymise(docs_df, b"another made-up key"), "text")[0]
        != first.text
    )


@pytest.mark.parametrize(
    "address, form",
    [
        ("221B Quill Feather Street", r"[1-9]\d\dB [A-Z][a-z]+ [A-Z][a-z]+ Street"),
        ("Federkielstraße 5a", r"[A-Z][a-z]+straße [1-9]a"),
        ("12, rue de la Plume", r"[1-9]\d, rue de la [A-Z][a-z]+"),
        ("Calle del Tintero, 40", r"Calle del [A-Z][a-z]+, [1-9]\d"),
    ],
)
def test_address_surrogate_preserves_only_format_and_street_type(address, form):
    [detected] = entities.find_mentions(f"at {address}.")
    assert detected == (3, 3 + len(address), "address", address.lower())
    surrogate = surrogates.generate_surrogate(KEY, "address", detected.value, 0)
    assert re.fullmatch(
        form, surrogates.match_mention_format(address, "address", surrogate)
    )
    assert not re.search("quill|feather|federkiel|plume|tintero", surrogate)


def test_name_and_birth_date_surrogates_are_consistent_across_contexts(spark):
    texts = [
        "Ms Kim Quill, born on 1980-03-25, signs as QUILL.",
        "Dr. Kim Quill, geboren am 25.3.1980",
        "DOB: 03/25/1980, née le 25/03/1980",
        "Hello, my name is Kim Quill.",
    ]
    rows = pii.pseudonymise(documents(spark, texts), KEY).sort("doc_id").collect()
    kim, quill, birth_date, signature = replaced(rows[0])
    year, month, day = birth_date.split("-")
    assert kim.endswith("a") and signature == quill.upper() != "QUILL"
    assert "1975" <= year <= "1980" and birth_date != "1980-03-25"
    assert list(map(replaced, rows[1:])) == [
        [kim, quill, f"{day}.{month}.{year}"],
        [f"{month}/{day}/{year}", f"{day}/{month}/{year}"],
        [kim, quill],
    ]


def test_surrogates_are_unique_when_candidates_collide(spark):
    names = {
        surrogates.generate_surrogate(b"real", "surname", f"n{n}", 0)
        for n in range(150)
    }
    entities_df = table(
        spark, "kind string, value string", [("surname", name) for name in names]
    )
    surrogate_by_name = {
        row.value: row.surrogate
        for row in pii.assign_surrogates(entities_df, KEY).collect()
    }
    assert surrogate_by_name.keys() == names
    assert len(set(surrogate_by_name.values()) - names) == len(names)


def test_surrogate_length_grows_after_repeated_collisions():
    assert len(surrogates.generate_surrogate(KEY, "phone", "5550123", 25)) == 9
