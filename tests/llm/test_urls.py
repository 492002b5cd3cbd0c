from itertools import product

import pytest

from tallycast.llm import urls
from tests.llm import plain
from tests.rows import get_executed_plan, table

ALLOW = ["example.net/en/", "org/fr/", "a.example.com/de/x", "b.org/", "tie.org/"]
BLOCK = [
    "net/",
    "example.com/de/",
    "example.net/en/ads",
    "bad.org",
    "tie.org/",
    "org/f/",
]
HOSTS = "net Example.NET www.example.net badexample.net a.example.com b.org x.bad.org tie.org É.net"
PATHS = "/ /en /en/ /EN/ /en/ads.html /de/xy /fr/1?a=/b /f/ //en/ ?q=/en/ #/en/".split()
EDGE_CASE_URLS = [
    None,
    None,
    "",
    "example.net/en/",
    "://",
    "a://net:80/",
    "a://b://net/",
    "a://net/\n",
]


def test_url_classification_matches_brute_force_reference(spark):
    input_urls = [
        f"https://{host}{path}" for host, path in product(HOSTS.split(), ["", *PATHS])
    ]
    input_urls += [
        *EDGE_CASE_URLS,
        "x://" + "a." * 50_000 + "example.net/en/" + "b/" * 50_000,
    ]
    classified_df = urls.apply_url_rules(
        table(spark, "url string", zip(input_urls)), ALLOW, BLOCK
    )
    assert classified_df.collect() == [
        (url, *plain.classify_url(url, ALLOW, BLOCK)) for url in input_urls
    ]
    plan = get_executed_plan(classified_df)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_overwrites_existing_output_columns_and_preserves_others(spark):
    pages_df = table(
        spark,
        "rule int, host int, `a.b` int, url string",
        [(1, 2, 3, "x://other.com/")],
    )
    classified_df = urls.apply_url_rules(pages_df, ALLOW, BLOCK, default="block")
    assert classified_df.collect() == [
        (None, "other.com", 3, "x://other.com/", "/", "block")
    ]
    assert urls.apply_url_rules(pages_df.limit(0), [], []).collect() == []


def test_rejects_rules_without_host_or_over_broadcast_limit(spark, monkeypatch):
    pages_df = table(spark, "url string", [])
    with pytest.raises(ValueError, match="names no host"):
        urls.apply_url_rules(pages_df, ["/en/"], [])
    monkeypatch.setattr(urls, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(ValueError, match="cannot be broadcast"):
        urls.apply_url_rules(pages_df, ALLOW, BLOCK)


def test_handles_rules_skewed_to_one_host(spark):
    blocklist = [f"example.com/user{n}" for n in range(1, 100_000, 2)]
    pages_df = table(
        spark, "url string", [(f"x://example.com/user{n}/",) for n in range(20_000)]
    )
    matched_rules = [
        row.rule for row in urls.apply_url_rules(pages_df, [], blocklist).collect()
    ]
    longest_odd_prefixes = (str(n).rstrip("02468") for n in range(20_000))
    assert matched_rules == [
        f"example.com/user{n}" if n else None for n in longest_odd_prefixes
    ]
