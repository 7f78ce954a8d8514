"""Test Bloom filter cascades and the URL filter built on them. The hostnames are fictitious."""

import random

import pytest
from pyspark.sql.functions import col

from stopwise.llm.bloom import BloomCascade
from stopwise.llm.queries import URL_RULES
from stopwise.llm.url_filter import with_url_verdicts
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, collect_rows


def apply_url_rules(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [(url,) for url in urls], "url string")
    )
    rules_df = create_literal_df(
        spark, rules, "host string, path string, verdict string"
    )
    return with_url_verdicts(pages_df, rules_df, **options)


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(100_000).selectExpr("id", "CAST(id AS STRING) AS key")
    is_member = col("id") % 50 == 0
    cascade = BloomCascade.build(universe_df.where(is_member), universe_df)
    assert (
        universe_df.where(
            cascade.levels[0].might_contain(col("key")) != is_member
        ).count()
        > 100
    )
    assert universe_df.where(cascade.contains(col("key")) != is_member).count() == 0
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 2000


@pytest.mark.parametrize("rules_per_pass", [1000, 50])
def test_verdicts_match_brute_force_rule_scan(spark, rules_per_pass):
    rng = random.Random(4)

    def sample(parts: list[str], min_count: int, max_count: int) -> list[str]:
        return rng.choices(parts, k=rng.randint(min_count, max_count))

    labels = ["a", "b", "ab", "net", "org"]
    segments = ["/", "/x", "/xy", "/é"]
    rules = [
        (
            ".".join(sample(labels, 1, 3)),
            "".join(sample(segments, 0, 2)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(100)
    ]
    urls = [
        f"http://{'.'.join(sample(labels, 1, 4))}{''.join(sample(segments, 0, 3))}?q=/x"
        for _ in range(2000)
    ]
    rows = collect_rows(
        apply_url_rules(spark, urls, rules, rules_per_pass=rules_per_pass)
    )
    assert len(rows) == len(urls)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for host, path, verdict in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, 0, None, "allow")
        )[2:]


def test_handles_edge_case_urls_and_rules_without_joins_or_udfs(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://WWW.Example.NET/en/A?u=http://b/#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://É.net#/x": ("É.net", "", None, "allow"),
        "://a\n.net/\n": ("a\n.net", "/\n", "net/", "block"),
        "x://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    }
    invalid_rules = [(None, "/", "block"), ("", None, "block"), ("net", "/en", None)]
    rules = [*URL_RULES, ("NET", "/", "allow"), *invalid_rules]
    verdicts_df = apply_url_rules(spark, [*expected, None], rules)
    assert not [
        node
        for node in ("Join", "Exchange", "Python", "Arrow")
        if node in get_physical_plan(verdicts_df)
    ]
    rows = collect_rows(verdicts_df)
    assert len(rows) == len(expected) + 1 and {row["match"] for row in rows} == {
        "extra"
    }
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == expected


def test_handles_empty_urls_or_rules(spark):
    assert apply_url_rules(spark, [], URL_RULES).count() == 0
    assert (
        apply_url_rules(spark, ["http://a.net/"], [], default="block").first().verdict
        == "block"
    )
