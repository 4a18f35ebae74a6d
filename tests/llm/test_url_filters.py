"""Tests that indexed URL rule lookup agrees with a linear scan of all rules. All URLs are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import col, when

from hazeline.llm import queries
from hazeline.llm.url_filters import ALLOW, BLOCK, LOW_QUALITY_RULES, UrlRule
from hazeline.llm.url_filters import (
    find_candidate_rules,
    filter_urls,
    index_by_rarest_token,
)
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_rows

LONG_PATH = "/es/" + "x/" * 100_000

CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        None,
        BLOCK,
    ),
    (
        "http://example.org/en/17",
        "example.org",
        "/en/17",
        "example.org/en/1",
        None,
        BLOCK,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", None, ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", None, ALLOW),
    ("http://example.org?/es/", "example.org", "", None, None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None, ALLOW),
    (
        "http://a.net/b.com/de/http://c.com/de/",
        "a.net",
        "/b.com/de/http://c.com/de/",
        None,
        None,
        ALLOW,
    ),
    ("://com/de/", "com", "/de/", "com/de/", None, BLOCK),
    ("http://É\n.com/de/\n", "É\n.com", "/de/\n", "com/de/", None, BLOCK),
    (
        "http://casino.example.com/fr/",
        "casino.example.com",
        "/fr/",
        "com/fr/",
        None,
        ALLOW,
    ),
    (
        "http://example.com/en/Casino",
        "example.com",
        "/en/Casino",
        None,
        "^casino^",
        BLOCK,
    ),
    ("http://occasinos.example.com/", "occasinos.example.com", "/", None, None, ALLOW),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        None,
        BLOCK,
    ),
    ("example.org/es/", "", "", None, None, ALLOW),
    ("", "", "", None, None, ALLOW),
    (None, "", "", None, None, ALLOW),
    (None, "", "", None, None, ALLOW),
]


def test_url_parsing_and_rule_precedence_on_edge_cases(spark):
    pages = corpora.with_clashing_columns(
        documents(spark, [(None, case[0]) for case in CASES], ("rule", "url"))
    )
    verdicts_df = filter_urls(pages, [*LOW_QUALITY_RULES, *queries.SITE_RULES])
    assert_same_rows(
        collect_rows(
            verdicts_df.select("url", "host", "path", "rule", "pattern", "verdict")
        ),
        CASES,
    )


def test_block_wins_ties_and_default_applies_without_rules(spark):
    pages = documents(spark, [(1, "http://a.org")], ("page_id", "url"))
    assert (
        filter_urls(pages, [UrlRule.site(ALLOW, "A.org"), UrlRule.site(BLOCK, "a.org")])
        .first()
        .verdict
        == BLOCK
    )
    assert filter_urls(pages, [], default=BLOCK).first().verdict == BLOCK
    assert filter_urls(pages.limit(0), LOW_QUALITY_RULES).collect() == []


def test_candidates_include_all_matching_rules():
    rng = random.Random(6)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    rules = [UrlRule.pattern(BLOCK, random_string("abB1./^*", 6)) for _ in range(400)]
    rules += [
        UrlRule.site(
            ALLOW,
            random_string("ab.", 3),
            rng.choice(["", "/" + random_string("abB/*", 3)]),
        )
        for _ in range(200)
    ]
    index = index_by_rarest_token(rules, {"a": 5, "b": 3})
    for url in (random_string("abB1./*", 10) for _ in range(1000)):
        matching_ids = {
            rule_id for rule_id, rule in enumerate(rules) if re.search(rule.regex, url)
        }
        assert matching_ids <= set(find_candidate_rules(index, url))


def test_pattern_matching_agrees_with_backtracking_regex():
    rng = random.Random(7)
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    urls = ["".join(rng.choices("abB/", k=rng.randrange(8))) for _ in range(300)]
    for pattern in (
        "".join(rng.choices("ab/^*", k=rng.randrange(7))) for _ in range(1000)
    ):
        reference_regex = re.compile(
            "(?i)"
            + "".join(wildcards.get(character, character) for character in pattern)
        )
        rule_regex = re.compile(UrlRule.pattern(BLOCK, pattern).regex)
        assert list(filter(rule_regex.search, urls)) == list(
            filter(reference_regex.search, urls)
        ), pattern


def test_multiple_wildcards_avoid_catastrophic_backtracking():
    rule = UrlRule.pattern(BLOCK, "/*/*/*/track.gif")
    start_time = time.process_time()
    assert not re.search(rule.regex, LONG_PATH)
    assert re.search(rule.regex, f"{LONG_PATH}track.gif")
    assert time.process_time() - start_time < 5


def test_candidates_are_selected_by_rarest_token():
    rules = [UrlRule.site(BLOCK, f"www.s{n}.example.com", "/en/") for n in range(5000)]
    index = index_by_rarest_token(
        rules, dict.fromkeys(["www", "example", "com", "en"], 1000)
    )
    assert find_candidate_rules(index, "www.s17.example.com/en/") == [17]
    assert find_candidate_rules(index, "www.other.example.com/en/") == []


@pytest.mark.parametrize(
    "arguments",
    [("maybe", "org"), (BLOCK, ""), (BLOCK, "org/es"), (BLOCK, "org", "es")],
)
def test_rejects_invalid_rules(arguments):
    with pytest.raises(ValueError):
        UrlRule.site(*arguments)


def test_site_rule_verdicts_match_sql(spark, medium_data):
    site_verdict = when(col("rule").isNotNull(), col("verdict"))
    actual_df = queries.url_verdicts(spark, medium_data).select(
        "page_id", "host", "path", "rule", site_verdict
    )
    assert_same_rows(
        collect_rows(actual_df), corpora.sql_rows(medium_data, "site_rule_verdicts")
    )
