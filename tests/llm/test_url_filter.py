"""Tests for URL filtering with allow/block lists and mined rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array_join, lit, sort_array

from deedbook.llm import queries
from deedbook.llm.association_rules import mine_rules
from deedbook.llm.url_filter import classify_urls, mine_url_rules, create_rule_table
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.building import query_corpus, make_corpus_df, with_conflicting_columns

EXAMPLES_SCHEMA = "example INT, tokens ARRAY<STRING>, verdict STRING"
EXPECTED_BY_URL = {
    "https://Example.COM/en/a?x=/y#z": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://example.net/es/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "ftp://ÉA.example.net/es/"
    + "a/" * 50_000: ("Éa.example.net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, either_scale):
    pages = make_corpus_df(
        spark, "pages", [(None, url) for url in [*EXPECTED_BY_URL] * 2]
    )
    pages = with_conflicting_columns(pages).withColumns(
        {name: lit(1) for name in ("host", "verdict", "strongest")}
    )
    classified_df = classify_urls(
        pages, create_rule_table(spark, queries.URL_LIST_RULES)
    ).where("strongest = 1")
    expected = [
        (url, *classification) for url, classification in EXPECTED_BY_URL.items()
    ] * 2
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def assert_rules_match_brute_force(
    spark, baskets: list[list[str]], verdicts: list[str], **options
) -> None:
    sizes = range(1, options.get("max_tokens", max(map(len, baskets))) + 1)
    basket_itemsets = [
        [itemset for size in sizes for itemset in combinations(tokens, size)]
        for tokens in baskets
    ]
    itemset_counts = Counter(
        itemset for itemsets in basket_itemsets for itemset in itemsets
    )
    rule_counts = Counter(
        (itemset, verdict)
        for itemsets, verdict in zip(basket_itemsets, verdicts)
        for itemset in itemsets
    )
    strong_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= 20 and n / itemset_counts[rule[0]] >= 0.75
    }
    expected = [
        (
            "".join(tokens),
            verdict,
            confidence,
            rule_counts[tokens, verdict] / len(baskets),
        )
        for (tokens, verdict), confidence in strong_rules.items()
        if not any(
            {*other_tokens} < {*tokens} and other_verdict == verdict and c >= confidence
            for (other_tokens, other_verdict), c in strong_rules.items()
        )
    ]
    examples = spark.createDataFrame(
        zip(range(len(baskets)), baskets, verdicts), EXAMPLES_SCHEMA
    )
    rules = mine_rules(examples, min_confidence=0.75, **options)
    assert 0 < len(expected) < len(strong_rules)
    assert_same_rows(
        rules.withColumn("tokens", array_join(sort_array("tokens"), "")), expected
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdef", rng.randrange(5))) for _ in range(600)]
    verdicts = [
        "block" if ({"a", "b"} <= {*tokens}) != (rng.random() < 0.04) else "allow"
        for tokens in baskets
    ]
    assert_rules_match_brute_force(spark, baskets, verdicts)


@pytest.mark.parametrize("short_examples", [0, 300])
def test_examples_longer_than_max_tokens_are_not_truncated(
    spark, as_if_huge, short_examples
):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefgh", rng.randrange(4, 8))) for _ in range(300)]
    baskets += [[*sorted(rng.sample("abc", 2)), *"pqrstu"] for _ in range(200)]
    baskets += [
        sorted(rng.sample("abyz", rng.randrange(4))) for _ in range(short_examples)
    ]
    block_flags = [
        {"a", "b"} <= {*tokens} or {"y", "z"} <= {*tokens} for tokens in baskets
    ]
    verdicts = [
        "block" if should_block != (rng.random() < 0.04) else "allow"
        for should_block in block_flags
    ]
    assert_rules_match_brute_force(spark, baskets, verdicts, max_tokens=3)


def test_mined_rules_block_unseen_urls_without_itemset_explosion_on_long_frequent_template(
    spark, as_if_huge
):
    template = "/".join(first + second for first in "klmnopqr" for second in "stuvwxyz")
    sections = {
        "free.example/prize": True,
        "free.example/books": False,
        "news.example/prize": False,
    }
    labelled = [
        *(
            (f"http://{section}/{n}", blocked)
            for section, blocked in sections.items()
            for n in range(30)
        ),
        *((f"http://hot.example/{template}/{n}", False) for n in range(60)),
        (None, True),
        ("http://free.example/books/", None),
    ]
    mined_rules = mine_url_rules(
        spark.createDataFrame(labelled * 2, "url STRING, blocked BOOLEAN"), max_tokens=6
    )
    expected = {
        "https://free.other.test/a/PRIZE?x": ("block", "host:free path:prize"),
        "https://free.listed.test/prize": ("allow", "host:free path:prize"),
        "https://free.other.test/books": ("allow", "path:books"),
        "https://prize.test/free": ("allow", None),
    }
    list_rules = create_rule_table(spark, [("allow", "listed.test", "/")])
    classified_df = classify_urls(
        make_corpus_df(spark, "pages", enumerate(expected)), list_rules, mined_rules
    )
    assert {
        row.url: (row.verdict, row.mined_rule) for row in classified_df.collect()
    } == expected


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_data):
    classified_df = queries.url_verdicts(spark, sample_data)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(classified_df)
    )
    rows = classified_df.collect()
    assert_same_rows(
        [(row.page_id,) for row in rows],
        query_corpus("SELECT page_id FROM pages", sample_data),
    )
    for row in rows:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_LIST_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, row.verdict)
        )
