"""Test allow/block list rules and mined URL association rules. All URLs are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.queries import URL_LIST_RULES
from ingotrisk.llm.url_rules import (
    apply_listed_rules,
    cross_validate,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from tests.building import make_df, rows_of
from tests.llm.corpus import sort_rows, with_colliding_columns

PAGES = "page_id long, url string"
EXAMPLES = "url string, verdict string"


def labelled_urls() -> list[tuple[str, str]]:
    """Generate URLs labelled as blocked if they have both ``free`` and ``prizes``.

    A few labels are flipped to add noise.
    """
    rng, rows = random.Random(1), []
    for i in range(400):
        host = rng.choice(["free", "city", "old"])
        path = rng.choice(["prizes", "maps", "art"])
        blocked = ((host, path) == ("free", "prizes")) != (i % 97 == 0)
        rows.append((f"http://{host}.test/{path}/{i}", "block" if blocked else "allow"))
    return rows


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://net/fr/\n1#/x", "net", "/fr/\n1", "net/fr/"),
        ("http://example.com?u=http://b.com/", "example.com", "", None),
        ("http://Ä.com:80/", "Ä.com:80", "/", None),
        ("http://telecom/", "telecom", "/", None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
    ]
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_LIST_RULES}
    pages = with_colliding_columns(
        make_df(spark, PAGES, [(n, case[0]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case, verdicts.get(case[3])) for n, case in enumerate(cases)]
    assert rows_of(apply_listed_rules(pages, URL_LIST_RULES)) == sort_rows(expected)


def reference_rules(examples: DataFrame) -> dict[tuple, tuple[float, float]]:
    """Compute each rule's confidence and support by enumerating every example's token subsets."""
    rows = examples.dropna().select(tokenize_url(F.col("url")), "verdict").collect()
    itemset_counts, rule_counts = Counter(), Counter()
    for tokens, verdict in rows:
        for itemset in (
            c for n in range(len(tokens)) for c in combinations(sorted(tokens), n + 1)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    candidates = {
        rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items() if n >= 5
    }
    candidates = {
        rule: confidence for rule, confidence in candidates.items() if confidence >= 0.9
    }
    return {
        (itemset, verdict): (confidence, rule_counts[itemset, verdict] / len(rows))
        for (itemset, verdict), confidence in candidates.items()
        if all(
            candidates.get((s, verdict), 0) < confidence
            for s in combinations(itemset, len(itemset) - 1)
        )
    }


def collect_rule_metrics(rules_df: DataFrame) -> dict[tuple, tuple[float, float]]:
    return {
        (tuple(r.tokens), r.verdict): (r.confidence, r.support)
        for r in rules_df.collect()
    }


def test_mined_rules_match_brute_force(spark):
    examples = make_df(
        spark, EXAMPLES, [*labelled_urls(), ("http://free.test/art/", None)]
    )
    mined = collect_rule_metrics(mine_rules(examples))
    assert (
        mined == reference_rules(examples)
        and (("host:free", "path:prizes"), "block") in mined
    )


@pytest.mark.parametrize("tree_depth", [0, 6, 12])
def test_mined_rules_are_independent_of_tree_depth(spark, tree_depth):
    rng, rows = random.Random(2), []
    for i in range(300):
        words = rng.sample("abcdefg", rng.randint(1, 7))
        blocked = ({*"abc"} <= {*words}) != (i % 41 == 0)
        rows.append(
            (f"http://x.test/{'/'.join(words)}/{i}", "block" if blocked else "allow")
        )
    examples = make_df(spark, EXAMPLES, rows)
    mined = collect_rule_metrics(mine_rules(examples, tree_depth=tree_depth))
    assert (
        mined == reference_rules(examples)
        and (("path:a", "path:b", "path:c"), "block") in mined
    )


def reference_significant_rules(
    examples: DataFrame, level: float
) -> dict[tuple, tuple[float, float]]:
    """Return the reference rules in which every token passes its own likelihood-ratio test."""
    rows = examples.select(tokenize_url(F.col("url")), "verdict").collect()
    n_frequent = sum(
        n >= 5 for n in Counter(token for items, _ in rows for token in items).values()
    )

    def is_significant(tokens: tuple, verdict: str, token: str) -> bool:
        matches = [
            (token in items, v == verdict)
            for items, v in rows
            if {*tokens} - {token} <= {*items}
        ]
        contingency, (token_counts, verdict_counts) = Counter(matches), map(
            Counter, zip(*matches)
        )
        log_ratio = sum(
            n * math.log(n * len(matches) / token_counts[t] / verdict_counts[v])
            for (t, v), n in contingency.items()
        )
        improves_confidence = (
            contingency[True, True] * len(matches)
            > token_counts[True] * verdict_counts[True]
        )
        return improves_confidence and math.exp(-log_ratio) <= level / 2 / (
            2 * n_frequent
        ) ** len(tokens)

    rules = reference_rules(examples)
    return {
        rule: rules[rule]
        for rule in rules
        if all(is_significant(*rule, token) for token in rule[0])
    }


@pytest.mark.parametrize("tree_depth", [0, 6, 12])
def test_early_stopping_preserves_significant_rules(spark, tree_depth):
    rng, rows = random.Random(4), []
    for i in range(450):
        words = rng.sample("abcdefgh", rng.randint(2, 7))
        blocked = ({*"abc"} <= {*words}) != (i % 23 == 0)
        rows.append(
            (f"http://x.test/{'/'.join(words)}/{i}", "block" if blocked else "allow")
        )
    examples = make_df(spark, EXAMPLES, rows)
    mined = collect_rule_metrics(
        mine_rules(examples, significance=0.05, tree_depth=tree_depth)
    )
    assert mined == reference_significant_rules(examples, 0.05)
    assert (
        {(("path:a", "path:b", "path:c"), "block")}
        == set(mined)
        < set(reference_rules(examples))
    )


def test_long_urls_with_random_verdicts_yield_no_significant_rules(spark):
    rng = random.Random(5)
    words = [f"word{n}" for n in range(30)]
    rows = [
        (
            f"http://x.test/{'/'.join(rng.sample(words, 24))}",
            rng.choice(["allow", "block"]),
        )
        for _ in range(200)
    ]
    for input_rows in (rows, []):
        assert mine_rules(
            make_df(spark, EXAMPLES, input_rows), significance=0.05
        ).isEmpty()


def test_falls_back_to_mined_rules_when_no_listed_rule_matches(spark):
    # These long near-duplicate URLs have 2 ** 60 frequent itemsets, all with mixed verdicts.
    long_path = "/".join(f"part{n}" for n in range(60))
    near_duplicates = [
        (f"http://deep.test/{long_path}/{n}", "block" if n else "allow")
        for n in range(20)
    ]
    mined = mine_rules(make_df(spark, EXAMPLES, labelled_urls() + near_duplicates))
    cases = [
        (1, "http://free.other/prizes", "block"),
        (1, "http://free.other/prizes", "block"),
        (2, "http://free.other/maps", "allow"),
        (3, "http://free.com/prizes", "allow"),
        (4, f"http://free.other/{'x/' * 50_000}prizes", "block"),
        (5, f"http://deep.test/{long_path}/new", "block"),
        *((6, f"http://some.other/part{n}", "block") for n in range(60)),
        (None, None, "allow"),
    ]
    pages = with_colliding_columns(make_df(spark, PAGES, [case[:2] for case in cases]))
    classified_df = classify_urls(pages, URL_LIST_RULES, mined)
    assert rows_of(classified_df.select("page_id", "url", "verdict")) == sort_rows(
        cases
    )


def test_indexed_rule_lookup_matches_full_scan(spark):
    mined = mine_rules(make_df(spark, EXAMPLES, labelled_urls()))
    rng = random.Random(3)
    hosts = ["free", "city", "old", "test", "new"]
    paths = ["prizes", "maps", "art", "news"]
    urls = [
        f"http://{'.'.join(rng.sample(hosts, 2))}/{'/'.join(rng.sample(paths, n % 3))}"
        for n in range(200)
    ]
    classified_df = classify_urls(make_df(spark, PAGES, enumerate(urls)), [], mined)
    rules = sorted(
        (r.confidence, r.support, r.verdict, r.tokens) for r in mined.collect()
    )
    actual = classified_df.withColumn("own", tokenize_url(F.col("url"))).collect()
    for page in actual:
        matches = [
            (rule[2], " ".join(rule[3])) for rule in rules if {*rule[3]} <= {*page.own}
        ]
        assert (page.verdict, page.mined_rule) == [("allow", None), *matches][-1]
    assert len({page.mined_rule for page in actual}) > 5


def test_cross_validation_drops_rules_dependent_on_one_host_or_listed_rule(spark):
    urls = [f"http://h{n % 9}.example.com/en/{n}" for n in range(40)]
    urls += [f"http://k{n % 9}.casino.net/{('es', 'fr')[n % 2]}/{n}" for n in range(40)]
    urls += [f"http://only.net/{('es', 'fr')[n % 2]}/recipes/{n}" for n in range(40)]
    examples = apply_listed_rules(
        make_df(spark, PAGES, enumerate(urls)), URL_LIST_RULES
    )
    mined = mine_rules(examples)
    assert {("path:en",), ("path:recipes",)} <= {
        tokens for tokens, _ in collect_rule_metrics(mined)
    }
    validated = cross_validate(mined, examples, ["host", "rule"])
    assert set(collect_rule_metrics(validated)) == {
        (("host:casino",), "block"),
        (("host:net",), "block"),
    }
    pages = make_df(
        spark, PAGES, enumerate(["http://a.org/en/recipes", "http://casino.org/"])
    )
    assert rows_of(
        classify_urls(pages, URL_LIST_RULES, validated)[["page_id", "verdict"]]
    ) == [
        (0, "allow"),
        (1, "block"),
    ]


def test_handles_empty_examples_and_empty_pages(spark):
    mined = mine_rules(make_df(spark, EXAMPLES, []))
    assert classify_urls(make_df(spark, PAGES, []), URL_LIST_RULES, mined).count() == 0
    classified_df = classify_urls(
        make_df(spark, PAGES, [(1, "http://a.b/")]), [], mined, default="block"
    )
    assert classified_df.first().verdict == "block"
