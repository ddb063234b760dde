"""Tests for text metrics and the quality rule cascade. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ingotrisk.llm.quality_rules import (
    BASE_RULES,
    PROSE_RULES,
    RuleCascade,
    SampleOutcome,
    Rule,
    CascadeStep,
    order_rules,
    apply_quality_rules,
)
from tests.building import rows_of
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.watching import watch

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_windows": f"{generate_text(2, 30)} {generate_text(3, 5)} and {generate_text(3, 5)}",
    "word_length": " ".join(letter * 16 for letter in "abcdefghijkl"),
    "repeated_lines": f"{generate_text(4, 40)}\nShare\n{generate_text(5, 9)}\nShare\n{generate_text(6, 9)}\nShare",
    "symbols": generate_text(7, 30).replace(" ", "# "),
    "few_letters": " ".join(
        f"{word} {n}" for n, word in enumerate(generate_text(8, 30).split())
    ),
    "capitals": generate_text(9, 30).upper(),
    "bullets": "\n".join(f" - {generate_text(n, 8)}" for n in range(10, 15)),
    "ellipses": "\n".join(f"{generate_text(n, 8)}... " for n in range(20, 25)),
}


def build_cascade(rules) -> RuleCascade:
    return RuleCascade([CascadeStep(rule, 0, 0) for rule in rules])


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a b", "<ü>", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [" ".join(rng.choices("xy", k=n)) for n in range(40)]
    at_limit = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    texts += [
        at_limit,
        at_limit.replace(" 7 ", " "),
        "ab c d e f a bc d e f",
        "a\na\r\n a\n\na",
    ]
    rows = make_edge_case_rows(
        *texts, generate_text(1, 200_000), "same " * 100_000, "x" * 1_000_000
    )
    result_df = apply_quality_rules(documents(spark, rows), build_cascade(PROSE_RULES))
    assert rows_of(result_df.drop("kept", "rejected_by")) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert result_df.where("kept AND base_failed").isEmpty()


@pytest.mark.parametrize("direction", [1, -1])
def test_each_rule_rejects_its_target_text_regardless_of_order(spark, direction):
    valid_rows = [
        (100, generate_text(100, 10)),
        (None, generate_text(101, 3000)),
        *[(102, "Well. " + generate_text(1, 50))] * 2,
    ]
    docs = documents(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *valid_rows, (103, None)]
    )
    expected = sort_rows(
        [
            *enumerate(LOW_QUALITY_TEXTS),
            *((n, None) for n, _ in valid_rows),
            (103, "too_short"),
        ]
    )
    cascade = build_cascade([*BASE_RULES, *PROSE_RULES][::direction])
    assert rows_of(cascade.judge(docs)) == expected
    assert rows_of(cascade.keep(docs)) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in valid_rows
    )
    result_df = apply_quality_rules(docs, build_cascade(PROSE_RULES[::direction]))
    assert rows_of(result_df.select("doc_id", "rejected_by")) == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    def raise_on_hash_sign(text):
        return F.when(text.contains("#"), F.raise_error("evaluated")).otherwise(False)

    cascade = build_cascade(
        [
            Rule("hash", lambda text: text.contains("#")),
            Rule("trap", raise_on_hash_sign),
        ]
    )
    docs = documents(
        spark, [(1, LOW_QUALITY_TEXTS["symbols"]), (2, generate_text(1, 20))]
    )
    assert rows_of(cascade.judge(docs)) == [(1, "hash"), (2, None)]
    assert rows_of(cascade.keep(docs).select("doc_id")) == [(2,)]
    assert apply_quality_rules(docs, cascade).where("kept").count() == 1
    assert (
        not apply_quality_rules(
            documents(spark, [(3, "#")]),
            build_cascade([Rule("trap", raise_on_hash_sign)]),
        )
        .first()
        .kept
    )
    with pytest.raises(Exception, match="evaluated"):
        RuleCascade(cascade.steps[::-1]).judge(docs).collect()


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [Rule(name, F.isnull) for name in ("dear", "twin", "cheap", "rare")]
    costs = [50, 3, 2, 1]
    outcome_counts = {
        (1, 0, 0, 0): 50,
        (0, 1, 1, 0): 30,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 15,
    }
    outcomes = [
        SampleOutcome(rejected, n, [n * cost for cost in costs])
        for rejected, n in outcome_counts.items()
    ]
    steps = order_rules(rules, outcomes)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "twin"]
    assert [step.rejected_share for step in steps] == [0.3, 5 / 70, 50 / 65, 0]

    def compute_total_cost(order) -> int:
        return sum(
            n * costs[rule_index]
            for rejected, n in outcome_counts.items()
            for position, rule_index in enumerate(order)
            if not any(rejected[earlier] for earlier in order[:position])
        )

    planned_order = [rules.index(step.rule) for step in steps]
    assert compute_total_cost(planned_order) == min(
        map(compute_total_cost, permutations(range(4)))
    )


def test_costs_and_rejection_rates_are_measured_without_python_udfs(spark):
    def slow_predicate(text):
        return (F.sha2(F.repeat(text, 4000), 512) != "") & text.contains("#")

    rules = [
        Rule("idle", F.isnull),
        Rule("slow", slow_predicate),
        Rule("quick", lambda t: t.contains("&")),
    ]
    docs = documents(
        spark, [(n, "#&ab"[n % 4] + generate_text(n, 20)) for n in range(200)]
    )
    with watch(spark) as run:
        cascade = RuleCascade.plan(docs, rules)
        assert cascade.keep(docs).count() == 100
    assert [(step.rule.name, step.rejected_share) for step in cascade.steps] == [
        ("quick", 1 / 4),
        ("slow", 1 / 3),
        ("idle", 0),
    ]
    assert not re.search("Python|Pandas|Arrow", "".join(run.plans))


def test_empty_input_preserves_rule_order_and_empty_cascade_keeps_all_rows(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, make_edge_case_rows())
    cascade = RuleCascade.plan(empty_df, PROSE_RULES)
    assert tuple(step.rule for step in cascade.steps) == PROSE_RULES
    assert (
        apply_quality_rules(empty_df, cascade).count()
        == cascade.keep(empty_df).count()
        == 0
    )
    assert RuleCascade.plan(docs, []).keep(docs).count() == len(make_edge_case_rows())
