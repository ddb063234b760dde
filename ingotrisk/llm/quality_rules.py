"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

Rule order affects only the cost, never which texts are kept. Each rule is profiled on a sample, and
the rules are ordered by rejections per unit of time, measured on the texts that pass the preceding
rules (Munagala et al., "The Pipelined Set Cover Problem", 2005). All rules are built-in expressions
over whole texts and require no shuffle.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds and count
only if they contain a word. Null texts are treated as empty.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)


class Rule(NamedTuple):
    """A named predicate on a non-null text; true means the text is rejected."""

    name: str
    rejects: Callable[[Column], Column]


class SampleOutcome(NamedTuple):
    """The count and per-rule evaluation time of sampled texts rejected by the same set of rules."""

    rejected_by: Sequence[bool]
    n_texts: int
    nanoseconds: Sequence[int]


class CascadeStep(NamedTuple):
    """A rule with its mean time per text and rejection rate on the sampled texts that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


@dataclass(frozen=True)
class RuleCascade:
    """A sequence of rules in evaluation order."""

    steps: Sequence[CascadeStep]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule],
        *,
        sample_rows: int = 2000,
        seed: int = 0,
    ) -> RuleCascade:
        """Order the rules by rejection rate and cost, profiled on about ``sample_rows`` whole texts.

        Costs are measured timings, so rules with similar scores may change order between runs.
        Empty input preserves the given order.
        """
        texts = docs.select(_text().alias("text"))
        sample = texts.sample(min(sample_rows / max(texts.count(), 1), 1.0), seed)
        steps = order_rules(rules, _profile_rules(sample, rules))
        for rule, nanoseconds, rejection_rate in steps:
            log.info(
                "%s takes %.0f ns a text and rejects %.1f%%",
                rule.name,
                nanoseconds,
                100 * rejection_rate,
            )
        return cls(steps)

    def first_rejection(self, text: Column) -> Column:
        """Return the name of the first rule to reject a text, or null. Later rules are skipped."""
        text = F.coalesce(text, F.lit(""))
        rejection = F.lit(None).cast("string")
        for step in reversed(self.steps):
            rejection = F.when(step.rule.rejects(text), step.rule.name).otherwise(
                rejection
            )
        return rejection

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, rejected_by`` for every row, including duplicates and null ids."""
        return docs.select(
            "doc_id", self.first_rejection(F.col("text")).alias("rejected_by")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns regardless of their names."""
        return docs.filter(
            _evaluate_once(self.first_rejection(F.col("text")), F.isnull)
        )


def order_rules(
    rules: Sequence[Rule], outcomes: Sequence[SampleOutcome]
) -> list[CascadeStep]:
    """Order rules greedily by rejections per unit of time on the remaining texts.

    Rules that reject no remaining texts are ordered by time, and ties preserve the input order.
    """

    def build_step(i: int) -> CascadeStep:
        n_texts = max(sum(outcome.n_texts for outcome in outcomes), 1)
        n_rejected = sum(
            outcome.n_texts for outcome in outcomes if outcome.rejected_by[i]
        )
        nanoseconds = sum(outcome.nanoseconds[i] for outcome in outcomes)
        return CascadeStep(rules[i], nanoseconds / n_texts, n_rejected / n_texts)

    def sort_key(i: int) -> tuple[float, float]:
        _, nanoseconds, rejection_rate = build_step(i)
        return -rejection_rate / max(nanoseconds, 1), nanoseconds

    remaining, steps = list(range(len(rules))), []
    while remaining:
        best = min(remaining, key=sort_key)
        remaining.remove(best)
        steps.append(build_step(best))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected_by[best]]
    return steps


def apply_quality_rules(docs: DataFrame, cascade: RuleCascade) -> DataFrame:
    """Compute metrics for every text, and apply the cascade to those passing the two base rules.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, rejected_by`` for every input row, including duplicates and null ids. Other columns are
    ignored. Null or empty texts have zero counts and are rejected as too short. The cost for a text
    of any length is bounded by that of sorting its words. Empty input returns an empty result.
    """

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": _count(_text(), _SYMBOL_PATTERN),
            "n_dup_lines": _evaluate_once(_lines(_text()), _count_duplicates),
            "n_repeat_words": count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    # Generator output columns are evaluated once, however often later steps reference them.
    metrics = docs.select(
        "doc_id",
        "text",
        F.inline(F.array(_evaluate_once(_split_words(_text()), compute_metrics))),
    )
    n_words = F.col("n_words")
    base_rejection = F.when(n_words < MIN_WORDS, TOO_SHORT.name).when(
        _exceeds_percent(F.col("n_repeat_words"), MAX_REPEAT_PERCENT, n_words),
        REPEATED_WINDOWS.name,
    )
    rejection = F.coalesce(base_rejection, cascade.first_rejection(F.col("text")))
    return metrics.withColumn("rejected_by", F.explode(F.array(rejection))).select(
        *metrics.drop("text").columns,
        base_rejection.isNotNull().alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def count_repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Count the words covered by any n-gram of ``width`` words that occurs more than once.

    A cheap hash check rules out most texts. For the rest, the n-grams themselves are sorted, so the
    count is exact. Pass a column reference or a lambda argument, not a computed expression.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(width)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous, following = (
                F.get(ngrams, i + offset)["run"] for offset in (-1, 1)
            )
            return (ngram["run"] == previous) | (ngram["run"] == following)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(F.lit(width), pos - F.get(positions, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(F.size(words) <= width, 0)
        .when(_evaluate_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(ngrams, find_duplicate_starts), count_covered_words
            )
        )
    )


def _profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[SampleOutcome]:
    """Evaluate every rule on every text, timing each rule with the executor's clock."""
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    # The clock is nondeterministic, so Spark does not collapse or reorder these projections.
    timed = sample.withColumn("time_0", clock)
    for i, rule in enumerate(rules):
        rejects = F.coalesce(rule.rejects(F.col("text")), F.lit(False))
        timed = timed.select(
            "*", rejects.alias(f"rejects_{i}"), clock.alias(f"time_{i + 1}")
        )
    indices = range(len(rules))
    outcomes = timed.groupBy(F.array(*[f"rejects_{i}" for i in indices])).agg(
        F.count("*"),
        F.array(*[F.expr(f"sum(time_{i + 1} - time_{i})") for i in indices]),
    )
    return [SampleOutcome(*row) for row in outcomes.collect()]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and only if the result is needed."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("long") > percent * total.cast("long")


def match_ratio_rule(name: str, pattern: str, max_percent: int) -> Rule:
    """Build a rule rejecting texts whose match count exceeds ``max_percent`` of their word count."""

    def rejects(text: Column) -> Column:
        def exceeds_threshold(n_matches: Column) -> Column:
            return (n_matches > 0) & _exceeds_percent(
                n_matches, max_percent, _count(text, _WORD_PATTERN)
            )

        return _evaluate_once(_count(text, pattern), exceeds_threshold)

    return Rule(name, rejects)


def line_ratio_rule(name: str, pattern: str, max_percent: int) -> Rule:
    """Build a rule rejecting texts in which more than ``max_percent`` of lines match ``pattern``."""

    def exceeds_threshold(lines: Column) -> Column:
        matching = F.filter(lines, lambda line: line.rlike(pattern))
        return _exceeds_percent(F.size(matching), max_percent, F.size(lines))

    return Rule(name, lambda text: _evaluate_once(_lines(text), exceeds_threshold))


def _has_repeated_windows(words: Column) -> Column:
    return _exceeds_percent(
        count_repeated_words(words), MAX_REPEAT_PERCENT, F.size(words)
    )


def _has_repeated_lines(lines: Column) -> Column:
    return _exceeds_percent(_count_duplicates(lines), 30, F.size(lines))


def _has_abnormal_word_length(words: Column) -> Column:
    mean = F.try_divide(_count_chars(words), F.size(words))
    return _evaluate_once(mean, lambda length: ~length.between(2, 15))


TOO_SHORT = Rule("too_short", lambda text: _count(text, _WORD_PATTERN) < MIN_WORDS)
REPEATED_WINDOWS = Rule(
    "repeated_windows",
    lambda text: _evaluate_once(_split_words(text), _has_repeated_windows),
)
BASE_RULES = (TOO_SHORT, REPEATED_WINDOWS)

# Adapted from the web text filters of Rae et al., "Scaling Language Models" (2021). Filters that
# need a word list are omitted, and limits are relaxed for languages with longer words.
PROSE_RULES = (
    Rule(
        "word_length",
        lambda text: _evaluate_once(_split_words(text), _has_abnormal_word_length),
    ),
    Rule(
        "repeated_lines", lambda text: _evaluate_once(_lines(text), _has_repeated_lines)
    ),
    match_ratio_rule("symbols", _SYMBOL_PATTERN, 30),
    match_ratio_rule("few_letters", _NON_ALPHA_WORD_PATTERN, 30),
    match_ratio_rule("capitals", r"\p{Lu}{2,}+", 50),
    line_ratio_rule("bullets", r"\A\s*+[-*•‣◦]\s", 90),
    line_ratio_rule("ellipses", r"(?:\.\.\.|…)\s*+\z", 30),
)
