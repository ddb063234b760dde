"""Allow or block URLs using a manual rule list and association rules mined from labelled URLs.

A null URL, or one without ``://``, has an empty host and path and no tokens, so it matches no rule.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.frames import repeat_rows, get_shuffle_partitions
from ingotrisk.llm.significance import evidence, evidence_upper_bound, needed_evidence
from ingotrisk.operators.relational import measured_lookup
from ingotrisk.session import materialize, materialize_as_parquet

ALLOW, BLOCK = VERDICTS = "allow", "block"

_URL_PARTS = ("host", "path", "rest")
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_OPPOSITE_VERDICT = {ALLOW: BLOCK, BLOCK: ALLOW}

# Maps a rule's token count to the minimum evidence required for each token.
_EvidenceThreshold = Callable[[Column], Column]


class ListedRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_url_part(url: Column, part: str) -> Column:
    """Extract a URL's ``host`` (ASCII lower-cased), ``path``, or ``rest`` (query and fragment)."""
    text = F.regexp_extract(
        F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, _URL_PARTS.index(part) + 1
    )
    if part == "host":
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return text


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens, each prefixed with its URL part, e.g. ``host:shop``."""

    def tokenize_part(part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(extract_url_part(url, part)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PARTS)))


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return ``page_id, url, host, path`` with the longest matching ``rule`` and its ``verdict``.

    Both are null if no rule matches. Ties on length are broken in favour of block rules.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            listed_rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    url_parts = [
        extract_url_part(F.col("url"), part).alias(part) for part in ("host", "path")
    ]
    return pages.select("page_id", "url", *url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def mine_rules(
    examples: DataFrame,
    *,
    min_support: float = 0.01,
    min_count: int = 5,
    min_confidence: float = 0.9,
    significance: float | None = None,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine rules ``(tokens, verdict, confidence, support, rarest)`` from ``(url, verdict)`` rows.

    A rule must be supported by at least a ``min_support`` fraction of the examples and by at least
    ``min_count`` of them. All tokens of every example are used. Examples are deduplicated, and
    those without a verdict are ignored. A rule is dropped as redundant if its confidence is no
    higher than that of the same rule with one token removed.

    If a ``significance`` level is given, each token must give a statistically significant gain in
    confidence. This also prunes the search wherever no longer rule could pass. Without it, dozens
    of independent frequent tokens produce exponentially many rules, nearly all of them spurious.

    FP-growth enumerates every subset of the items that baskets share, which is intractable for
    long, near-duplicate URLs. Examples with more than ``tree_depth`` frequent tokens are therefore
    counted in a separate pass. ``tree_depth`` never affects the result.
    """
    labelled = examples.filter(F.col("verdict").isin(*VERDICTS)).select(
        "url", "verdict"
    )
    labelled = materialize(
        labelled.distinct().withColumn("tokens", tokenize_url(F.col("url")))
    )
    n_examples = labelled.count()
    min_freq = max(min_count, math.ceil(min_support * n_examples))

    occurrences = labelled.select("url", "verdict", F.explode("tokens").alias("token"))
    frequent_tokens = occurrences.groupBy("token").agg(F.count("*").alias("n_urls"))
    frequent_tokens = materialize(frequent_tokens.filter(F.col("n_urls") >= min_freq))
    baskets = materialize(
        measured_lookup(occurrences, frequent_tokens, ["token"], "left_semi")
        .groupBy("url", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("own"))
        .select("own", "verdict", (F.size("own") > tree_depth).alias("is_long"))
    )
    itemset_counts = _run_fp_growth(
        baskets.filter(~F.col("is_long")), min_freq, min_confidence
    )
    count_cols = [F.count_if(F.col("verdict") == name).alias(name) for name in VERDICTS]
    basket_types = materialize(baskets.groupBy("own", "is_long").agg(*count_cols))
    min_evidence = partial(
        needed_evidence, n_choices=frequent_tokens.count(), level=significance
    )
    if not basket_types.filter("is_long").isEmpty():
        itemset_counts = _add_long_basket_counts(
            itemset_counts, basket_types, min_freq, min_evidence
        )

    verdict_counts = [
        F.struct(F.lit(name).alias("verdict"), F.col(name).alias("n"))
        for name in VERDICTS
    ]
    rules = (
        itemset_counts.select("*", F.inline(F.array(*verdict_counts)))
        .withColumn("confidence", F.col("n") / _support_count())
        .filter((F.col("n") >= min_freq) & (F.col("confidence") >= min_confidence))
        .withColumn("support", F.col("n") / n_examples)
    )
    rules = _drop_redundant_rules(materialize(rules))
    if significance is not None:
        rules = _filter_significant_rules(
            materialize(rules), basket_types, min_evidence
        )
    return (
        rules.withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min(F.struct("n_urls", "token"))["token"].alias("rarest"))
    )


def _run_fp_growth(
    baskets: DataFrame, min_freq: int, min_confidence: float
) -> DataFrame:
    """Return ``(tokens, allow, block)``: FP-growth's antecedents with basket counts by verdict."""
    n_baskets = baskets.count()
    # Subtract 0.5 so that rounding the support back up to a count gives exactly ``min_freq``.
    min_support = (min_freq - 0.5) / max(n_baskets, min_freq)
    items = baskets.select(F.array_append("own", F.col("verdict")).alias("items"))
    rules = (
        FPGrowth(minSupport=min_support, minConfidence=min_confidence)
        .fit(items)
        .associationRules
    )

    verdict = F.col("consequent")[0]
    n_agreeing = F.round(F.col("support") * n_baskets)
    n_disagreeing = F.round(n_agreeing / F.col("confidence")) - n_agreeing
    count_cols = [
        F.when(verdict == name, n_agreeing)
        .otherwise(n_disagreeing)
        .cast("long")
        .alias(name)
        for name in VERDICTS
    ]
    tokens = F.sort_array("antecedent").alias("tokens")
    itemset_counts = (
        rules.filter(verdict.isin(*VERDICTS)).select(tokens, *count_cols).distinct()
    )
    # MLlib binds its result to the active session, which may not have our configuration.
    # A union onto an empty DataFrame rebinds it to the input's session.
    empty_df = baskets.limit(0).select("own", *(F.lit(0) for _ in VERDICTS))
    return empty_df.toDF(*itemset_counts.columns).union(itemset_counts)


def _add_long_basket_counts(
    itemset_counts: DataFrame,
    basket_types: DataFrame,
    min_freq: int,
    min_evidence: _EvidenceThreshold,
) -> DataFrame:
    """Add long baskets to the counts, along with itemsets that only form a rule with them."""
    itemset_counts = materialize(itemset_counts)
    long_matches = _match_basket_types(itemset_counts, basket_types.filter("is_long"))
    updated_counts = (
        itemset_counts.union(long_matches).groupBy("tokens").agg(*_sum_by_verdict())
    )
    levels = _mine_long_basket_itemsets(basket_types, min_freq, min_evidence)
    return reduce(lambda acc, df: acc.union(df), levels, updated_counts).distinct()


def _match_basket_types(itemsets: DataFrame, basket_types: DataFrame) -> DataFrame:
    """Return ``(tokens, allow, block)`` for each itemset and each distinct basket containing it."""
    # The empty itemset is indexed under the empty token, which every basket probes.
    probes = basket_types.withColumn("token", F.explode(F.array_append("own", "")))
    index = itemsets.select(
        "tokens", F.coalesce(F.get("tokens", 0), F.lit("")).alias("token")
    )
    matches = measured_lookup(probes, index, ["token"], "inner").filter(
        _contains_all("own", "tokens")
    )
    return matches.select("tokens", *VERDICTS)


def _mine_long_basket_itemsets(
    basket_types: DataFrame, min_freq: int, min_evidence: _EvidenceThreshold
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets found in long baskets, level by level, counted over all baskets.

    An itemset that occurs with only one verdict, or has a token that excludes no basket, can only
    extend to redundant rules. It is pruned, which ends the search immediately for near-duplicates.
    An itemset is also pruned if a token excludes too few baskets to be significant in any longer
    rule.
    """
    projected_baskets = basket_types.withColumn(
        "tokens", F.array().cast("array<string>")
    )
    frontier = None
    extension_cols = {
        "tokens": F.array_append("tokens", F.col("next")),
        "own": F.slice("own", F.col("place") + 2, F.size("own")),
    }
    while True:
        projected_baskets = projected_baskets.select(
            "*", F.posexplode("own").alias("place", "next")
        )
        projected_baskets = projected_baskets.withColumns(extension_cols).drop(
            "place", "next"
        )
        level = (
            projected_baskets.groupBy("tokens")
            .agg(*_sum_by_verdict(), F.bool_or("is_long").alias("is_long"))
            .filter(F.col("is_long") & (F.greatest(*VERDICTS) >= min_freq))
            .select("tokens", *VERDICTS, F.lit(math.inf).alias("promise"))
        )
        level = materialize_as_parquet(
            level if frontier is None else _prune_candidate_itemsets(level, frontier)
        )
        yield level.drop("promise")
        can_be_significant = F.col("promise") >= min_evidence(F.size("tokens") + 1)
        frontier = level.filter((F.least(*VERDICTS) > 0) & can_be_significant)
        if frontier.isEmpty():
            return
        projected_baskets = measured_lookup(
            projected_baskets, frontier.select("tokens"), ["tokens"], "left_semi"
        )
        projected_baskets = projected_baskets.filter(F.size("own") > 0)
        projected_baskets = materialize_as_parquet(
            projected_baskets.repartition(
                get_shuffle_partitions(basket_types), "tokens", "own"
            )
        )


def _prune_candidate_itemsets(level: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``frontier`` and match more baskets.

    The ``promise`` column is an upper bound on the weakest token's evidence in any longer rule.
    """
    upper_bounds = [
        F.min(
            evidence_upper_bound(F.col(name), _excluded_count(_OPPOSITE_VERDICT[name]))
        )
        for name in VERDICTS
    ]
    return (
        _with_parent_counts(level, frontier)
        .filter(_excluded_count(ALLOW) + _excluded_count(BLOCK) > 0)
        .groupBy("tokens", *VERDICTS)
        .agg(F.count("*").alias("count"), F.greatest(*upper_bounds).alias("promise"))
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _filter_significant_rules(
    rules: DataFrame, basket_types: DataFrame, min_evidence: _EvidenceThreshold
) -> DataFrame:
    """Keep the rules in which every token meets the evidence threshold."""
    subsets = (
        _explode_subsets(rules).select(F.col("shorter").alias("tokens")).distinct()
    )
    parent_counts = (
        _match_basket_types(subsets, basket_types)
        .groupBy("tokens")
        .agg(*_sum_by_verdict())
    )
    evidence_by_verdict = [
        F.when(
            F.col("verdict") == verdict,
            evidence(
                F.col(verdict),
                F.col(opposite),
                _excluded_count(verdict),
                _excluded_count(opposite),
            ),
        )
        for verdict, opposite in _OPPOSITE_VERDICT.items()
    ]
    return (
        _with_parent_counts(rules, parent_counts)
        .groupBy(*rules.columns)
        .agg(F.min(F.coalesce(*evidence_by_verdict)).alias("weakest"))
        .filter(F.col("weakest") >= min_evidence(F.size("tokens")))
    )


def _with_parent_counts(itemsets: DataFrame, itemset_counts: DataFrame) -> DataFrame:
    """Return one row per itemset and token, with the counts of the itemset without that token."""
    counts_struct = F.struct(*VERDICTS).alias("before")
    parents = itemset_counts.select(F.col("tokens").alias("shorter"), counts_struct)
    return _explode_subsets(itemsets).join(parents, "shorter")


def _excluded_count(verdict: str) -> Column:
    return F.col("before")[verdict] - F.col(verdict)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parents = rules.select(
        F.col("tokens").alias("shorter"),
        "verdict",
        F.col("confidence").alias("reached"),
    )
    redundant = (
        _explode_subsets(rules)
        .join(parents, ["shorter", "verdict"])
        .filter(F.col("reached") >= F.col("confidence"))
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    return itemsets.withColumn("shorter", F.explode(subsets))


def _contains_all(superset_col: str, subset_col: str) -> Column:
    return F.size(F.array_except(subset_col, superset_col)) == 0


def _support_count() -> Column:
    return F.col(ALLOW) + F.col(BLOCK)


def _sum_by_verdict() -> list[Column]:
    return [F.sum(name).alias(name) for name in VERDICTS]


def cross_validate(
    mined_rules: DataFrame,
    examples: DataFrame,
    groups: Sequence[str],
    *,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Keep the mined rules that pass leave-one-group-out validation.

    ``groups`` names grouping columns of the examples, such as the host. Rows that share a value in
    one of them are not independent, so a rule supported only by those rows does not generalise.
    """
    group_keys = [
        F.struct(F.lit(name).alias("by"), F.xxhash64(name).alias("member"))
        for name in groups
    ]
    labelled = examples.filter(F.col("verdict").isin(*VERDICTS))
    labelled = labelled.select(
        "url", "verdict", F.array(*group_keys).alias("members")
    ).distinct()
    is_correct = F.col("verdict") == F.col("mined.verdict")
    group_counts = materialize(
        _join_candidate_rules(labelled, mined_rules)
        .filter(F.col("mined").isNotNull())
        .select(
            "mined.tokens",
            "mined.verdict",
            is_correct.alias("agrees"),
            F.inline("members"),
        )
        .groupBy("tokens", "verdict", "by", "member")
        .agg(F.count_if("agrees").alias("n_right"), F.count("*").alias("n"))
    )
    join_keys = ["tokens", "verdict", "by"]
    totals = group_counts.groupBy(*join_keys).agg(
        F.sum("n_right").alias("all_right"), F.sum("n").alias("all")
    )
    n_correct = F.col("all_right") - F.col("n_right")
    n_matched = F.col("all") - F.col("n")
    meets_thresholds = (n_correct >= min_count) & (
        n_correct >= min_confidence * n_matched
    )
    failed = measured_lookup(group_counts, totals, join_keys).filter(~meets_thresholds)
    return mined_rules.join(failed.select(*join_keys[:2]), join_keys[:2], "left_anti")


def _join_candidate_rules(df: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Join each row to every mined rule whose tokens all occur in its URL.

    Every row appears at least once; ``mined`` is null on output rows without a match. Rules are
    looked up in an inverted index keyed by each rule's rarest token.
    """
    index = mined_rules.select(
        F.col("rarest").alias("token"),
        F.struct("confidence", "support", "verdict", "tokens").alias("mined"),
    )
    probes = df.withColumn("own", tokenize_url(F.col("url")))
    candidates = measured_lookup(
        probes.withColumn("token", F.explode_outer("own")), index, ["token"]
    )
    return candidates.withColumn(
        "mined", F.when(_contains_all("own", "mined.tokens"), F.col("mined"))
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to every ``(page_id, url)`` row, including duplicates and null ids.

    Listed rules take precedence, then the best matching mined rule, then the default. Mined rules
    are ranked by confidence, then support, then block before allow. Returns
    ``page_id, host, path, rule, verdict, mined_rule, confidence, url``.
    Other input columns are ignored, and empty input gives empty output.
    """
    df = apply_listed_rules(pages, listed_rules)
    df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        _join_candidate_rules(df, mined_rules)
        .groupBy(*df.columns)
        .agg(F.max("mined").alias("mined"))
        .transform(repeat_rows, "copies")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", "mined.verdict", F.lit(default)).alias("verdict"),
            F.array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
            "url",
        )
    )
