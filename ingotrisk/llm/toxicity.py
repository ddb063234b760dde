"""Score toxicity with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Each class backs off from its own bigrams to its own continuation counts, and then to counts shared
by both classes. Toxic text is scarce, so unpruned models would differ mostly by sampling noise.
An n-gram is therefore retained per class only if it is significantly more frequent in one class.
A retained n-gram contributes a count of one to the next lower order, as in standard Kneser-Ney,
while a pruned n-gram contributes its full count (Siivola et al., "On Growing and Pruning Kneser-Ney
Smoothed N-Gram Models", 2007). Rare and neutral n-grams end up in the shared counts and carry the
same weight in both likelihoods.

The models are tables covering every word in the labelled texts. They are broadcast if small enough
and joined otherwise.

Words are lowercased runs of letters, marks and digits, identified by a 32-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import (
    lookup_indices,
    flatten_values,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from ingotrisk.llm.frames import bounded_sample, cache_per_worker
from ingotrisk.operators.relational import (
    fits_broadcast,
    lookup,
    measured_lookup,
    salted_lookup,
)
from ingotrisk.session import cached, materialize, materialize_as_parquet

DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")
MIN_RATIO = 2.0

# Added to the word count so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 20
# Critical value of the likelihood-ratio test at the 1% significance level.
_CHI2_CRITICAL_VALUE = 6.63
_PASSAGE_WORDS = 5
_START_TOKEN = 0
_WORD_BATCH_SIZE = 2**18
_NEAR_DUPLICATE_KEYS = ["toxic", "min_hash"]


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, stored as tables with per-class columns such as ``chance_toxic``.

    ``P(word | context)`` is the pair's discounted probability (``share`` in ``bigrams``, or zero if
    absent) plus the context's ``backoff`` weight times the word's unigram probability (``chance``
    in ``words``). ``unknown`` holds the per-class probabilities of an out-of-vocabulary word. Words
    not flagged as discriminative (``telling``) have the same ratio between classes as ``unknown``.
    """

    words: DataFrame
    bigrams: DataFrame
    unknown: Sequence[float]
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labels: int = 500_000,
        min_ratio: float | None = MIN_RATIO,
    ) -> ToxicityModel:
        """Fit on the full text of documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

        At most ``max_labels`` labelled ids are sampled by hash. An id with several labels is toxic
        if any of them is 1. Every distinct text is used regardless of length, and each bigram is
        counted once per text. Near-duplicates would make all their words look typical of their
        class, so shingles they share with their group's representative are counted only for the
        representative.

        An n-gram is retained per class if its frequency ratio between the classes significantly
        exceeds ``min_ratio``; see :func:`validation_losses` for tuning. None disables pruning,
        which gives plain Kneser-Ney. With pruning, all texts get the same score if fewer than two
        classes are present, and that score is low if there are no toxic labels.
        """
        sampled_labels = bounded_sample(
            _deduplicate_labels(labels), "doc_id", max_labels
        )
        texts = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(hash_words(F.col("text")).alias("words"), "toxic")
            .distinct()
            .withColumn("min_hash", _min_hash(F.col("words")))
        )
        with cached(texts):
            examples = _build_training_examples(texts)
            model = _fit_smoothed_model(examples, min_ratio)
            margins = model._with_scores(examples).withColumn(
                "margin", F.round("margin", 3)
            )
            # Margins are bounded, so this collects on the order of ten thousand rows at most.
            weighted_count = (F.sum("percent_new") / 100).alias("count")
            bins = margins.groupBy("margin", "toxic").agg(weighted_count).toArrow()
        slope, intercept = _calibrate(
            bins.sort_by([(name, "ascending") for name in bins.column_names])
        )
        return replace(model, slope=slope, intercept=intercept)

    def log_likelihoods(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, log_ordinary, log_toxic``: each full text's log-likelihood per class."""
        rows = docs.select("doc_id", hash_words(F.col("text")).alias("words"))
        return self._with_logs(rows, self.words).select(
            "doc_id", *_class_column_names("log")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the per-word log-likelihood ``margin`` and a ``score`` from 0 to 1.

        Every row is scored on its text alone, including duplicates and rows with a null id. Other
        columns are ignored. A text that is null or has no words has a margin of zero. Empty input
        gives an empty result.
        """
        rows = docs.select("doc_id", hash_words(F.col("text")).alias("words"))
        return self._with_scores(rows).select("doc_id", "margin", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows that score below ``threshold``, preserving all columns regardless of name."""
        rows = docs.select(
            F.struct("*").alias("row"), hash_words(F.col("text")).alias("words")
        )
        return (
            self._with_scores(rows).filter(F.col("score") < threshold).select("row.*")
        )

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        # Treating non-discriminative words as unknown shifts both log-likelihoods equally.
        likelihoods = self._with_logs(rows, self.words.filter("telling"))
        margin = (F.col("log_toxic") - F.col("log_ordinary")) / (
            F.col("n_words") + _LENGTH_PRIOR
        )
        score = 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
        return likelihoods.withColumns({"margin": margin, "score": score})

    def _with_logs(self, rows: DataFrame, words: DataFrame) -> DataFrame:
        """Add ``n_words`` and per-class log-likelihoods to rows that have a ``words`` column."""
        can_broadcast = fits_broadcast(words) and fits_broadcast(self.bigrams)
        add_log_probs = _log_probs_by_broadcast if can_broadcast else _log_probs_by_join
        return add_log_probs(rows, words, self.bigrams, self.unknown)


def validation_losses(
    docs: DataFrame,
    labels: DataFrame,
    min_ratios: Sequence[float | None] = (None, 2, 4, 8, 16),
) -> dict[float | None, float]:
    """Return the Brier score for each ``min_ratio``, using a 75/25 train/validation split.

    Lower is better. Do not pass labels that are held out for final evaluation.
    """
    is_validation = F.pmod(F.xxhash64(F.lit("validation"), "doc_id"), F.lit(4)) == 0
    validation_labels = _deduplicate_labels(labels).filter(is_validation)
    brier_score = F.avg((F.col("score") - F.col("toxic").cast("int")) ** 2)

    def compute_loss(min_ratio: float | None) -> float:
        model = ToxicityModel.fit(
            docs, labels.filter(~is_validation), min_ratio=min_ratio
        )
        scores = model.score(docs.join(validation_labels, "doc_id", "left_semi"))
        return scores.join(validation_labels, "doc_id").agg(brier_score).first()[0]

    return {min_ratio: compute_loss(min_ratio) for min_ratio in min_ratios}


def hash_words(text: Column) -> Column:
    """Split a text into lowercased words and return their hashes in order."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.hash(word))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )


def _class_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in CLASSES]


def _bigram_at(words: Column, word: Column, index: Column) -> Column:
    context = F.coalesce(F.get(words, index - 1), F.lit(_START_TOKEN)).cast("long")
    return F.shiftleft(context, 32).bitwiseOR(word.cast("long").bitwiseAND(0xFFFFFFFF))


def _encode_bigrams(words: Column) -> Column:
    return F.transform(words, lambda word, index: _bigram_at(words, word, index))


def _split_bigram(bigram: Column) -> tuple[Column, Column]:
    """Unpack a 64-bit bigram into its context hash and word hash."""
    return tuple(
        F.shiftright(bits, 32).cast("int") for bits in (bigram, F.shiftleft(bigram, 32))
    )


def _min_hash(words: Column) -> Column:
    """Return the MinHash of a text's word shingles, which near-duplicates usually share."""

    def hash_shingle(word: Column, index: Column) -> Column:
        preceding = [F.get(words, index - lag) for lag in range(1, _PASSAGE_WORDS)]
        return F.when(index >= len(preceding), F.xxhash64(word, *preceding))

    return F.coalesce(F.array_min(F.transform(words, hash_shingle)), F.xxhash64(words))


def _extract_passages(words: Column) -> Column:
    """Return the shingle ending at each word, as a string that starts with its last bigram."""

    def build_shingle(word: Column, index: Column) -> Column:
        preceding = [F.get(words, index - lag) for lag in range(2, _PASSAGE_WORDS)]
        return F.concat_ws(" ", _bigram_at(words, word, index), *preceding)

    return F.transform(words, build_shingle)


def _build_training_examples(texts: DataFrame) -> DataFrame:
    """Return each text with the distinct ``bigrams`` to count for it and its ``percent_new``.

    Texts with the same class and MinHash are near-duplicate candidates. One per group is chosen as
    the representative (``model``), and the rest contribute only the shingles that it lacks.
    """
    words = F.col("words")
    digest = F.xxhash64("words")
    groups = texts.groupBy(*_NEAR_DUPLICATE_KEYS)
    groups = groups.agg(F.count("*").alias("n"), F.min(digest).alias("model_digest"))
    joined = measured_lookup(
        texts, groups.filter(F.col("n") > 1).drop("n"), _NEAR_DUPLICATE_KEYS
    )
    representatives = joined.filter(digest == F.col("model_digest")).select(
        *_NEAR_DUPLICATE_KEYS, words.alias("model")
    )
    is_duplicate = F.coalesce(digest != F.col("model_digest"), F.lit(False))

    new_shingles = F.array_except(
        _extract_passages(words), _extract_passages(F.col("model"))
    )
    new_bigrams = F.transform(
        "own", lambda shingle: F.substring_index(shingle, " ", 1).cast("long")
    )
    duplicates = salted_lookup(
        joined.filter(is_duplicate), representatives, _NEAR_DUPLICATE_KEYS
    ).withColumn("own", new_shingles)
    duplicates = duplicates.select(
        "toxic",
        words,
        F.array_distinct(new_bigrams).alias("bigrams"),
        F.ceil(100.0 * F.size("own") / F.size(words)).alias("percent_new"),
    )
    originals = joined.filter(~is_duplicate)
    originals = originals.select(
        "toxic", words, F.array_distinct(_encode_bigrams(words)), F.lit(100)
    )
    return materialize_as_parquet(duplicates).union(originals)


def _is_discriminative(totals: Sequence[int], min_ratio: float | None) -> Column:
    """Check by likelihood-ratio test whether an n-gram's class rates differ beyond ``min_ratio``."""
    if min_ratio is None or not all(totals):
        return F.lit(min_ratio is None)
    (total_ordinary, total_toxic), (n_ordinary, n_toxic) = totals, map(
        F.col, _class_column_names("n")
    )
    low, high = (
        total_toxic / (total_toxic + total_ordinary * r)
        for r in (min_ratio, 1 / min_ratio)
    )
    observed = F.try_divide(n_toxic, n_toxic + n_ordinary)
    expected = F.least(F.greatest(observed, F.lit(low)), F.lit(high))
    terms = n_toxic * F.log(observed / expected), n_ordinary * F.log(
        (1 - observed) / (1 - expected)
    )
    return (
        2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms) > _CHI2_CRITICAL_VALUE
    )


def _count_by_class(prefix: str, condition: Column) -> list[Column]:
    class_filters = zip(_class_column_names(prefix), (~F.col("toxic"), F.col("toxic")))
    return [
        F.count_if(condition & in_class).alias(name) for name, in_class in class_filters
    ]


def _collect_sums(df: DataFrame, columns: Sequence[Column | str]) -> list[float]:
    return list(df.agg(*[F.zeroifnull(F.sum(column)) for column in columns]).first())


def _subtract_clamped(count: Column | str, amount: float) -> Column:
    return F.greatest(count, F.lit(amount)) - amount


def _fit_smoothed_model(examples: DataFrame, min_ratio: float | None) -> ToxicityModel:
    """Count n-grams per class and derive smoothed probabilities and backoff weights."""
    occurrences = examples.select("toxic", F.explode("bigrams").alias("bigram"))
    context, word = _split_bigram(F.col("bigram"))
    word_counts = materialize_as_parquet(
        occurrences.select(
            "toxic", F.posexplode(F.array(context, word)).alias("half", "word")
        )
        .groupBy("word")
        .agg(
            *_count_by_class("after", F.col("half") == 0),
            *_count_by_class("n", F.col("half") == 1),
        )
    )
    is_retained = _is_discriminative(
        _collect_sums(word_counts, _class_column_names("n")), min_ratio
    )
    retained_bigrams = materialize_as_parquet(
        occurrences.groupBy("bigram")
        .agg(*_count_by_class("n", F.lit(True)))
        .filter(is_retained)
    )

    # A retained bigram's discounted count is removed from its context's backoff mass, and it
    # contributes only one to its word's continuation count.
    def sum_discounted_counts(key: Column, prefix: str, discount: float) -> DataFrame:
        sums = [
            F.sum(_subtract_clamped(n, discount)).alias(alias)
            for n, alias in zip(_class_column_names("n"), _class_column_names(prefix))
        ]
        return retained_bigrams.groupBy(key.alias("word")).agg(*sums)

    word_stats = lookup(
        word_counts, sum_discounted_counts(context, "kept", DISCOUNT), ["word"]
    )
    word_stats = lookup(
        word_stats, sum_discounted_counts(word, "spared", 1), ["word"]
    ).withColumn("stays", is_retained)
    continuation_counts = [
        F.col(f"n_{name}") - F.zeroifnull(f"spared_{name}") for name in CLASSES
    ]
    discounted_counts = [
        F.when(F.col("stays"), _subtract_clamped(count, DISCOUNT)).otherwise(0.0)
        for count in continuation_counts
    ]
    shared_count = sum(
        F.when(F.col("stays"), F.sign(count)).otherwise(count)
        for count in continuation_counts
    )
    shared_count = F.greatest(shared_count, F.lit(1))
    *sums, shared_total = _collect_sums(
        word_stats, [*continuation_counts, *discounted_counts, shared_count]
    )
    class_totals = [max(total, 1) for total in sums[: len(CLASSES)]]
    discounted_totals = sums[len(CLASSES) :]
    # An out-of-vocabulary word gets a shared count of one.
    unknown = [
        (1 - discounted / total) / (shared_total + 1)
        for total, discounted in zip(class_totals, discounted_totals)
    ]

    word_columns, bigram_columns = [], []
    for name, discounted, total, unknown_prob in zip(
        CLASSES, discounted_counts, class_totals, unknown
    ):
        context_count = F.greatest(f"after_{name}", F.lit(1))
        word_columns.append(
            (discounted / total + unknown_prob * shared_count).alias(f"chance_{name}")
        )
        word_columns.append(
            (1 - F.zeroifnull(f"kept_{name}") / context_count).alias(f"backoff_{name}")
        )
        bigram_columns.append(
            (_subtract_clamped(f"n_{name}", DISCOUNT) / context_count).alias(
                f"share_{name}"
            )
        )
    is_discriminative = (
        F.col("stays") | F.coalesce("kept_toxic", "spared_toxic").isNotNull()
    )
    bigram_stats = retained_bigrams.withColumn("word", context).join(
        word_counts.drop(*_class_column_names("n")), "word"
    )
    return ToxicityModel(
        materialize_as_parquet(
            word_stats.select("word", is_discriminative.alias("telling"), *word_columns)
        ),
        materialize_as_parquet(bigram_stats.select("bigram", *bigram_columns)),
        unknown,
    )


def _log_probs_by_broadcast(
    rows: DataFrame, words: DataFrame, bigrams: DataFrame, unknown: Sequence[float]
) -> DataFrame:
    def to_class_matrix(
        table: pa.Table, prefix: str, defaults: Sequence[float]
    ) -> np.ndarray:
        """Return one row per class, with the default for missing keys in the last column."""
        return np.array(
            [
                np.append(table[name], default)
                for name, default in zip(_class_column_names(prefix), defaults)
            ]
        )

    words = words.toArrow()
    bigrams = bigrams.toArrow()
    arrays = [words["word"].to_numpy(), bigrams["bigram"].to_numpy()]
    arrays += [
        to_class_matrix(words, "chance", unknown),
        to_class_matrix(words, "backoff", (1, 1)),
    ]
    get_model = cache_per_worker(
        rows.sparkSession, [*arrays, to_class_matrix(bigrams, "share", (0, 0))], tuple
    )

    def sum_log_probs(texts: pa.ListArray) -> pa.StructArray:
        known_words, known_bigrams, unigram_probs, backoffs, bigram_probs = get_model()
        hashes = flatten_values(texts).to_numpy()
        lengths = list_lengths(texts)
        contexts = np.roll(hashes, 1)
        contexts[lengths_to_offsets(lengths)[:-1][lengths > 0]] = _START_TOKEN
        context_idx, word_idx = np.split(
            lookup_indices(np.append(contexts, hashes), known_words), 2
        )
        bigram_idx = lookup_indices(
            (contexts.astype(np.int64) << 32) | hashes.view(np.uint32), known_bigrams
        )
        log_probs = np.log(
            bigram_probs.take(bigram_idx, 1)
            + backoffs.take(context_idx, 1) * unigram_probs.take(word_idx, 1)
        )
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        sums = [
            np.bincount(text_idx, class_log_probs, len(texts)).astype(float)
            for class_log_probs in log_probs
        ]
        return pa.StructArray.from_arrays(
            [lengths, *sums], ["n_words", *_class_column_names("log")]
        )

    @F.arrow_udf("n_words int, log_ordinary double, log_toxic double")
    def log_probs_udf(texts: pa.Array) -> pa.Array:
        batch_slices = slice_by_size(list_lengths(texts), _WORD_BATCH_SIZE)
        return pa.concat_arrays(
            [sum_log_probs(texts[batch_slice]) for batch_slice in batch_slices]
        )

    return rows.withColumn("logs", log_probs_udf("words")).select(
        *rows.columns, "logs.*"
    )


def _log_probs_by_join(
    rows: DataFrame, words: DataFrame, bigrams: DataFrame, unknown: Sequence[float]
) -> DataFrame:
    """Add log-likelihoods via skew-aware joins of each distinct text's bigrams to the model."""
    keyed_rows = rows.withColumn(
        "text_id", F.array(*(F.xxhash64(F.lit(seed), "words") for seed in range(2)))
    )
    context, word = _split_bigram(F.col("bigram"))
    text_bigrams = materialize(keyed_rows.select("text_id", "words").distinct())
    text_bigrams = text_bigrams.select(
        "text_id", F.explode(_encode_bigrams(F.col("words"))).alias("bigram")
    )
    text_bigrams = text_bigrams.withColumns({"context": context, "word": word})
    text_bigrams = measured_lookup(text_bigrams, bigrams, ["bigram"])
    for join_key, prefix in (("context", "backoff"), ("word", "chance")):
        lookup_df = words.select(
            F.col("word").alias(join_key), *_class_column_names(prefix)
        )
        text_bigrams = measured_lookup(text_bigrams, lookup_df, [join_key])

    def sum_log_probs(name: str, unknown_prob: float) -> Column:
        backoff = F.coalesce(f"backoff_{name}", F.lit(1.0))
        unigram_prob = F.coalesce(f"chance_{name}", F.lit(unknown_prob))
        return F.sum(
            F.log(F.zeroifnull(f"share_{name}") + backoff * unigram_prob)
        ).alias(f"log_{name}")

    log_likelihoods = map(sum_log_probs, CLASSES, unknown)
    text_totals = text_bigrams.groupBy("text_id").agg(
        F.count("*").alias("n_words"), *log_likelihoods
    )
    return (
        measured_lookup(keyed_rows, text_totals, ["text_id"])
        .fillna(0, text_totals.columns[1:])
        .drop("text_id")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(bins: pa.Table) -> tuple[float, float]:
    """Fit the slope and intercept that map a margin to log-odds, using Platt scaling.

    A margin of zero carries no evidence, so its score is capped at the base rate of toxic labels.
    """
    # Add one ordinary example with zero margin so that the fit is defined even without labels.
    margins = np.append(bins["margin"].to_numpy(), 0.0)
    is_toxic = np.append(bins["toxic"].to_numpy(), False).astype(bool)
    weights = np.append(bins["count"].to_numpy(), 1)
    n_toxic = weights[is_toxic].sum()
    n_ordinary = weights[~is_toxic].sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    prior_logit = np.log(weights @ targets / (weights @ (1 - targets)))

    def fit_logistic(*columns: np.ndarray) -> np.ndarray:
        features = np.column_stack(columns)
        coefs = np.zeros(len(columns))
        for _ in range(50):
            probs = _sigmoid(prior_logit + features @ coefs)
            hessian = (features.T * weights * probs * (1 - probs)) @ features
            step = np.linalg.lstsq(hessian, features.T @ (weights * (probs - targets)))[
                0
            ]
            candidates = coefs - np.outer(0.5 ** np.arange(12), step)
            logits = prior_logit + candidates @ features.T
            coefs = candidates[
                np.argmin((np.logaddexp(0, logits) - targets * logits) @ weights)
            ]
        return coefs

    slope, bias = fit_logistic(margins, np.ones(len(margins)))
    if bias > 0:
        [slope], bias = fit_logistic(margins), 0
    return float(slope), float(prior_logit + bias)
