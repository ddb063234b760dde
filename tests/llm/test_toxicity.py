"""Test the toxicity models on synthetic texts with made-up insults."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingotrisk.llm.toxicity import CLASSES, ToxicityModel, validation_losses
from tests.building import make_df, rows_of
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_texts() -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, toxic) rows.

    10% contain insults, and another 10% contain a toxic bigram of individually harmless words.
    """
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randint(40, 160)).split()
        insults = rng.choices(["Zorp", "blagh!", "snerk"], k=4)
        phrases = {0: insults, 1: ["mud brain"] * 3}.get(
            doc_id % 10, ["mud x", "x brain"] * 2
        )
        for phrase in phrases:
            words.insert(rng.randrange(len(words)), phrase)
        rows.append((doc_id, " ".join(words), int(doc_id % 10 < 2)))
    return rows


def fit_default_model(spark, **options) -> ToxicityModel:
    rows = labelled_texts()[:400]
    labels = [
        *((n, toxic) for n, _, toxic in rows),
        (2, None),
        (None, 1),
        (3, 7),
        (0, 1),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    return ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels), **options)


def test_detects_toxic_words_and_phrases_in_holdout_texts(spark):
    model = fit_default_model(spark)
    holdout = labelled_texts()[400:]
    scored = model.score(documents(spark, [row[:2] for row in holdout]))
    assert {r.doc_id: r.score >= 0.5 for r in scored.collect()} == {
        n: t for n, _, t in holdout
    }

    clean_rows = make_edge_case_rows(generate_text(1000, 300_000))
    toxic_suffix_row = (99, f"{generate_text(1001, 3000)} {'zorp blagh ' * 100}")
    filtered_df = model.drop_toxic(documents(spark, [*clean_rows, toxic_suffix_row]))
    assert rows_of(filtered_df) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in clean_rows
    )


def fit_model_on_texts(spark, texts: list[tuple[str, int]], **options) -> ToxicityModel:
    docs = documents(spark, enumerate(text for text, _ in texts))
    labels = make_df(spark, LABELS_SCHEMA, enumerate(toxic for _, toxic in texts))
    return ToxicityModel.fit(docs, labels, **options)


def reference_log_likelihood(
    text: str, examples: list[tuple[str, int]], toxic: int
) -> float:
    """Compute the interpolated Kneser-Ney log-likelihood in pure Python.

    The base distribution weights each word by the number of classes it appears in.
    """

    def get_bigrams(line: str) -> list[tuple]:
        return list(zip([None, *line.split()], line.split()))

    def interpolate(counts: Counter, word: str, lower_order_prob: float) -> float:
        smoothed_count = (
            max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        )
        return smoothed_count / counts.total() if counts else lower_order_prob

    bigrams = Counter(
        b for line, label in examples if label == toxic for b in set(get_bigrams(line))
    )
    continuations = Counter(word for _, word in bigrams)
    base_counts = Counter(
        word
        for word, _ in {(w, label) for line, label in examples for w in line.split()}
    )
    total = 0.0
    for context, word in get_bigrams(text):
        # The start-of-text and unknown-word tokens each have a base count of one.
        prob = interpolate(
            continuations, word, base_counts.get(word, 1) / (base_counts.total() + 2)
        )
        next_word_counts = Counter(
            {w: n for (prev, w), n in bigrams.items() if prev == context}
        )
        total += math.log(interpolate(next_word_counts, word, prob))
    return total


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_unpruned_models_match_reference_kneser_ney(spark, broadcast_limit):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    lines = {
        (" ".join(rng.choices("abcdef"[n % 2 :][:5], k=4)), n % 2) for n in range(60)
    }
    examples = sorted(lines)
    texts = ["a b a b f", "f f f", "c unseen d", "unseen", ""]
    actual = fit_model_on_texts(session, examples, min_ratio=None).log_likelihoods(
        documents(session, enumerate(texts))
    )
    expected = [
        [reference_log_likelihood(text, examples, label) for label in (0, 1)]
        for text in texts
    ]
    np.testing.assert_allclose([row[1:] for row in rows_of(actual)], expected)


def test_pruned_models_are_normalised_and_margin_matches_likelihoods(spark):
    model = fit_default_model(spark, max_labels=300)
    words = model.words.toPandas().set_index("word")
    bigrams = model.bigrams.toPandas()
    assert len(words) > 5000 and len(bigrams) > 0
    for name, unknown_prob in zip(CLASSES, model.unknown):
        assert words[f"chance_{name}"].min() >= unknown_prob > 0
        assert words[f"chance_{name}"].sum() + unknown_prob == pytest.approx(1)
        bigram_mass = bigrams.groupby(bigrams["bigram"] // 2**32)[f"share_{name}"].sum()
        np.testing.assert_allclose(
            words[f"backoff_{name}"].add(bigram_mass, fill_value=0), 1
        )

    docs = documents(spark, [row[:2] for row in labelled_texts()[400:]])
    joined_df = (
        model.score(docs)
        .join(model.log_likelihoods(docs), "doc_id")
        .join(docs, "doc_id")
    )
    expected_margin = (F.col("log_toxic") - F.col("log_ordinary")) / (
        F.size(F.split("text", " ")) + 20
    )
    assert (
        joined_df.agg(F.max(F.abs(expected_margin - F.col("margin")))).first()[0] < 1e-9
    )


def test_scores_match_with_broadcast_joins_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_edge_case_rows(*(text for _, text, _ in labelled_texts()[400:440]))
    shuffle_df, broadcast_df = (
        fit_default_model(s).score(documents(s, rows)) for s in (session, spark)
    )
    assert_same_table(shuffle_df.toArrow(), broadcast_df.toArrow())
    assert "Python" not in shuffle_df._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_covers_texts_with_shared_footer_and_end_of_long_text(spark):
    footer = generate_text(1, 200)
    long_text = generate_text(2, 100_000)
    texts = [(f"own{n} {footer}", 0) for n in range(1000)] + [(f"{long_text} last", 1)]
    n_words = len({word for text, _ in texts for word in text.split()})
    assert fit_model_on_texts(spark, texts).words.count() == n_words + 1


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign = " ".join(f"plain{n}" for n in range(200))
    near_duplicates = [(f"{benign} zorp zorp copy{n}", 1) for n in range(300)]
    model = fit_model_on_texts(
        spark, [row[1:] for row in labelled_texts()] + near_duplicates
    )
    assert (
        model.drop_toxic(documents(spark, [(1, benign), (2, "zorp " * 9)]))
        .first()
        .doc_id
        == 1
    )


def test_pruning_reduces_validation_loss(spark):
    rows = labelled_texts()
    labels = make_df(spark, LABELS_SCHEMA, [(n, toxic) for n, _, toxic in rows])
    losses = validation_losses(
        documents(spark, [row[:2] for row in rows]), labels, [None, 8]
    )
    assert losses[8] < losses[None] / 2


@pytest.mark.parametrize("labels", [[], [(5, 0), (6, 0), (0, 0)]])
def test_model_without_toxic_labels_flags_no_documents(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    model = ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    scores = [row.score for row in model.score(docs).collect()]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 < min(scores) == max(scores) < 0.5
    )
    assert model.score(documents(spark, [])).count() == 0
