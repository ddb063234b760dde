"""Detect mistyped quotes with a classifier trained on analyst review labels."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import instrument_label
from ingotrisk.operators.calendar import AnyCalendar
from ingotrisk.operators.prices import (
    PRICE_KEY,
    instrument_unbounded_window,
    instrument_date_window,
    select_valid_quotes,
)
from ingotrisk.operators.relational import lookup, measured_lookup
from ingotrisk.session import materialize

log = logging.getLogger(__name__)

_NEIGHBOURS = 3

# Relative deviations below _NOISE_SCALE are market noise; those above _EXTREME_DEVIATION are capped.
_NOISE_SCALE = 0.01
_EXTREME_DEVIATION = 0.25


@dataclass(frozen=True)
class QuoteModel:
    """Logistic regression model over a quote's feature array (the ``evidence`` column)."""

    intercept: float
    weights: tuple[float, ...]

    def score(self, features: Column) -> Column:
        """Return the probability that a quote is mistyped."""
        terms = (weight * features[i] for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


# Used until both classes have labels. Scores 0.5 at about 5% deviation from neighbouring prices.
_FALLBACK_MODEL = QuoteModel(-5.5, (3.0,))


def score_recent_quotes(
    quotes: DataFrame, reviews: DataFrame, calendar: AnyCalendar, recent_days: int = 180
) -> DataFrame:
    """Score valid quotes from the last ``recent_days`` with a model trained on earlier quotes.

    Labels on recent quotes are held out for evaluation, and the resulting ROC AUC is logged.
    """
    labels = (
        reviews.filter(F.col("is_bad").isNotNull())
        .groupBy("quote_id")
        .agg(F.max_by("is_bad", "review_id").alias("verdict"))
    )
    is_recent = F.datediff(calendar.end, "price_date") < recent_days
    log_prices = materialize(
        select_valid_quotes(quotes, "quote_id", F.log("mt_quote").alias("level"))
    )
    is_recent_or_labelled = is_recent | F.col("verdict").isNotNull()
    dataset = lookup(log_prices, labels, ["quote_id"]).filter(is_recent_or_labelled)
    dataset = materialize(_with_features(dataset, log_prices))
    model = fit_quote_model(dataset.filter(~is_recent))
    scored = dataset.filter(is_recent).select(
        "quote_id",
        "instrument",
        "price_date",
        "verdict",
        model.score(F.col("evidence")).alias("score"),
    )
    log.info("Area under the ROC curve on recent verdicts: %s", compute_roc_auc(scored))
    return scored


def fit_quote_model(labelled: DataFrame) -> QuoteModel:
    """Fit the model to quotes with ``evidence`` features and a ``verdict`` label."""
    if not _has_both_verdicts(labelled):
        return _FALLBACK_MODEL
    training_data = labelled.select(
        array_to_vector(F.col("evidence")).alias("features"),
        F.col("verdict").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(training_data)
    # Round off floating-point noise from summation order, so the same labels give the same scores.
    weights = tuple(round(float(weight), 4) for weight in model.coefficients)
    return QuoteModel(round(model.intercept, 4), weights)


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` on labelled quotes, or None if either class is missing."""
    labelled = scored.filter(F.col("verdict").isNotNull())
    if not _has_both_verdicts(labelled):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(
        labelled.withColumn("label", F.col("verdict").cast("double"))
    )


def _with_features(quotes: DataFrame, log_prices: DataFrame) -> DataFrame:
    """Build the ``evidence`` feature array from deviations of each quote's log price (``level``).

    Deviations are measured from the median of the neighbouring days, the closer in price of the two
    adjacent days, the same-day mean, and the instrument's overall mean.
    """
    date_window = instrument_date_window()
    instrument_window = instrument_unbounded_window()
    offsets = [sign * n for n in range(1, _NEIGHBOURS + 1) for sign in (1, -1)]
    neighbour_levels = F.array(
        *[F.lag("day_level", offset).over(date_window) for offset in offsets]
    )
    daily_stats = (
        log_prices.filter(F.col("level").isNotNull())
        .groupBy(*PRICE_KEY)
        .agg(F.avg("level").alias("day_level"))
        .withColumns(
            {
                "around": neighbour_levels,
                "usual": F.avg("day_level").over(instrument_window),
                "range": F.stddev_pop("day_level").over(instrument_window),
            }
        )
        .withColumn("known", F.array_compact("around"))
        .withColumns(
            {
                "median": series.quantile(F.col("known"), 0.5),
                "before": F.col("around")[0],
                "after": F.col("around")[1],
            }
        )
    )

    def abs_deviation(reference_col: str) -> Column:
        return F.abs(F.col("level") - F.col(reference_col))

    def scale_deviation(deviation: Column) -> Column:
        # Non-positive quotes have a null log price and are assigned the maximum deviation.
        capped = F.least(F.coalesce(deviation, F.lit(0.0)), F.lit(_EXTREME_DEVIATION))
        return F.log1p(
            F.when(F.col("level").isNull(), _EXTREME_DEVIATION).otherwise(capped)
            / _NOISE_SCALE
        )

    deviations = [
        abs_deviation("median"),
        F.least(abs_deviation("before"), abs_deviation("after")),
        abs_deviation("day_level"),
        _NOISE_SCALE * abs_deviation("usual") / (F.col("range") + _NOISE_SCALE),
    ]
    return measured_lookup(quotes, daily_stats, PRICE_KEY).select(
        "quote_id",
        instrument_label().alias("instrument"),
        "price_date",
        "verdict",
        F.array(*map(scale_deviation, deviations)).alias("evidence"),
    )


def _has_both_verdicts(labelled: DataFrame) -> bool:
    return bool(labelled.agg(F.min("verdict") != F.max("verdict")).collect()[0][0])
