"""Impute a contract's daily price from its last price and its metal's returns since then."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.calendar import Calendar, collect_dated_entries, fill_gaps
from ingotrisk.operators.prices import (
    PRICE_KEY,
    PriceHistory,
    group_by_instrument,
    instrument_unbounded_window,
    instrument_date_window,
    filter_positive_prices,
)
from ingotrisk.operators.relational import lookup
from ingotrisk.session import materialize

log = logging.getLogger(__name__)

# Larger absolute log returns are treated as data entry errors and excluded from training.
_MAX_MOVE = 0.15
# Returns are summed as integer multiples of this step, so leave-one-out subtraction is exact.
_QUANTIZATION_STEP = 1e-9
# Shrinks towards a peer weight of 1 and no mean reversion; equivalent to about 20 typical days.
_RIDGE_PENALTY = 20 * 0.01**2

_SPAN_KEYS = ("metal", "last_date", "price_date")


def impute_prices(
    held_instruments: DataFrame, history: PriceHistory, test_days: int = 90
) -> DataFrame:
    """Return last, actual and estimated prices of held instruments for the last ``test_days``.

    The log return since the last price is predicted from the peer return over the same span and
    from the instrument's previous deviation from its peers, which tends to mean-revert. The two
    coefficients are fitted per instrument on all dates before the test period. An estimate never
    uses the instrument's own price for that day, or any later price. The median error is logged
    alongside that of a forward-fill baseline.
    """
    test_calendar = history.calendar.lookback(test_days - 1)
    is_test = test_calendar.spans(F.col("price_date"))
    moves = _with_peer_moves(_compute_instrument_moves(history.prices, test_calendar))
    moves = lookup(
        moves, held_instruments.select(*INSTRUMENT_KEYS), INSTRUMENT_KEYS, "left_semi"
    )
    estimates = materialize(
        _with_predicted_move(moves, learn_from=~is_test)
        .filter(is_test)
        .select(
            *PRICE_KEY,
            "last_price",
            F.col("price").alias("actual_price"),
            (F.col("last_price") * F.exp("predicted_move")).alias("estimate"),
        )
    )
    log.info(
        "Median relative error: %s estimated, %s carried forward",
        *compute_median_errors(estimates),
    )
    return estimates


def compute_median_errors(estimates: DataFrame) -> tuple[float | None, float | None]:
    """The median relative errors of ``estimate`` and of ``last_price``, to sketch accuracy."""
    errors = [
        F.abs(F.col(name) / F.col("actual_price") - 1)
        for name in ("estimate", "last_price")
    ]
    return tuple(
        estimates.agg(*[F.percentile_approx(error, 0.5) for error in errors]).collect()[
            0
        ]
    )


def _with_predicted_move(moves: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``predicted_move`` from a per-instrument ridge regression on ``peer_move`` and ``lead``.

    ``lead`` is the instrument's previous deviation from its peers. ``learn_from`` selects the
    training rows.
    """
    own_move = F.col("own_move") * _QUANTIZATION_STEP
    peer_move = F.col("peer_move")
    lead = F.col("lead")
    prior_rows = instrument_date_window().rowsBetween(Window.unboundedPreceding, -1)
    deviation = F.when(
        F.col("price").isNotNull(), F.coalesce(own_move - peer_move, F.lit(0.0))
    )
    last_deviation = F.coalesce(
        F.last(deviation, ignorenulls=True).over(prior_rows), F.lit(0.0)
    )

    def train_sum(product: Column) -> Column:
        train_term = F.when(learn_from & own_move.isNotNull(), product).otherwise(0.0)
        return F.sum(train_term).over(instrument_unbounded_window())

    # Solve the normal equations [[a, b], [b, c]] @ weights = [u, v] with Cramer's rule.
    a = train_sum(peer_move * peer_move) + _RIDGE_PENALTY
    b = train_sum(peer_move * lead)
    c = train_sum(lead * lead) + _RIDGE_PENALTY
    u = train_sum(peer_move * own_move) + _RIDGE_PENALTY
    v = train_sum(lead * own_move)
    prediction = ((c * u - b * v) * peer_move + (a * v - b * u) * lead) / (
        a * c - b * b
    )
    return moves.withColumn("lead", last_deviation).withColumn(
        "predicted_move", prediction
    )


def _with_peer_moves(moves: DataFrame) -> DataFrame:
    """Add the mean peer return since ``last_date`` to :func:`_compute_instrument_moves` rows.

    Peers are the other instruments of the same metal that were priced at both ends of the same
    span. If there are none, fall back to the metal's cumulative daily mean return over the span.
    """
    moves = materialize(moves)
    spans = materialize(
        moves.groupBy(*_SPAN_KEYS).agg(
            F.sum("own_move").alias("total"), F.count("own_move").alias("n")
        )
    )
    # A date's latest-starting span gives the metal's one-day return; longer spans are excluded.
    metal_index = (
        spans.groupBy("metal", "price_date")
        .agg(F.max_by(F.try_divide("total", "n"), "last_date").alias("step"))
        .select(
            "metal",
            "price_date",
            F.sum("step")
            .over(Window.partitionBy("metal").orderBy("price_date"))
            .alias("now"),
        )
    )
    indexed_spans = lookup(spans, metal_index, ["metal", "price_date"])
    indexed_spans = lookup(
        indexed_spans,
        metal_index.toDF("metal", "last_date", "then"),
        ["metal", "last_date"],
    )
    metal_date_window = Window.partitionBy("metal", "price_date")
    is_stale = F.col("last_date") < F.max("last_date").over(metal_date_window)
    chained_move = F.when(is_stale, F.col("now") - F.coalesce("then", F.lit(0.0)))
    leave_one_out_mean = F.try_divide(
        F.col("total") - F.coalesce("own_move", F.lit(0)),
        F.col("n") - F.col("own_move").isNotNull().cast("int"),
    )
    peer_move = (
        F.coalesce(leave_one_out_mean, "chained", F.lit(0.0)) * _QUANTIZATION_STEP
    )
    spans = indexed_spans.select(*spans.columns, chained_move.alias("chained"))
    return lookup(moves, spans, _SPAN_KEYS).select(
        *moves.columns, peer_move.alias("peer_move")
    )


def _compute_instrument_moves(prices: DataFrame, test_calendar: Calendar) -> DataFrame:
    """Return each instrument's previous price, its date and the quantized log return since then.

    There is one row for every priced date or test date after the instrument's first price.
    """
    price = F.col("price")
    prior_rows = instrument_date_window().rowsBetween(Window.unboundedPreceding, -1)
    log_return = F.log(price / F.col("last_price"))
    return (
        group_by_instrument(filter_positive_prices(prices))
        .agg(fill_gaps(collect_dated_entries(price), test_calendar.array).alias("days"))
        .select(*INSTRUMENT_KEYS, F.inline_outer("days").alias("price_date", "price"))
        .withColumns(
            {
                "last_price": F.last(price, ignorenulls=True).over(prior_rows),
                "last_date": F.max(F.when(price.isNotNull(), F.col("price_date"))).over(
                    prior_rows
                ),
            }
        )
        .filter(F.col("last_price").isNotNull())
        .withColumn(
            "own_move",
            F.when(
                F.abs(log_return) <= _MAX_MOVE,
                (log_return / _QUANTIZATION_STEP).cast("long"),
            ),
        )
    )
