"""Compare approximate and iterative screening checks with exact computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingotrisk.operators.outliers import remove_outliers_iteratively, flag_outliers
from ingotrisk.operators.screening import estimate_distinct_counts
from ingotrisk.plans import market, positions, quality
from ingotrisk.plans.common_sql import INPUT_CTES, INSTRUMENT, positions_by_level_sql
from tests.building import make_df, rows_of
from tests.comparing import query_to_pandas

QUOTES_SCHEMA = "quote_id bigint, instrument string, quote_value double"


def make_quotes(spark, **groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return make_df(
        spark, QUOTES_SCHEMA, [(quote_id, *row) for quote_id, row in enumerate(rows)]
    )


def test_outlier_detection_requires_eighteen_values_and_nonzero_variance(spark):
    quotes = make_quotes(
        spark, enough=[100] * 19 + [200], few=[0.1] * 16 + [0.7], flat=[0.1] * 30
    )
    flagged_df = flag_outliers(quotes)
    [(instrument, z_score)] = (
        flagged_df.where("is_outlier").select("instrument", "z_score").collect()
    )
    assert (instrument, z_score) == ("enough", pytest.approx(19**0.5))
    assert flagged_df.where("instrument = 'flat' AND z_score IS NOT NULL").isEmpty()


def test_iterative_clipping_detects_masked_outliers(spark):
    quotes = make_quotes(spark, a=[99, 101] * 30 + [1e9, -1e6, -1e6, 1e3], b=[1, 2, 3])
    removed_df = remove_outliers_iteratively(quotes).select("round_no", "quote_value")
    assert rows_of(removed_df) == [(1, 1e9), (2, -1e6), (2, -1e6), (3, 1e3)]


def test_iterative_clipping_matches_pandas_reference(spark, awkward_dir):
    remaining = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT quote_id, instrument, quote_value FROM quotes",
        awkward_dir,
    )
    remaining, removed = remaining.dropna(), []
    while not removed or len(removed[-1]):
        values = remaining.groupby("instrument")["quote_value"]
        z_scores = (
            remaining["quote_value"] - values.transform("mean")
        ) / values.transform("std", ddof=0)
        is_outlier = (z_scores.abs() > 4) & (values.transform("nunique") > 1)
        removed.append(
            remaining.assign(round_no=len(removed) + 1, z_score=z_scores)[is_outlier]
        )
        remaining = remaining[~is_outlier]
    actual = quality.iterative_outlier_clipping(spark, awkward_dir).toPandas()
    assert actual["round_no"].max() > 2
    pd.testing.assert_frame_equal(
        *(
            pdf.set_index("quote_id").sort_index()
            for pdf in (actual, pd.concat(removed))
        ),
        check_dtype=False,
    )


def test_approx_return_quantiles_are_within_rank_error(spark, data_dir):
    period_expr = (
        "unnest(['all', year(price_date) || '-Q' || quarter(price_date)]) AS period"
    )
    returns = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT *, {period_expr} FROM returns", data_dir
    )
    groups = returns.groupby(["exchange", "period"])["daily_return"]
    rows = market.approx_return_tails(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for exchange, period, n_returns, *estimates in rows:
        values = groups.get_group((exchange, period))
        assert n_returns == len(values)
        for quantile, estimate in zip([0.01, 0.5, 0.99], estimates):
            tolerance = 0.001 + 1 / n_returns
            assert (values < estimate - 1e-12).mean() <= quantile + tolerance
            assert (values <= estimate + 1e-12).mean() >= quantile - tolerance


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    reference_sql = f"""WITH {INPUT_CTES}
        SELECT p.level, p.member, count(*), count(DISTINCT [source_book]),
            count(DISTINCT ({INSTRUMENT})), count(DISTINCT (source_book, {INSTRUMENT}))
        FROM ({positions_by_level_sql("Total", "business_line", "strategy", "exchange")}) GROUP BY ALL"""
    expected = query_to_pandas(reference_sql, awkward_dir).itertuples(
        index=False, name=None
    )
    actual = positions.approx_distinct_holdings(spark, awkward_dir)
    assert rows_of(actual) == sorted(expected, key=repr)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    book = (F.col("id") % 50_000).cast("string")
    metal = (F.col("id") % 3).cast("string")
    constant_columns = {name: F.lit("x") for name in ("maturity_month", "exchange")}
    positions_df = spark.range(0, 150_000, 1, 1).withColumns(
        {
            "source_book": book,
            "metal": metal,
            "net_volume": F.lit(1),
            "usable": F.lit(True),
        }
        | constant_columns
    )
    counts, counts_with_duplicates = (
        estimate_distinct_counts(df, ["Total"]).first()[3:]
        for df in (positions_df, positions_df.union(positions_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    np.testing.assert_allclose(counts, [50_000, 3, 150_000], rtol=0.03)
