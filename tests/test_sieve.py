"""Tests for the Bloom filter that drops quotes with no matching holding before the shuffle."""

import pytest
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators import panel
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.plans import parametric
from ingotrisk.plans.common_sql import INPUT_CTES
from ingotrisk.sources.inputs import read_holdings, read_prices
from ingotrisk.sources.tables import VersionedTable
from tests.building import make_df, rows_of
from tests.comparing import assert_same_table, query_to_pandas
from tests.measuring import create_unoptimised_session, get_shuffle_row_counts


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(10**6, 0.01), (10_000, 0.3), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_others):
    keys_df = spark.range(0, 200_000, 10).selectExpr(
        "int(id) AS a", "string(id % 7) AS b"
    )
    bloom_filter = BloomFilter.of(keys_df, ["a", "b"], max_bytes=max_bytes)
    filtered_df = bloom_filter.sift(
        spark.range(200_000).selectExpr("id AS a", "string(id % 7) AS b")
    )
    n_true_positives, n_positives = filtered_df.agg(
        F.count_if(F.col("a") % 10 == 0), F.count("*")
    ).first()
    assert (
        n_true_positives == 20_000
        and n_positives - n_true_positives <= most_others * 180_000
    )
    assert 8 * bloom_filter.n_words <= max(max_bytes, 8)


def test_bloom_filter_matches_null_keys_and_drops_all_rows_when_empty(spark):
    df = make_df(spark, "k string", [(None,), ("a",), ("a",), ("b",)])
    assert rows_of(
        BloomFilter.of(df.where("k IS DISTINCT FROM 'b'"), ["k"]).sift(df)
    ) == [
        ("a",),
        ("a",),
        (None,),
    ]
    assert BloomFilter.of(df.limit(0), ["k"]).sift(df).isEmpty()


def test_prices_without_holdings_are_filtered_before_shuffle(spark, sample_dir):
    session = create_unoptimised_session(spark)
    holdings = read_holdings(session, sample_dir)
    all_prices = read_prices(session, sample_dir)
    baseline_df = panel.explode_prices(
        panel.join_holding_prices(holdings, all_prices), ["metal"]
    )
    filtered_df = parametric.held_quotes(session, sample_dir)
    assert_same_table(filtered_df.toArrow(), baseline_df.toArrow())

    held_count_sql = f"SELECT count(*) FROM prices SEMI JOIN usable USING ({', '.join(INSTRUMENT_KEYS)})"
    counts_sql = f"SELECT ({held_count_sql}), count(*), (SELECT count(*) FROM quotes) FROM prices"
    n_held, n_prices, n_quotes = query_to_pandas(
        f"WITH {INPUT_CTES} {counts_sql}", sample_dir
    ).iloc[0]
    # Ignore the initial repartition across cores, which only happens for small tables.
    max_shuffle_before, max_shuffle_after = (
        max({*get_shuffle_row_counts(df)} - {n_quotes})
        for df in (baseline_df, filtered_df)
    )
    assert n_held < 0.7 * n_prices and max_shuffle_before >= n_prices
    assert n_held <= max_shuffle_after < 1.03 * n_held


def test_multi_key_lookup_avoids_full_table_shuffle(spark, tmp_path):
    session = create_unoptimised_session(spark)
    table = VersionedTable(session, str(tmp_path), ["id"])
    table.replace(session.range(50_000).withColumn("v", F.lit(1)))
    table.upsert(session.range(50, 150).withColumn("v", F.lit(2)))
    matched_df = table.matching(session.range(100), ["id"])
    assert sorted(matched_df.collect()) == [(n, 1 + (n >= 50)) for n in range(100)]
    assert sum(get_shuffle_row_counts(matched_df)) < 2000
