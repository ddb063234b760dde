"""Check query results against DuckDB reference SQL and query plans for scalability."""

import pytest

from ingotrisk.plans.catalog import QUERIES
from ingotrisk.session import materialize_all
from tests.comparing import (
    assert_same_table,
    run_reference_query,
    get_reference_queries,
)
from tests.watching import watch

STATEMENTS = get_reference_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_has_scalable_plans(spark, awkward_dir, name):
    with watch(spark) as run:
        QUERIES[name](spark, awkward_dir).collect()
    run.assert_plans_scale()


def test_detects_cross_join_before_checkpoint(spark):
    with watch(spark) as run:
        [pairs] = materialize_all(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )
        pairs.collect()
    with pytest.raises(AssertionError, match="Cross"):
        run.assert_plans_scale()


@pytest.mark.parametrize("name", ["mark_latest_exact_maturity", "zscore_outliers"])
def test_query_matches_reference_with_broadcast_disabled(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = QUERIES[name](session, awkward_dir)
    assert_same_table(
        result.toArrow(), run_reference_query(STATEMENTS[name], awkward_dir)
    )
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
