"""Test that queries recompute identical results after executor loss."""

from concurrent.futures import wait
from functools import partial

import pytest

from ingotrisk.llm import queries
from ingotrisk.llm.prefix_trie import PrefixTrie
from ingotrisk.session import run_concurrently
from tests.building import rows_of
from tests.conftest import STARTUP_FUTURE_KEY


def conversation_nodes(spark, data_dir):
    return PrefixTrie.build(
        queries.read_table(spark, data_dir, "conversations")
    ).nodes()


# The remaining queries are map-only and store no data on executors.
SHUFFLING_QUERIES = [
    queries.url_verdicts,
    queries.simhash_groups,
    queries.token_file_contents,
    queries.embedding_groups,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.centroid_clusters,
    conversation_nodes,
]


@pytest.fixture
def lose_executors(request, spark):
    """Wait for other tests, then return a function to drop all shuffle output and cached blocks."""
    wait(
        [
            test.stash[STARTUP_FUTURE_KEY]
            for test in request.session.items
            if STARTUP_FUTURE_KEY in test.stash
        ]
    )
    jsc = spark.sparkContext._jsc

    def simulate_executor_loss() -> None:
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    return simulate_executor_loss


def test_executor_loss_recomputes_upstream_stages(spark, lose_executors):
    n_runs = spark.sparkContext.accumulator(0)

    def count_runs(batches):
        n_runs.add(1)
        yield from batches

    df = spark.range(0, 10, 1, 1).mapInArrow(count_runs, "id long").repartition(2, "id")
    assert rows_of(df) == rows_of(df) and n_runs.value == 1
    lose_executors()
    assert len(rows_of(df)) == 10 and n_runs.value == 2


def test_results_are_unchanged_after_executor_loss(spark, sample_dir, lose_executors):
    dfs = run_concurrently(
        spark, *(partial(query, spark, sample_dir) for query in SHUFFLING_QUERIES)
    )
    collectors = [partial(rows_of, df) for df in dfs]
    baseline = run_concurrently(spark, *collectors)
    lose_executors()
    assert all(baseline) and run_concurrently(spark, *collectors) == baseline
