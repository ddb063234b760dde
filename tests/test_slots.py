"""Check that indexed lookup reads scale with the number of keys rather than the table size."""

import pytest
from pyspark.sql import functions as F

from ingotrisk.sources.slots import (
    ROWS_PER_PAGE,
    KEY_HASH_COLUMN,
    sort_by_key_hash,
    collect_probe_hashes,
)
from ingotrisk.sources.tables import VersionedTable
from tests.measuring import (
    largest_task_share,
    create_unoptimised_session,
    get_output_row_counts,
)


@pytest.mark.parametrize(("n_rows", "n_keys"), [(500_000, 50), (12_000_000, 10_000)])
def test_lookup_scans_at_most_about_one_page_per_key(spark, tmp_path, n_rows, n_keys):
    session = create_unoptimised_session(spark)
    step = n_rows // n_keys
    table = VersionedTable(session, str(tmp_path), ["id"], index_by=["id"])
    table.replace(session.range(0, n_rows, 1, 8))
    matched_df = table.matching(session.range(0, n_rows, step), ["id"])
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, n_rows, step)
    )
    assert sum(get_output_row_counts(matched_df, "Scan parquet")) < min(
        1.1 * n_keys * ROWS_PER_PAGE, n_rows / 4
    )


@pytest.mark.parametrize("n_keys", [0, 3, 300, 20_000])
def test_lookup_returns_latest_rows_for_any_key_count(spark, tmp_path, n_keys):
    table = VersionedTable(spark, str(tmp_path), ["id"], index_by=["id"], max_changes=2)
    table.replace(spark.range(100_000).withColumn("v", F.lit(0)))
    for step in (200, 300, 500):
        table.upsert(spark.range(0, 100_000, step).withColumn("v", F.lit(step)))
    keys = range(0, 5 * n_keys, 5)
    matched_df = table.matching(spark.range(keys.start, keys.stop, keys.step), ["id"])
    latest_values = [
        max(step * (key % step == 0) for step in (200, 300, 500)) for key in keys
    ]
    assert sorted(matched_df.collect()) == list(zip(keys, latest_values))


def test_probe_hashes_are_not_collected_when_keys_outnumber_pages(spark):
    assert collect_probe_hashes(spark.range(5000), ["id"], table_bytes=10**6) is None
    assert (
        len(collect_probe_hashes(spark.range(5000), ["id"], table_bytes=10**9)) == 5000
    )


def test_sort_by_key_hash_distributes_hot_key_across_tasks(spark):
    skewed_df = (
        create_unoptimised_session(spark)
        .range(20_000)
        .withColumn("book", F.lit("Prop"))
    )
    assert (
        largest_task_share(sort_by_key_hash(skewed_df, ["book"], ["book", "id"]))
        < 1 / 5
    )


@pytest.mark.parametrize("column", [KEY_HASH_COLUMN, "no_index"])
def test_rejects_outdated_or_missing_index(spark, tmp_path, column):
    spark.range(3).withColumn(column, F.lit(7)).write.parquet(
        f"{tmp_path}/00000001-full-0"
    )
    with pytest.raises(ValueError, match="outdated index"):
        VersionedTable(spark, str(tmp_path), ["id"], index_by=["id"]).matching(
            spark.range(1), ["id"]
        )
