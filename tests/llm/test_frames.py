"""Tests for the DataFrame helpers shared by multiple operators."""

from collections import Counter

from pyspark.sql import functions as F

from ingotrisk.llm.frames import repeat_rows
from tests.building import make_df


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {
        "none": 0,
        "one": 1,
        "full": 4096,
        "over": 4097,
        "crowd": 300_001,
        None: 2,
    }
    repeated_df = repeat_rows(
        make_df(spark, "name string, times long", repeat_counts.items()), "times"
    )
    partition_counts = (
        repeated_df.groupBy("name", F.spark_partition_id()).count().collect()
    )
    actual_counts = sum(
        (Counter({name: n}) for name, _, n in partition_counts), Counter()
    )
    assert repeated_df.columns == ["name"] and actual_counts == Counter(repeat_counts)
    assert max(n for _, _, n in partition_counts) < repeat_counts["crowd"] / 3
