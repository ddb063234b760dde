"""Aggregations over array columns that hold one time series per row."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dates summed per aggregate row: enough to amortize the hash lookup, and few enough to stay
# within the limits of whole-stage code generation.
_BLOCK_SIZE = 32


def sum_series(
    df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    weight: Column | float = 1.0,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the weighted element-wise sum of the aligned arrays in ``series_col`` per key.

    Elements follow SQL semantics: nulls are skipped, an index with no values is null, and NaN
    propagates. ``totals`` defines additional named aggregates over each key's rows.

    The arrays are split into blocks of plain ``sum`` columns, so every task partially aggregates
    its rows before the shuffle and a hot key costs no more per row than any other key.
    """
    totals = {"_length": F.max("_length"), **(totals or {})}
    last_index = F.greatest(F.col("_length") - 1, F.lit(0))
    blocks = df.withColumns(
        {
            "_weight": F.lit(weight),
            "_length": F.coalesce(F.array_size(series_col), F.lit(0)),
        }
    ).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), last_index, F.lit(_BLOCK_SIZE)))
    )
    sums_sql = ", ".join(
        f"sum(_weight * get({series_col}, _offset + {i}))" for i in range(_BLOCK_SIZE)
    )
    block_sums = blocks.groupBy(*keys, "_offset").agg(
        F.expr(f"array({sums_sql})").alias("sums"),
        *[total.alias(name) for name, total in totals.items()],
    )
    full_series = F.flatten(
        F.sort_array(F.collect_list(F.struct("_offset", "sums")))["sums"]
    )
    # Every row, even one without a series, is in the first block, so the totals are read from it.
    return (
        block_sums.groupBy(*keys)
        .agg(
            full_series.alias(series_col),
            *[F.min_by(name, "_offset").alias(name) for name in totals],
        )
        .withColumn(series_col, F.slice(series_col, 1, F.col("_length")))
        .drop("_length")
    )


def compute_gram_matrices(
    df: DataFrame, keys: Sequence[str], series_col: str, weight: Column | float = 1.0
) -> DataFrame:
    """Sum each series' weighted outer product with itself per key, flattened as ``gram``.

    The result is a dates-by-dates matrix regardless of a key's row count. Tasks compute partial
    matrices, which are then summed. Intended for a few large groups with string keys.
    """

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = (
                batch.groupby(list(keys), dropna=False, sort=False)
                if keys
                else [((), batch)]
            )
            for _, group in groups:
                matrix = np.stack(group[series_col])
                gram = (matrix.T * group["weight"].to_numpy()) @ matrix
                yield group[list(keys)].head(1).assign(gram=[gram.ravel()])

    input_df = df.select(*keys, series_col, F.lit(weight).alias("weight"))
    if keys:
        input_df = input_df.sortWithinPartitions(*keys)
    schema = ", ".join([*(f"{key} string" for key in keys), "gram array<double>"])
    return sum_series(input_df.mapInPandas(compute_partial_grams, schema), keys, "gram")
