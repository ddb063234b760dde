"""Compare query results against their DuckDB reference queries."""

import re
from importlib import import_module

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ingotrisk.plans.catalog import QUERIES
from ingotrisk.sources.inputs import SCHEMAS

RELATIVE_TOLERANCE = 1e-9

# Floating-point cancellation leaves rounding error in sums near zero, so dollar and tonne columns
# use these absolute tolerances. Ratios use the stricter RATIO_TOLERANCE.
AMOUNT_TOLERANCE = 1e-4
TONNES_TOLERANCE = 1e-7
RATIO_TOLERANCE = 1e-10
AMOUNT_KEYWORDS = {
    "var",
    "pnl",
    "value",
    "exposure",
    "effect",
    "benefit",
    "shortfall",
    "loss",
    "cost",
}
AMOUNT_COLUMNS = {"current_volatility", "difference"}


def get_reference_queries() -> dict[str, str]:
    """Return the DuckDB reference SQL by query name, skipping queries that have none."""
    sql_by_name = {}
    for name, query in QUERIES.items():
        try:
            sql_by_name[name] = getattr(
                import_module(f"{query.__module__}_sql"), name.upper()
            )
        except (ModuleNotFoundError, AttributeError):
            continue
    return sql_by_name


def run_reference_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert _normalized_type_names(actual) == _normalized_type_names(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        matches = _match_mask(
            actual_col, expected_col.cast(actual_col.type), _get_tolerance(name)
        )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows: {rows[0]} != {rows[1]}"
            )


def _match_mask(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual, expected, rtol=RELATIVE_TOLERANCE, atol=tolerance
        )
    return both_null | pc.fill_null(pc.equal(actual, expected), False).to_numpy()


def _get_tolerance(column: str) -> float:
    words = set(column.split("_"))
    if words & AMOUNT_KEYWORDS and "share" not in words or column in AMOUNT_COLUMNS:
        return AMOUNT_TOLERANCE
    return TONNES_TOLERANCE if words & {"tonnes", "volume"} else RATIO_TOLERANCE


def _normalized_type_names(table: pa.Table) -> list[str]:
    """Return the column type names without time zones or list element names."""
    return [
        re.sub(r"\[us.*|\w+: | not null", "", str(dtype))
        for dtype in table.schema.types
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame for use in brute-force checks."""
    return run_reference_query(sql, data_dir).to_pandas()
