"""Build small DataFrames for tests."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingotrisk.operators.prices import PriceHistory
from ingotrisk.sources.inputs import SCHEMAS

FIRST_DAY = date(2025, 1, 1)
_INSTRUMENT_SCHEMA = "metal string, maturity_month string, exchange string"
PRICES_SCHEMA = f"{_INSTRUMENT_SCHEMA}, price_date date, price double"


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or an input table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, table.collect()), key=repr)


def make_price_history(
    spark: SparkSession, prices_by_metal: dict[str, Sequence[float | None]]
) -> PriceHistory:
    """Build a history of consecutive daily prices with one contract per metal; None marks a gap."""
    rows = [
        (metal, "Dec-2026", "ORVX", FIRST_DAY + timedelta(day_offset), float(price))
        for metal, prices in prices_by_metal.items()
        for day_offset, price in enumerate(prices)
        if price is not None
    ]
    return PriceHistory.from_prices(make_df(spark, PRICES_SCHEMA, rows))


def make_holdings(
    spark: SparkSession, holdings: Iterable[tuple[str | None, str, float]]
) -> DataFrame:
    """Build holdings from (book, metal, signed tonnes), using the :func:`make_price_history` contracts."""
    measures_schema = "net_volume double, gross_volume double, n_positions bigint"
    rows = [
        (book, metal, "Dec-2026", "ORVX", net_volume, abs(net_volume), 1)
        for book, metal, net_volume in holdings
    ]
    return make_df(
        spark, f"source_book string, {_INSTRUMENT_SCHEMA}, {measures_schema}", rows
    )
