"""Export daily prices as date-by-instrument wide tables, in fixed-width column blocks.

With one column per instrument, the table and each of its rows would be as wide as the metal with
the most instruments. Instead, each metal's instruments are numbered in label order and pivoted
block by block. All blocks share one schema, and a label array maps each column to its instrument.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, instrument_label
from ingotrisk.operators.calendar import align_to_calendar
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import lookup
from ingotrisk.session import materialize
from ingotrisk.sources.tables import VersionedTable

BLOCK_KEYS = ("metal", "block_no")
BLOCK_WIDTH = 16


def assign_columns(instruments: DataFrame, width: int) -> DataFrame:
    """Assign each distinct instrument a zero-based ``block_no`` and ``column_no`` in that block.

    Instruments are ranked within a contract month, and months within a metal, so no single task
    has to sort all of a metal's instruments.
    """
    metal_window = Window.partitionBy("metal").orderBy("maturity_month")
    month_window = Window.partitionBy("metal", "maturity_month").orderBy("exchange")
    counts = instruments.groupBy("metal", "maturity_month").count()
    month_offsets = counts.withColumn(
        "first", F.sum("count").over(metal_window) - F.col("count")
    )
    instrument_index = F.col("first") + F.row_number().over(month_window) - 1
    return lookup(instruments, month_offsets, ["metal", "maturity_month"]).select(
        *INSTRUMENT_KEYS,
        F.floor(instrument_index / width).cast("int").alias("block_no"),
        (instrument_index % width).cast("int").alias("column_no"),
    )


def pivot_prices(history: PriceHistory, width: int = BLOCK_WIDTH) -> DataFrame:
    """Pivot prices into ``width`` columns, with one row per block and date that has any price.

    ``instruments`` holds the labels of the columns ``price_0``, ``price_1`` and so on.
    Missing prices and the unused columns of a metal's last block are null.
    """
    if width < 1:
        raise ValueError("a block needs at least one column")
    entries = materialize(history.entries().filter(F.size("quoted") > 0))
    assigned = lookup(
        entries,
        assign_columns(entries.select(*INSTRUMENT_KEYS), width),
        INSTRUMENT_KEYS,
    )
    # Transpose each block within a single row, so no task holds a table of all its cells.
    blocks = assigned.groupBy(*BLOCK_KEYS).agg(
        F.sort_array(F.collect_list(instrument_label())).alias("instruments"),
        F.sort_array(F.collect_list(F.struct("column_no", "quoted")))["quoted"].alias(
            "columns"
        ),
    )
    dates = F.sort_array(F.array_distinct(F.flatten("columns")["day"]))
    price_cols = {
        f"price_{i}": F.coalesce(F.get("columns", i), F.array()) for i in range(width)
    }
    return (
        blocks.withColumn("price_date", dates)
        .withColumn(
            "columns",
            F.transform(
                "columns", lambda quotes: align_to_calendar(quotes, F.col("price_date"))
            ),
        )
        .withColumns(price_cols)
        .select(
            *BLOCK_KEYS,
            "instruments",
            F.inline(F.arrays_zip("price_date", *price_cols)),
        )
        .select(*BLOCK_KEYS, "price_date", "instruments", *price_cols)
    )


class MatrixExport:
    """Store the output of :func:`pivot_prices` under ``folder``, sorted by metal."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, f"{folder}/price_matrix", sort_by="metal")

    def write(self, history: PriceHistory, width: int = BLOCK_WIDTH) -> DataFrame:
        """Overwrite the export with the prices in ``history`` and return the written blocks."""
        self.table.replace(pivot_prices(history, width))
        return self.table.read()

    def sheet(self, metal: str, block_nos: Sequence[int] = (0,)) -> DataFrame:
        """Return a metal's selected blocks as ``price_date`` plus one column per instrument."""
        block_filter = (F.col("metal") == metal) & F.col("block_no").isin(*block_nos)
        cells = _unpivot_blocks(self.table.read().filter(block_filter))
        return cells.groupBy("price_date").pivot("instrument").agg(F.max("price"))

    def cells(self) -> DataFrame:
        """Unpivot the export to long format: one ``instrument, price_date, price`` row per price."""
        return _unpivot_blocks(self.table.read())


def _unpivot_blocks(blocks: DataFrame) -> DataFrame:
    prices = F.array(*blocks.drop(*BLOCK_KEYS, "price_date", "instruments").columns)
    cell = F.inline(F.arrays_zip("instruments", prices)).alias("instrument", "price")
    cells = blocks.select("price_date", cell).filter(F.col("price").isNotNull())
    return cells.select("instrument", "price_date", "price")
