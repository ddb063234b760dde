"""Position and price stores, kept up to date by incremental merges.

Merges are atomic and idempotent, and write only the rows that change.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.parsing import clean_text
from ingotrisk.operators import changes
from ingotrisk.operators.changes import POSITION_KEY
from ingotrisk.operators.cleaning import POSITION_TYPES, prepare_positions
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.prices import PRICE_KEY
from ingotrisk.session import cached, materialize
from ingotrisk.sources import deliveries
from ingotrisk.sources.csv_files import union_books
from ingotrisk.sources.tables import VersionedTable


class PriceStore:
    """Daily prices, each with its merge ``outcome``: kept, updated or inserted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, f"{folder}/daily_prices", PRICE_KEY, sort_by="price_date"
        )

    def open_with(self, prices: DataFrame) -> None:
        """Initialize the table with these daily prices, unless it is already initialized."""
        self.table.open_with(
            changes.opening_prices(prices).withColumn("outcome", F.lit("kept"))
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert quote messages and return the latest one for each instrument and date."""
        incoming = materialize(changes.price_changes(updates))
        stored = self.table.matching(incoming, PRICE_KEY)
        in_initial_load = F.col("replaces.outcome").isin("kept", "updated")
        self.table.upsert(
            changes.newer_than_stored(incoming, stored, PRICE_KEY)
            .withColumn(
                "outcome", F.when(in_initial_load, "updated").otherwise("inserted")
            )
            .drop("replaces")
        )
        return incoming

    def read(self) -> DataFrame:
        """Return the current prices, each with the id of the message that set it, if any."""
        return self.table.read().select(*PRICE_KEY, "price", "outcome", "update_id")


class PositionStore:
    """Raw positions keyed by ``position_id`` and updated from the position feed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, f"{folder}/positions", POSITION_KEY, index_by=POSITION_KEY
        )

    def open_with(self, raw_positions: DataFrame) -> None:
        """Initialize the table with this snapshot, unless it is already initialized."""
        self.table.open_with(changes.opening_positions(raw_positions))

    def merge(
        self,
        updates: DataFrame,
        before_write: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge position messages into the table.

        ``before_write`` is called with the changes to apply, each with the row it ``replaces``.
        If the job stops before they are written, it receives the same changes on retry.
        """
        incoming = materialize(changes.position_changes(updates))
        stored = self.table.matching(incoming, POSITION_KEY)
        upserts = changes.newer_than_stored(incoming, stored, POSITION_KEY)
        if before_write:
            upserts = materialize(upserts)
            before_write(upserts)
        self.table.upsert(upserts.drop("replaces"))

    def read(self) -> DataFrame:
        """Return the open positions, each with the message that set it, if any."""
        return changes.open_positions(self.table.read())


class BookStore:
    """Raw positions keyed by book; a book is fully overwritten whenever it delivers files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, f"{folder}/books", BOOK_KEYS, has_hot_keys=True
        )
        self.rejected = VersionedTable(spark, f"{folder}/book_rejects", ["file_id"])

    def open_with(self, raw_positions: DataFrame) -> None:
        """Initialize the table with this snapshot, unless it is already initialized."""
        self.table.open_with(_normalize_book_rows(raw_positions))

    def replace_books(self, files: DataFrame) -> None:
        """Overwrite each book that delivered a file, even an empty one, with its files' records."""
        # Add a marker row per book, so a delivery with no records still replaces the stored rows.
        markers = _distinct_books(files).withColumn("is_position", F.lit(False))
        with cached(
            deliveries.read_records(files, deliveries.POSITION_HEADERS)
        ) as records:
            self.rejected.insert_new(deliveries.rejected(records))
            self.table.upsert(
                union_books(
                    [_normalize_book_rows(deliveries.accepted(records)), markers]
                )
            )

    def read(self) -> DataFrame:
        """Return the current positions of all books."""
        return self.table.read().filter("is_position").drop("is_position")


def summarize_refresh(
    before: DataFrame, files: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each book's refresh outcome (kept, replaced or added), row counts and gross volume."""
    usable_tonnes = F.when(F.col("usable"), F.abs("net_volume"))
    flagged_dfs = [
        _normalize_book_rows(before).select(*BOOK_KEYS, F.lit(True).alias("is_before")),
        _distinct_books(files).withColumn("has_sent", F.lit(True)),
        prepare_positions(after).select(
            *BOOK_KEYS, F.lit(True).alias("is_after"), usable_tonnes.alias("tonnes")
        ),
    ]
    outcome = (
        F.when(F.count("has_sent") == 0, "kept")
        .when(F.count("is_before") > 0, "replaced")
        .otherwise("added")
    )
    return (
        union_books(flagged_dfs)
        .groupBy(*BOOK_KEYS)
        .agg(
            outcome.alias("outcome"),
            F.count("is_before").alias("n_before"),
            F.count("is_after").alias("n_after"),
            F.count("tonnes").alias("n_usable"),
            F.coalesce(F.sum("tonnes"), F.lit(0.0)).alias("gross_volume"),
        )
    )


def _distinct_books(df: DataFrame) -> DataFrame:
    return df.select(clean_text(F.col("source_book")).alias("source_book")).distinct()


def _normalize_book_rows(positions: DataFrame) -> DataFrame:
    """Trim book names and keep the lineage ids, filling in any missing id column with nulls."""
    lineage_cols = [
        (
            F.col(name)
            if name in positions.columns
            else F.lit(None).cast("long").alias(name)
        )
        for name in ("position_id", "file_id")
    ]
    return positions.select(*lineage_cols, *POSITION_TYPES).withColumns(
        {"source_book": clean_text(F.col("source_book")), "is_position": F.lit(True)}
    )
