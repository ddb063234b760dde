"""Mark positions to market repeatedly without shuffling them.

Positions are by far the largest table and are marked whenever prices change. They are therefore
cleaned and bucketed by instrument once, and prices are stored with the same bucketing. Every
marking method is then a bucketed join, regardless of the number of instruments.
"""

from __future__ import annotations

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.calendar import date_literal
from ingotrisk.operators.cleaning import prepare_positions, prepare_quotes
from ingotrisk.operators.marking import get_latest_quotes
from ingotrisk.operators.prices import aggregate_quotes_by_day
from ingotrisk.operators.relational import SALT_COLUMN
from ingotrisk.session import create_local_df, run_concurrently
from ingotrisk.sources.buckets import BucketLayout
from ingotrisk.sources.inputs import read_quotes, spread
from ingotrisk.sources.ledger import IngestionLedger, UpdateCallback
from ingotrisk.sources.tables import VersionedTable

_MANIFEST_SCHEMA = (
    "n_buckets int, hot map<int, array<bigint>>, positions string, prices string"
)


class _Manifest(NamedTuple):
    buckets: BucketLayout
    positions: str
    prices: str


class MarkingStore:
    """Bucketed position and price tables stored under ``base_dir``.

    ``n_buckets`` takes effect when positions are loaded and defaults to the session's number of
    shuffle partitions. A load is committed only after all of its tables have been written.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, n_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = f"{base_dir}/marking"
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.contents = VersionedTable(spark, f"{self.folder}/contents")

    def sync(self, data_dir: str) -> MarkingStore:
        """Sync with the raw tables. Positions are not read if only quotes have changed."""

        def sync_table(name: str, on_update: UpdateCallback) -> bool:
            return IngestionLedger(self.spark, f"{self.folder}/{name}").catch_up(
                data_dir, name, on_update
            )

        def sync_positions(quotes: DataFrame) -> bool:
            def load_positions(raw_df: DataFrame) -> None:
                self.load(prepare_positions(spread(raw_df)), quotes)

            return sync_table("raw_positions", load_positions)

        def load_quotes(raw_df: DataFrame) -> None:
            quotes = prepare_quotes(spread(raw_df))
            if not sync_positions(quotes):
                self.reprice(quotes)

        if not sync_table("raw_prices", load_quotes):
            sync_positions(read_quotes(self.spark, data_dir))
        return self

    def load(self, positions: DataFrame, quotes: DataFrame) -> None:
        """Write cleaned positions, including unusable ones, and prices from cleaned quotes."""
        layout = BucketLayout.fit(positions, INSTRUMENT_KEYS, self.n_buckets)
        positions_path = self._new("positions")
        _, prices_path = run_concurrently(
            self.spark,
            lambda: layout.write_rows(positions, positions_path),
            lambda: self._write_prices(layout, quotes),
        )
        self._commit(_Manifest(layout, positions_path, prices_path))

    def reprice(self, quotes: DataFrame) -> None:
        """Rebuild the stored prices from cleaned quotes, leaving the positions unchanged."""
        manifest = self._stored()
        self._commit(
            manifest._replace(prices=self._write_prices(manifest.buckets, quotes))
        )

    def mark_latest(self, as_of: date | None = None) -> DataFrame:
        """Bucketed equivalent of ``marking.mark_latest``, using quotes up to ``as_of`` if set."""
        layout, positions, daily_prices = self._open("days")
        return layout.lookup(
            positions, _get_latest_prices(layout, daily_prices, as_of)
        ).drop(SALT_COLUMN)

    def mark_on_date(self, price_date: date) -> DataFrame:
        """Bucketed equivalent of ``marking.mark_on_date``."""
        layout, positions, daily_prices = self._open("days")
        prices_on_date = daily_prices.filter(
            F.col("price_date") == date_literal(price_date)
        )
        return layout.lookup(positions, prices_on_date).drop(SALT_COLUMN)

    def mark_exact_maturity(self) -> DataFrame:
        """Bucketed equivalent of ``marking.mark_exact_maturity``."""
        layout, positions, latest_quotes = self._open("newest")
        return layout.lookup(positions, latest_quotes, ["maturity"]).drop(SALT_COLUMN)

    def mark_with(self, marks: DataFrame) -> DataFrame:
        """Join custom marks to the positions on the instrument key. Only ``marks`` is shuffled."""
        layout, positions_path, _ = self._stored()
        return layout.lookup(layout.read(self.spark, positions_path), marks).drop(
            SALT_COLUMN
        )

    def mark_moves(self, since: date) -> DataFrame:
        """Add each position's latest ``price``, its ``opening_price`` as of ``since``, and the
        ``pnl`` between the two. ``pnl`` is null if either price or the volume is null.
        """
        layout, positions, daily_prices = self._open("days")
        opening_prices = _get_latest_prices(layout, daily_prices, since).drop(
            "price_date"
        )
        with_opening = layout.lookup(
            positions, opening_prices.withColumnRenamed("price", "opening_price")
        )
        pnl = F.col("net_volume") * (F.col("price") - F.col("opening_price"))
        return (
            layout.lookup(with_opening, _get_latest_prices(layout, daily_prices))
            .withColumn("pnl", pnl)
            .drop(SALT_COLUMN)
        )

    def _write_prices(self, layout: BucketLayout, quotes: DataFrame) -> str:
        path = self._new("prices")
        daily_prices = aggregate_quotes_by_day(quotes)[
            [*INSTRUMENT_KEYS, "price", "price_date"]
        ]
        run_concurrently(
            self.spark,
            lambda: layout.write_entries(daily_prices, f"{path}/days"),
            lambda: layout.write_entries(get_latest_quotes(quotes), f"{path}/newest"),
        )
        return path

    def _new(self, name: str) -> str:
        return f"{self.folder}/{name}/{self.contents.version() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, manifest: _Manifest) -> None:
        row = manifest.buckets.n_buckets, dict(manifest.buckets.hot), *manifest[1:]
        self.contents.replace(create_local_df(self.spark, _MANIFEST_SCHEMA, [row]))

    def _stored(self) -> _Manifest:
        n_buckets, hot_keys, *paths = self.contents.read().first()
        return _Manifest(BucketLayout(INSTRUMENT_KEYS, n_buckets, hot_keys), *paths)

    def _open(self, name: str) -> tuple[BucketLayout, DataFrame, DataFrame]:
        layout, positions_path, prices_path = self._stored()
        return layout, *(
            layout.read(self.spark, path)
            for path in (positions_path, f"{prices_path}/{name}")
        )


def _get_latest_prices(
    layout: BucketLayout, daily_prices: DataFrame, as_of: date | None = None
) -> DataFrame:
    prices_as_of = (
        daily_prices.filter(F.col("price_date") <= date_literal(as_of))
        if as_of
        else daily_prices
    )
    date_if_priced = F.when(F.col("price").isNotNull(), F.col("price_date"))
    return prices_as_of.groupBy(*layout.columns).agg(
        F.max_by("price", date_if_priced).alias("price"),
        F.max("price_date").alias("price_date"),
    )
