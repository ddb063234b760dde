"""Streaming jobs for prices: daily prices from files, latest quotes, hourly bars and outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators import outliers
from ingotrisk.operators.changes import MESSAGE_ORDER
from ingotrisk.operators.cleaning import prepare_quotes
from ingotrisk.operators.prices import PRICE_KEY, select_valid_quotes
from ingotrisk.operators.relational import get_top_row_per_key, select_where
from ingotrisk.session import cached, materialize
from ingotrisk.sources import deliveries
from ingotrisk.sources.tables import VersionedTable
from ingotrisk.streaming.base import SECONDS_PER_HOUR, FeedJob, is_intraday


class PriceFiles(FeedJob):
    """Incrementally update daily prices from a stream of price files.

    Each file's partial aggregates are stored once, keyed by ``file_id``. Prices affected by a batch
    are recomputed from those aggregates, so no file is double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.parts = VersionedTable(
            spark, f"{folder}/file_parts", ["file_id"], sort_by="price_date"
        )
        self.prices = VersionedTable(
            spark, f"{folder}/file_prices", PRICE_KEY, sort_by="price_date"
        )
        self.rejected = VersionedTable(spark, f"{folder}/file_rejects", ["file_id"])

    def apply(self, batch: DataFrame) -> None:
        with cached(
            deliveries.read_records(batch, deliveries.PRICE_HEADERS)
        ) as records:
            self.rejected.insert_new(deliveries.rejected(records))
            quotes = prepare_quotes(deliveries.accepted(records))
            partial_aggregates = materialize(
                select_valid_quotes(quotes, "file_id", "received_at", "mt_quote")
                .groupBy(*PRICE_KEY, "file_id", "received_at")
                .agg(
                    F.sum("mt_quote").alias("quote_sum"), F.count("*").alias("n_quotes")
                )
            )
        self.parts.insert_new(partial_aggregates)
        self.prices.upsert(
            self.parts.matching(partial_aggregates, PRICE_KEY)
            .groupBy(*PRICE_KEY)
            .agg(
                (F.sum("quote_sum") / F.sum("n_quotes")).alias("price"),
                F.sum("n_quotes").alias("n_quotes"),
                F.count("*").alias("n_files"),
                F.max("received_at").alias("last_received"),
            )
        )

    def result(self) -> DataFrame:
        return self.prices.read()


class LatestQuotes(FeedJob):
    """Maintain each instrument's latest quote, ordered by price date and then by send order.

    Spark keeps one state row per instrument and emits only the rows updated by a batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = VersionedTable(spark, f"{folder}/latest_quotes", INSTRUMENT_KEYS)

    def transform(self, feed: DataFrame) -> DataFrame:
        price = F.col("mt_quote").alias("price")
        quotes = select_valid_quotes(prepare_quotes(feed), price, *MESSAGE_ORDER)
        return get_top_row_per_key(
            quotes, INSTRUMENT_KEYS, ["price_date", *MESSAGE_ORDER]
        )

    def apply(self, batch: DataFrame) -> None:
        self.latest.upsert(batch)

    def result(self) -> DataFrame:
        return self.latest.read().select(
            *INSTRUMENT_KEYS, "price", "price_date", *MESSAGE_ORDER
        )


class PriceBars(FeedJob):
    """Maintain OHLC bars per instrument and UTC hour, routing late messages to a separate table.

    Lateness is based on each message's delay rather than a watermark, so results are independent
    of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bar_seconds: int = SECONDS_PER_HOUR,
        max_delay_seconds: int = 2 * SECONDS_PER_HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self.bar_seconds = bar_seconds
        self.max_delay_seconds = max_delay_seconds
        self.ticks = VersionedTable(
            spark, f"{folder}/bar_quotes", ["update_id"], sort_by="bar_start"
        )
        self.late = VersionedTable(
            spark, f"{folder}/late_quotes", ["update_id"], sort_by="sent_at"
        )
        self.bars = VersionedTable(
            spark, f"{folder}/price_bars", [*INSTRUMENT_KEYS, "bar_start"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        bar_index = F.floor(F.unix_seconds("sent_at") / self.bar_seconds)
        return select_where(
            prepare_quotes(feed),
            is_intraday(),
            *INSTRUMENT_KEYS,
            *MESSAGE_ORDER,
            "received_at",
            F.col("mt_quote").alias("price"),
            F.timestamp_seconds(bar_index * self.bar_seconds).alias("bar_start"),
        )

    def apply(self, batch: DataFrame) -> None:
        messages = materialize(batch.distinct())
        delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
        is_late = delay_micros > self.max_delay_seconds * 1_000_000
        on_time_messages = messages.filter(~is_late)
        self.late.insert_new(messages.filter(is_late))
        self.ticks.insert_new(on_time_messages)
        self.bars.upsert(
            self.ticks.matching(on_time_messages, self.bars.key)
            .groupBy(*self.bars.key)
            .agg(
                F.min_by("price", F.struct(*MESSAGE_ORDER)).alias("open_price"),
                F.max("price").alias("high_price"),
                F.min("price").alias("low_price"),
                F.max_by("price", F.struct(*MESSAGE_ORDER)).alias("close_price"),
                F.count("*").alias("n_quotes"),
            )
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class OutlierAlerts(FeedJob):
    """Emit one alert per quote message whose absolute z-score exceeds the threshold.

    Each instrument's historical moments are persisted on the first run and stay fixed across
    batches and restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        historical_quotes: DataFrame,
        threshold: float = outliers.Z_SCORE_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", ["update_id"], sort_by="sent_at"
        )
        self.moments = VersionedTable(
            spark, f"{folder}/quote_moments", index_by=["instrument"]
        )
        self.moments.open_with(outliers.compute_group_moments(historical_quotes))

    def transform(self, feed: DataFrame) -> DataFrame:
        is_scorable = F.col("instrument").isNotNull() & F.col("quote_value").isNotNull()
        columns = ["update_id", "instrument", "sent_at", "quote_value"]
        return select_where(prepare_quotes(feed), is_scorable, *columns)

    def apply(self, batch: DataFrame) -> None:
        quotes = materialize(batch)
        scored_quotes = outliers.score_quotes(
            quotes, self.moments.matching(quotes, ["instrument"])
        )
        alerts = scored_quotes.filter(F.abs("z_score") > self.threshold).distinct()
        self.alerts.insert_new(materialize(alerts))

    def result(self) -> DataFrame:
        return self.alerts.read()
