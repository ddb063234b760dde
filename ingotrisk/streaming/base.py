"""Base class and shared helpers for streaming feed jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


class FeedJob(ABC):
    """A streaming query that maintains its tables and checkpoint in ``folder``.

    Jobs never drop late messages, so they have no watermark to bound their state. State that
    grows with the feed is therefore kept in tables rather than in Spark's state store.

    Spark replays a micro-batch if the job stopped before finishing it. Every :meth:`apply` is
    idempotent, which gives exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, feed: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.folder}/checkpoint-{type(self).__name__}"
            )
            .foreachBatch(lambda batch, _: self.apply(batch))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(feed).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # A feed with no files triggers no batch, so apply an empty one to create the tables.
            self.apply(self.spark.createDataFrame([], self.transform(feed).schema))
            return self.result()


def is_intraday() -> Column:
    """Return whether a quote is valid and dated the UTC day it was sent, i.e. not a correction."""
    sent_epoch_day = F.floor(F.unix_seconds("sent_at") / _SECONDS_PER_DAY)
    return F.col("valid") & (F.unix_date("price_date") == sent_epoch_day)
