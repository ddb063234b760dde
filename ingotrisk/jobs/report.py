"""The daily VaR job, from ingestion to published report, and the VaR history backfill."""

import logging
import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingotrisk.jobs.landing import LANDED, LandingZone, observe_row_count
from ingotrisk.operators.analysis import checked_var, add_report_labels
from ingotrisk.operators.calendar import (
    get_period_end_dates,
    date_literal,
    add_day_numbers,
)
from ingotrisk.operators.cleaning import prepare_lots, prepare_quotes
from ingotrisk.operators.historical import historical_var
from ingotrisk.operators.holdings import PORTFOLIO_KEYS
from ingotrisk.operators.long_history import (
    revalue_full_history,
    slice_valuations_as_of,
)
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.session import materialize, run_concurrently
from ingotrisk.settings import CONFIDENCE, LOOKBACK_DAYS, VarSettings
from ingotrisk.sources.csv_files import format_options
from ingotrisk.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Types of the report's non-string columns, needed when reading it from CSV.
_REPORT_METRIC_TYPES = {"var": "double", "n_obs": "bigint", "n_outliers": "bigint"}


def run_var_report(
    position_records: DataFrame,
    price_records: DataFrame,
    output_dir: str,
    settings: VarSettings = VarSettings(),
    report_format: str = "parquet",
) -> DataFrame:
    """Land and clean positions and prices, compute VaR, then publish and return the report.

    Rejected, landed and cleaned row counts are logged and stored in ``row_counts``. They are
    observed while the rows are written and cleaned, so they need no extra table scan.
    Every table is fully overwritten, so an interrupted job can simply be rerun.
    """
    spark = position_records.sparkSession
    landing = LandingZone(spark, output_dir)
    load_counts = landing.land(position_records, price_records)
    raw_positions, get_read_count = observe_row_count(
        landing.positions.read(), load_counts["raw_positions"][LANDED]
    )
    positions = prepare_lots(raw_positions, settings.levels)
    run = checked_var(positions, prepare_quotes(landing.prices.read()), settings)
    report = add_report_labels(run.results).withColumn(
        "n_outliers", F.lit(run.n_outliers).cast("long")
    )
    cleaned_counts = {"raw_positions": get_read_count(), "raw_prices": run.n_quotes}
    published, _ = run_concurrently(
        spark,
        lambda: publish_report(report, output_dir, report_format),
        lambda: landing.report_row_counts(load_counts, cleaned_counts),
    )
    return published


def publish_report(
    report: DataFrame, output_dir: str, report_format: str = "parquet"
) -> DataFrame:
    """Overwrite the report as Parquet or CSV, partitioned by section, and read it back."""
    table = get_report_table(report.sparkSession, output_dir, report_format)
    table.replace(report)
    log.info("Published the VaR report to %s", table.current_folders()[0])
    return table.read()


def read_report(
    spark: SparkSession, output_dir: str, report_format: str = "parquet"
) -> DataFrame:
    """Read the latest report in ``output_dir``, excluding any sections of earlier versions."""
    table = get_report_table(spark, output_dir, report_format)
    column_defs = [
        f"{name} {_REPORT_METRIC_TYPES.get(name, 'string')}"
        for name in table.read().columns
    ]
    table.schema = StructType.fromDDL(", ".join(column_defs))
    return table.read()


def report_request_problems(problems: DataFrame, output_dir: str) -> None:
    """Write request problems to the ``request_problems`` table and log a warning for each."""
    table = VersionedTable(problems.sparkSession, f"{output_dir}/request_problems")
    table.replace(problems)
    for request_id, problem in table.read().toLocalIterator():
        log.warning("Request %d %s", request_id, problem)


def backfill_var_history(
    holdings: DataFrame,
    history: PriceHistory,
    output_dir: str,
    *,
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
    period: str = "month",
    redo: Collection[date] = (),
    dates_per_write: int = 12,
    max_writes: int = 4,
) -> DataFrame:
    """Backfill the historical VaR of level holdings as of each period's last quoted date.

    Dates already in the table are skipped unless listed in ``redo``, so an interrupted run resumes
    where it stopped. Dates are written oldest first in batches of ``dates_per_write``, or larger
    batches if needed to stay within ``max_writes``. They are never collected to the driver, so
    their number is unbounded. Portfolios are valued once, and each date's lookback window is
    sliced from those valuations.
    """
    spark = holdings.sparkSession
    table = VersionedTable(spark, f"{output_dir}/var_history", key=["as_of_date"])
    pending_dates = get_period_end_dates(history.calendar.rows(spark), period)
    if table.exists():
        completed = table.read().filter(
            ~F.col("as_of_date").isin(*map(date_literal, redo))
        )
        pending_dates = pending_dates.subtract(
            completed.select("as_of_date").distinct()
        )
    pending_dates = materialize(add_day_numbers(pending_dates))
    n_pending = pending_dates.count()
    log.info("Backfilling %d dates", n_pending)
    if n_pending or not table.exists():
        valuations = materialize(
            revalue_full_history(holdings, history, PORTFOLIO_KEYS)
        )
        batch_size = max(dates_per_write, math.ceil(n_pending / max_writes))
        for start in range(0, max(n_pending, 1), batch_size):
            batch_dates = pending_dates.filter(
                F.col("day_no").between(start, start + batch_size - 1)
            )
            windows = slice_valuations_as_of(
                valuations, batch_dates, PORTFOLIO_KEYS, lookback_days
            )
            table.upsert(
                historical_var(windows, ["as_of_date", *PORTFOLIO_KEYS], confidence)
            )
    return table.read()


def get_report_table(
    spark: SparkSession, output_dir: str, report_format: str
) -> VersionedTable:
    """Return the versioned report table under ``output_dir``."""
    return VersionedTable(
        spark,
        f"{output_dir}/var_report",
        partition_by="section",
        file_format=report_format,
        options=format_options(report_format),
    )
