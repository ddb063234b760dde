"""End-to-end runs, and queries that use both VaR methods."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.jobs import report
from ingotrisk.jobs.database import REPORT_TABLE, RiskDatabase
from ingotrisk.jobs.run_log import write_run_log
from ingotrisk.operators import analysis
from ingotrisk.operators.holdings import BOOK_KEYS, net_holdings, filter_positions
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import lookup
from ingotrisk.plans.common import DAILY_RUN_SETTINGS, compute_landed_var
from ingotrisk.session import materialize, reusable, new_scratch_dir, run_concurrently
from ingotrisk.settings import (
    CONFIDENCE,
    HISTORICAL,
    LOOKBACK_DAYS,
    PARAMETRIC,
    VarSettings,
)
from ingotrisk.sources.inputs import (
    read_history,
    read_holdings,
    read_level_holdings,
    read_lots,
    read_position_records,
    read_price_records,
    read_table,
    spread,
    load_holdings_with_history,
)

# The desk's reporting levels, mostly spelled as in its files. Positions have no trader column yet.
_DESK_LEVELS = (
    "Total",
    "BUSINESS LINE",
    "TRADER",
    "METAL",
    "CONTRACTTYPE",
    "MaturityMonth",
    "strategy",
)
_BOOK_LEVELS = ("Total", "BUSINESS LINE", "TRADER", "METAL", "source_book")
_RAW_TABLES = ("raw_positions", "raw_prices")


def daily_var_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: VarSettings = DAILY_RUN_SETTINGS,
) -> DataFrame:
    """Run the daily pipeline: ingest and clean the delivered files, then publish a VaR report."""
    return report.run_var_report(
        read_position_records(spark, data_dir),
        read_price_records(spark, data_dir),
        output_dir or new_scratch_dir(spark),
        settings,
    )


def parametric_var_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline with variance-covariance VaR for the firm and each business line."""
    return daily_var_report(spark, data_dir, output_dir, VarSettings(method=PARAMETRIC))


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VaR from the landed tables, with sections, titles and formatted amounts."""
    return analysis.add_report_labels(
        compute_landed_var(spark, data_dir, DAILY_RUN_SETTINGS)
    )


def write_var_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed tables' daily VaR as CSV with one section per level, and read it back."""
    database = RiskDatabase(
        spark, output_dir or new_scratch_dir(spark), report_format="csv"
    )
    return database.publish_report(report_labels(spark, data_dir))


def publish_risk_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Publish two runs to the same tables, from the landed tables and then the delivered files.

    Returns the report rows and input row counts, queried by table name after each run.
    """
    target_dir = output_dir or new_scratch_dir(spark)
    database = RiskDatabase(spark, target_dir, name, report_path=report_path)

    def read_published_report(run_no: int) -> DataFrame:
        if not database.path_is_current():
            raise OSError(f"{database.report_path} does not show the published report")
        n_positions, n_quotes = (
            spark.table(f"{database.name}.{table}").agg(F.count("*")).scalar()
            for table in _RAW_TABLES
        )
        return spark.table(f"{database.name}.{REPORT_TABLE}").select(
            F.lit(run_no).alias("run_no"),
            *("level", "member", "section", "var", "n_obs", "status"),
            n_positions.alias("n_positions"),
            n_quotes.alias("n_quotes"),
        )

    database.run(
        *(read_table(spark, data_dir, table) for table in _RAW_TABLES),
        DAILY_RUN_SETTINGS,
    )
    first_report = read_published_report(1)
    database.run(
        read_position_records(spark, data_dir), read_price_records(spark, data_dir)
    )
    return first_report.union(read_published_report(2))


def var_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each stored request with its own method, levels, confidence, lookback and horizon.

    All rejected requests and unknown levels are written to the ``request_problems`` table.
    """
    requests, history = run_concurrently(
        spark,
        lambda: analysis.validate_requests(read_table(spark, data_dir, "var_requests")),
        lambda: read_history(spark, data_dir),
    )
    lots = read_lots(spark, data_dir, requests.levels)
    target_dir = output_dir or new_scratch_dir(spark)
    results, _ = run_concurrently(
        spark,
        lambda: analysis.run_requests(lots, history, requests),
        lambda: report.report_request_problems(requests.problems, target_dir),
    )
    return results


def var_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    levels: Sequence[str] = _DESK_LEVELS,
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run historical VaR and write its log: counts, unknown levels, skipped days and results."""
    settings = VarSettings(
        levels=levels, confidence=confidence, lookback_days=lookback_days
    )
    return _run_with_log(spark, data_dir, output_dir, settings).drop("instrument")


def parametric_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: VarSettings = VarSettings(method=PARAMETRIC, levels=_BOOK_LEVELS),
) -> DataFrame:
    """Run parametric VaR and log results, excluded instruments and dropped or filled days."""
    return _run_with_log(spark, data_dir, output_dir, settings)


def var_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and parametric VaR side by side for every book."""
    books, history = load_holdings_with_history(
        read_holdings(spark, data_dir, BOOK_KEYS), data_dir
    )
    historical, parametric = (
        results.withColumnsRenamed(
            {c: f"{method}_{c}" for c in ("var", "n_obs", "status")}
        )
        for method, results in _compute_var_by_method(books, history, BOOK_KEYS).items()
    )
    joined = lookup(
        historical, parametric.drop("n_positions", "n_instruments"), BOOK_KEYS
    )
    return joined.drop("n_instruments")


def single_portfolio_var(
    spark: SparkSession,
    data_dir: str,
    column: str = "strategy",
    value: str = "Time Spread",
) -> DataFrame:
    """Compute both VaR measures for the positions whose cleaned ``column`` equals ``value``."""
    filtered_lots = filter_positions(
        read_lots(spark, data_dir, [column]), column, value
    )
    holdings = net_holdings(
        filtered_lots.withColumn("member", F.col(column)), ["member"]
    )
    by_method = _compute_var_by_method(
        *load_holdings_with_history(holdings, data_dir), ("member",)
    )
    columns = ["var", "n_obs", "status", "n_positions", "n_instruments"]
    results = [
        df.select(F.lit(method).alias("method"), *columns)
        for method, df in by_method.items()
    ]
    return reduce(DataFrame.unionByName, results)


def var_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Backfill the month-end VaR history, resuming after the periods already stored."""
    holdings, history = load_holdings_with_history(
        read_level_holdings(spark, data_dir), data_dir
    )
    target_dir = output_dir or new_scratch_dir(spark)
    return report.backfill_var_history(holdings, history, target_dir, period=period)


def _run_with_log(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: VarSettings
) -> DataFrame:
    positions, quotes = (read_table(spark, data_dir, name) for name in _RAW_TABLES)
    return write_run_log(
        positions, spread(quotes), output_dir or new_scratch_dir(spark), settings
    )


def _compute_var_by_method(
    holdings: DataFrame, history: PriceHistory, keys: tuple[str, ...]
) -> dict[str, DataFrame]:
    tasks = partial(reusable, holdings), partial(materialize, history.entries())
    holdings, entries = run_concurrently(holdings.sparkSession, *tasks)
    history = PriceHistory.from_entries(entries, history.calendar)
    count_columns = ("n_positions", "n_instruments")
    methods = (HISTORICAL, PARAMETRIC)
    tasks = [
        partial(
            analysis.portfolio_var,
            holdings,
            history,
            keys,
            VarSettings(method=method),
            count_columns,
        )
        for method in methods
    ]
    return dict(zip(methods, run_concurrently(holdings.sparkSession, *tasks)))
