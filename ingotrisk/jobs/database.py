"""Publish the raw tables and the VaR report as a catalog database for any Spark reader.

Each run writes to its own directories. Once all are complete, a single commit marks them as
published, and only then are the catalog tables updated to point to them. A table name therefore
always resolves to the latest completed run, and an interrupted run is invisible to readers.
"""

import logging
import re
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ingotrisk.jobs.landing import LandingZone, RawTable
from ingotrisk.jobs.report import publish_report, get_report_table, run_var_report
from ingotrisk.session import create_local_df
from ingotrisk.settings import VarSettings
from ingotrisk.sources.catalog import (
    overwrite_in_place,
    register_external_table,
    sql_string_literal,
)
from ingotrisk.sources.csv_files import format_options
from ingotrisk.sources.inputs import SCHEMAS
from ingotrisk.sources.tables import VersionedTable, get_file_system

log = logging.getLogger(__name__)

REPORT_TABLE = "var_report"

# Always in the raw table schema, as nulls if a load lacks them, so readers can rely on them.
_DELIVERY_COLUMNS = "file_id bigint, received_at timestamp, other_columns array<struct<name:string,value:string>>"


class _TableSpec(NamedTuple):
    table_name: str
    location: str
    columns: str
    file_format: str = "parquet"


class RiskDatabase:
    """Manage ``raw_positions``, ``raw_prices``, their ``*_rejected`` tables and ``var_report``.

    Data is stored under ``base_dir`` and registered in the session catalog under the database
    ``name``, which defaults to a name derived from that path. The report is also copied to
    ``report_path`` (default ``<base_dir>/report``) for readers without access to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str | None = None,
        *,
        report_path: str | None = None,
        report_format: str = "parquet",
    ) -> None:
        fs, path = get_file_system(spark, base_dir)
        self.spark = spark
        self.folder = base_dir
        self.location = fs.makeQualified(path).toString()
        self.name = name or f"risk_{sha256(self.location.encode()).hexdigest()[:12]}"
        if not re.fullmatch(r"[A-Za-z_]\w*", self.name, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and _, unlike {name!r}"
            )
        self.report_path = report_path or f"{base_dir}/report"
        self.report_format = report_format
        self.published = VersionedTable(spark, f"{base_dir}/published")

    def run(
        self,
        position_records: DataFrame,
        price_records: DataFrame,
        settings: VarSettings = VarSettings(),
    ) -> DataFrame:
        """Land both raw tables, compute VaR, publish all three tables and return the report."""
        inputs = position_records, price_records, self.folder
        report = run_var_report(*inputs, settings, self.report_format)
        self._publish(
            [*self._landed(position_records, price_records), self._reported(report)]
        )
        return self.table(REPORT_TABLE)

    def land(self, position_records: DataFrame, price_records: DataFrame) -> None:
        """Land and publish both raw tables, leaving the report unchanged."""
        LandingZone(self.spark, self.folder).land(position_records, price_records)
        self._publish(self._landed(position_records, price_records))

    def publish_report(self, report: DataFrame) -> DataFrame:
        """Replace the published report and return it. The input needs a ``section`` column."""
        self._publish(
            [self._reported(publish_report(report, self.folder, self.report_format))]
        )
        return self.table(REPORT_TABLE).select(*report.columns)

    def attach(self) -> None:
        """Register the published tables, e.g. in a session that does not share the catalog."""
        location = sql_string_literal(f"{self.location}/database")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}")
        for name, path, columns, file_format in self._entries().values():
            options = format_options(file_format)
            register_external_table(
                self.spark, f"{self.name}.{name}", path, columns, file_format, options
            )

    def table(self, name: str) -> DataFrame:
        """Read a published table by name."""
        return self.spark.table(f"{self.name}.{name}")

    def path_is_current(self) -> bool:
        """Return whether ``report_path`` matches the table. Interrupted runs can leave it stale."""
        table_df = self.table(REPORT_TABLE)
        options = format_options(self.report_format)
        copy_df = self.spark.read.load(
            self.report_path, self.report_format, table_df.schema, **options
        )
        return table_df.exceptAll(copy_df).union(copy_df.exceptAll(table_df)).isEmpty()

    def _publish(self, specs: list[_TableSpec]) -> None:
        merged_specs = self._entries() | {spec.table_name: spec for spec in specs}
        schema = ", ".join(f"{field} string" for field in _TableSpec._fields)
        self.published.replace(
            create_local_df(self.spark, schema, merged_specs.values())
        )
        self.attach()
        table_names = [spec.table_name for spec in specs]
        if REPORT_TABLE in table_names:
            options = format_options(self.report_format)
            overwrite_in_place(
                self.table(REPORT_TABLE), self.report_path, self.report_format, options
            )
        log.info("Published %s in the database %s", ", ".join(table_names), self.name)

    def _entries(self) -> dict[str, _TableSpec]:
        rows = self.published.read().collect() if self.published.exists() else []
        return {row.table_name: _TableSpec(*row) for row in rows}

    def _landed(self, positions: DataFrame, prices: DataFrame) -> list[_TableSpec]:
        landing = LandingZone(self.spark, self.folder)
        return [
            *_raw_table_specs(landing.positions, positions),
            *_raw_table_specs(landing.prices, prices),
        ]

    def _reported(self, report: DataFrame) -> _TableSpec:
        [path] = get_report_table(
            self.spark, self.folder, self.report_format
        ).current_folders()
        columns = _build_columns_ddl(report.drop("section").schema, report.schema)
        return _TableSpec(REPORT_TABLE, path, columns, self.report_format)


def _raw_table_specs(raw_table: RawTable, records: DataFrame) -> list[_TableSpec]:
    [path] = raw_table.table.current_folders()
    base_schema = StructType.fromDDL(f"{SCHEMAS[raw_table.name]}, {_DELIVERY_COLUMNS}")
    accepted_ddl = _build_columns_ddl(
        base_schema, records.drop("rejected_record").schema
    )
    rejected_ddl = "file_id bigint, rejected_record string"
    return [
        _TableSpec(raw_table.name, f"{path}/outcome=accepted", accepted_ddl),
        _TableSpec(
            f"{raw_table.name}_rejected", f"{path}/outcome=rejected", rejected_ddl
        ),
    ]


def _build_columns_ddl(base_schema: StructType, extra_schema: StructType) -> str:
    fields = [
        *base_schema,
        *(field for field in extra_schema if field.name not in base_schema.names),
    ]
    return StructType(fields).toNullable().toDDL()
