"""Publish the current version of a table under a stable catalog name and path."""

import re
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ingotrisk.session import new_scratch_dir
from ingotrisk.sources.tables import get_file_system

_MANAGED_TABLE_MARKER = "Published by ingotrisk"


def sql_string_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema_ddl: str,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Register a fully written directory as an external table in the session's catalog.

    No files are modified, so readers of the previous location are unaffected. If the schema, format
    and options are unchanged, the switch is a single catalog update. If the name belongs to a table
    that this library did not publish, leave it unchanged and raise ValueError.
    """
    options = {option: str(value) for option, value in (options or {}).items()}
    layout_hash = sha256(
        repr((schema_ddl, file_format, sorted(options.items()))).encode()
    ).hexdigest()
    description = f"{_MANAGED_TABLE_MARKER}, layout {layout_hash[:16]}"
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL" or not (
            existing.description or ""
        ).startswith(_MANAGED_TABLE_MARKER):
            raise ValueError(
                f"{name} is taken by a table that this library did not publish"
            )
        if existing.description == description:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    schema = StructType.fromDDL(schema_ddl)
    spark.catalog.createTable(
        name, location, file_format, schema, description, **options
    )


def overwrite_in_place(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Overwrite the directory ``path`` so that a direct read returns exactly ``df``, for reports.

    The rows are written to a staging directory, then copied over files with fixed names. Leftover
    files from an earlier version are replaced with zero-row files, so no file is ever deleted.
    Raises ValueError if the directory has any other non-hidden entry. If the copy is interrupted,
    call again to recover.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_dir(df.sparkSession)
    fs, target_dir = get_file_system(spark, path)
    existing = [
        status.getPath().getName()
        for status in fs.globStatus(target_dir.suffix("/*")) or []
    ]
    existing = [name for name in existing if name[0] not in "._"]
    if not all(re.fullmatch(rf"current-\d+\.{file_format}", name) for name in existing):
        raise ValueError(f"{path} holds files that this library did not publish")

    def write_to_staging(output_df: DataFrame, subdir: str) -> list:
        output_df.write.save(f"{staging_dir}/{subdir}", file_format, **(options or {}))
        staging_fs, pattern = get_file_system(spark, f"{staging_dir}/{subdir}/part-*")
        return [
            (staging_fs, status.getPath()) for status in staging_fs.globStatus(pattern)
        ]

    parts = write_to_staging(df.hint("rebalance"), "rows")
    copies = {f"current-{i:05d}.{file_format}": part for i, part in enumerate(parts)}
    if stale_names := set(existing) - set(copies):
        copies |= dict.fromkeys(stale_names, write_to_staging(df.limit(0), "none")[0])
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = fs.getConf()
    delete_source, overwrite = False, True
    for name, part in copies.items():
        copy(
            *part,
            fs,
            target_dir.suffix(f"/{name}"),
            delete_source,
            overwrite,
            hadoop_conf,
        )
