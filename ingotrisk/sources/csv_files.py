"""Read position books and price histories from CSV files, and write CSV exports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ingotrisk.functions.parsing import DAY_FIRST_FORMAT
from ingotrisk.operators.cleaning import normalize_headers
from ingotrisk.operators.relational import measured_lookup, select_where
from ingotrisk.sources.byte_ranges import RANGE_BYTES, SplitFiles, split_files
from ingotrisk.sources.deliveries import (
    POSITION_HEADERS,
    PRICE_HEADERS,
    align_fields,
    parse_header_names,
    layout,
    split_fields,
)
from ingotrisk.sources.tables import VersionedTable

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Exports may contain quoted line breaks, so each file must be read whole, in multiline mode.
EXPORT_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}


def format_options(file_format: str) -> Mapping[str, object]:
    """Return the reader and writer options for a file format."""
    return EXPORT_OPTIONS if file_format == "csv" else {}


def read_files(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    *,
    pattern: str = "*",
    range_bytes: int = RANGE_BYTES,
    bundled: bool = False,
) -> DataFrame:
    """Read files on disk like ``deliveries.read_records``, adding ``file_id, path, received_at``.

    Each file has its own header and may contain quoted line breaks. Large files are read in
    parallel ranges of ``range_bytes``, and small ones may be ``bundled``; see :func:`split_files`.
    """
    split = split_files(
        spark, path, pattern=pattern, range_bytes=range_bytes, bundled=bundled
    )
    return _align_split_records(split, headers)


def read_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    The schema matches ``deliveries.read_records``, except that columns not in ``headers`` remain
    top-level columns. Large files are read in parallel in a single pass, so fields must not contain
    line breaks. A mismatched header fails the read rather than producing misaligned columns.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        enforceSchema=False,
        columnPruning=False,
        columnNameOfCorruptRecord="rejected_record",
    )
    schema = reader.csv(path).schema
    records = reader.csv(
        path, StructType([*schema, StructField("rejected_record", StringType())])
    )
    # Spark also flags records with too few fields as malformed, and must read all columns to do so.
    malformed = F.col("rejected_record")
    records = normalize_headers(
        select_where(
            records,
            F.lit(True),
            "*",
            F.xxhash64("_metadata.file_path").alias("file_id"),
        ),
        headers,
    )
    missing_cols = [name for name in headers.values() if name not in records.columns]
    return records.withColumns(
        {
            "rejected_record": F.when(
                F.size(split_fields(malformed)) > len(schema), malformed
            ),
            **dict.fromkeys(missing_cols, F.lit(None).cast("string")),
        }
    )


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read price history records from a CSV file or directory."""
    return read_csv(spark, path, PRICE_HEADERS)


def read_position_csvs(
    spark: SparkSession, books: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read position records for a few books, each given as a name and a file or directory path.

    Extra columns are promoted to top-level columns for use as aggregation levels, unless their
    names collide with existing columns.
    """

    def read_book(book: str, path: str) -> DataFrame:
        split = split_files(spark, path)
        records = tag_book(_align_split_records(split, POSITION_HEADERS), book).drop(
            "path"
        )
        names = (
            split.files.select(F.explode(parse_header_names(F.col("header"))))
            .distinct()
            .dropna()
        )
        for name in sorted(
            {name for [name] in names.collect()} - {"", *POSITION_HEADERS}
        ):
            if name.lower() not in map(str.lower, records.columns):
                records = records.withColumn(name, _get_other_column_value(name))
        return records

    return union_books(read_book(book, path) for book, path in books)


def read_book_folder(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read position records from ``<folder>/<book>/*.csv``, for any number and size of files."""
    records = read_files(
        spark, folder, POSITION_HEADERS, pattern="*.csv", range_bytes=range_bytes
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode turning it into a space.
    encoded_book = F.replace(
        F.element_at(F.split("path", "/"), -2), F.lit("+"), F.lit("%2B")
    )
    return records.withColumn("source_book", F.url_decode(encoded_book)).drop("path")


def list_book_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``<folder>/<book>/*.csv`` as a delivery table with one row per file."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -2).alias("source_book"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string"),
    )


def tag_book(records: DataFrame, book: str) -> DataFrame:
    """Tag every record with its source book."""
    return records.withColumn("source_book", F.lit(book))


def union_books(books: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), books)


def export_quotes(
    quotes: DataFrame, path: str, date_format: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Overwrite the CSV export of cleaned quotes at ``path``, then read it back.

    Each date is returned both as the exported string and as the parsed date.
    """
    date_cols = ["price_date", "maturity"]
    value_cols = ["quote_value", "metal", "exchange", "unit"]
    export = VersionedTable(
        quotes.sparkSession, path, file_format="csv", options=EXPORT_OPTIONS
    )
    export.replace(
        quotes.select(
            "quote_id",
            *[F.date_format(name, date_format).alias(name) for name in date_cols],
            *value_cols,
        )
    )
    return export.read().select(
        "quote_id",
        *[F.col(name).alias(f"{name}_text") for name in date_cols],
        *[F.to_date(name, date_format).alias(name) for name in date_cols],
        *value_cols,
    )


def _align_split_records(split: SplitFiles, headers: Mapping[str, str]) -> DataFrame:
    metadata_cols = split.files.drop("header").columns
    layouts = split.files.select(
        *metadata_cols, *layout(parse_header_names(F.col("header")), headers)
    )
    return align_fields(
        measured_lookup(split.records, layouts, ["file_id"]), headers, metadata_cols
    )


def _get_other_column_value(name: str) -> Column:
    return F.get(F.filter("other_columns", lambda column: column["name"] == name), 0)[
        "value"
    ]
