"""Parse delivered CSV files stored as table rows, mapping columns by each file's header.

Spark's CSV reader binds columns by position, so it would misalign files with different column
orders, and a reader per file does not scale to many thousands of books. This module parses any
number of files in a single plan of built-in expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.parsing import strip
from ingotrisk.operators.relational import select_where

# Mappings from CSV header names to raw table column names.
POSITION_HEADERS = {
    "MATURITY": "maturity",
    "CONTRACTTYPE": "contract_type",
    "BUSINESS LINE": "business_line",
    "STRATEGY": "strategy",
    "METAL": "metal",
    "EXCHANGE": "exchange",
    "CURRENCY": "currency",
    "LONGSHORT": "long_short",
    "VOLUME": "volume",
    "UNIT": "unit",
}
PRICE_HEADERS = {
    "Price Date": "price_date",
    "Maturity": "maturity",
    "QuoteValue": "quote_value",
    "Metal": "metal",
    "Exchange": "exchange",
    "Unit": "unit",
}

# A record consists of unquoted text, quoted segments (at the start of a field or after another
# segment), and stray quotes and carriage returns. A field is its quoted segments plus any text up
# to a comma. Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_RECORD_PATTERN = r'(?:[^"\r\n]+|(?<![^,\n"])"[^"]*"|"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:"[^"]*")*+[^,]*),'
_BYTE_ORDER_MARK = chr(0xFEFF)

_RECORDS_PER_CHUNK = 1000


def read_records(files: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Parse each file's ``content`` into one row per data record, keeping its other columns.

    Values remain strings; empty or missing values become null. Columns not in ``header_mapping``,
    and duplicates of mapped columns, go to ``other_columns``. A record with more fields than its
    header cannot be aligned; ``rejected_record`` holds its raw text and is null for all others.

    Files are split into chunks and repartitioned so that a large file does not skew one task.
    """
    metadata_cols = files.drop("content").columns
    chunk_starts = F.sequence(F.lit(2), F.size("records"), F.lit(_RECORDS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, _RECORDS_PER_CHUNK)
    )
    records = (
        select_where(
            _with_header(files, with_records=True),
            F.size("records") > 1,
            *metadata_cols,
            *layout(F.col("header"), header_mapping),
            chunks.alias("pieces"),
        )
        .select("*", F.posexplode("pieces").alias("piece_no", "piece"))
        .drop("pieces")
        .repartition(*metadata_cols, "piece_no")
        .withColumn("record", F.explode("piece"))
    )
    return align_fields(records, header_mapping, metadata_cols)


def parse_header_names(record: Column) -> Column:
    """Parse a header record into names, stripping quotes and surrounding whitespace."""
    return F.transform(split_fields(record), lambda field: strip(_unquote_field(field)))


def layout(names: Column, header_mapping: Mapping[str, str]) -> list[Column]:
    """Return ``header`` with its mapped (``places``) and unmapped (``other_places``) indices."""
    indices = F.array(
        *[F.array_position(names, name).cast("int") - 1 for name in header_mapping]
    )
    other_indices = F.array_except(F.sequence(F.lit(0), F.size(names) - 1), indices)
    return [
        names.alias("header"),
        indices.alias("places"),
        other_indices.alias("other_places"),
    ]


def align_fields(
    records: DataFrame, header_mapping: Mapping[str, str], metadata_cols: Sequence[str]
) -> DataFrame:
    """Map each ``record`` to the :func:`read_records` schema using its :func:`layout` columns."""
    header, fields = F.col("header"), F.col("fields")
    records = records.withColumn("fields", split_fields(F.col("record")))

    def to_name_value(index: Column) -> Column:
        return F.struct(
            header[index].alias("name"),
            _unquote_field(F.get(fields, index)).alias("value"),
        )

    mapped_cols = {
        name: F.get(fields, F.col("places")[i])
        for i, name in enumerate(header_mapping.values())
    }
    return records.withColumns(mapped_cols).select(
        *metadata_cols,
        *[_unquote_field(F.col(name)).alias(name) for name in mapped_cols],
        F.transform("other_places", to_name_value).alias("other_columns"),
        F.when(F.size(fields) > F.size(header), F.col("record")).alias(
            "rejected_record"
        ),
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that could be aligned with their header."""
    columns = [f"`{name}`" for name in records.columns if name != "rejected_record"]
    return select_where(records, F.col("rejected_record").isNull(), *columns)


def rejected(records: DataFrame) -> DataFrame:
    """Return the ``file_id`` and raw text of records with more fields than their header."""
    record = F.col("rejected_record")
    return select_where(records, record.isNotNull(), "file_id", record.alias("record"))


def describe_headers(files: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Return one row per file and header field, with the column it maps to, if any."""
    column_map = F.create_map(
        *[F.lit(item) for entry in header_mapping.items() for item in entry]
    )
    is_first = F.array_position("header", F.col("name")) == F.col("place") + 1
    return (
        _with_header(files, with_records=False)
        .select("file_id", "header", F.posexplode("header").alias("place", "name"))
        .select(
            "file_id",
            (F.col("place") + 1).alias("field_no"),
            F.col("name").alias("header"),
            F.when(is_first, F.try_element_at(column_map, F.col("name"))).alias(
                "column_name"
            ),
        )
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _with_header(files: DataFrame, *, with_records: bool) -> DataFrame:
    """Parse each file's first non-empty record as ``header``, optionally adding all ``records``."""
    content = F.col("content")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    records = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    first_record = F.nullif(F.regexp_extract("text", _RECORD_PATTERN, 0), F.lit(""))
    metadata_cols = files.drop("content").columns
    header = parse_header_names(first_record)
    text_df = select_where(
        files,
        content != "",
        *metadata_cols,
        without_bom.otherwise(content).alias("text"),
    )
    parsed_cols = [
        header.alias("header"),
        *([records.alias("records")] if with_records else []),
    ]
    return select_where(text_df, F.lit(True), *metadata_cols, *parsed_cols)


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
