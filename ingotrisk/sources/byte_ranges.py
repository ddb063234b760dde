"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot know whether
it is inside quotes. However, a line's effect on the quote state depends only on that line: it
preserves, toggles or resets the state. The same holds for a byte range. So a first pass summarizes
each range, a prefix scan over a file's ranges gives each range's initial state, and a second pass
assembles the records (the conservative approach in Ge et al., "Speculative Distributed CSV Data
Parsing", 2019). Only records that cross a range boundary are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingotrisk.operators.relational import (
    broadcast_lookup,
    fits_broadcast,
    lookup,
    measured_lookup,
)
from ingotrisk.session import rebind_to_session, materialize

RANGE_BYTES = 32 * 2**20
_TASKS_PER_CORE = 8

# Matches a line that ends inside quotes: complete fields followed by one with an unclosed quote.
# A quote only opens a quoted field if it is the field's first character.
_ENDS_IN_QUOTES_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
)
_RANGE_KEYS = ["file_id", "start"]


class SplitFiles(NamedTuple):
    """CSV files split into headers and data records. Empty lines are skipped.

    ``files`` has ``file_id, path, received_at, header`` for each file with at least one record.
    ``records`` has ``file_id, line_id, record`` for every record after the header.
    """

    files: DataFrame
    records: DataFrame


def split_files(
    spark: SparkSession,
    path: str,
    *,
    pattern: str = "*",
    range_bytes: int = RANGE_BYTES,
    bundled: bool = False,
) -> SplitFiles:
    """Split a UTF-8 file, or all files matching ``pattern`` in a directory tree, into records.

    Lines end in LF or CRLF. An unclosed quote turns the rest of its file into a single record.
    Compressed files are not splittable and take one task each. If there are no quoted line breaks,
    no Python worker is needed.

    If ``bundled``, read the files packed by :func:`write_bundles`. Each file's ``path`` is then
    ``<bundle path>/<file name>``.
    """
    lines = _read_lines(spark, path, pattern, range_bytes, bundled)
    ranges = materialize(_resolve_quote_state(_summarize_quote_state(lines)))
    files = (
        ranges.filter(F.col("first").isNotNull())
        .groupBy("file_id", "path", "received_at")
        .agg(F.min_by("first", "start").alias("first"))
        .select("file_id", "path", "received_at", "first.*")
    )
    files = materialize(files)
    records = (
        lines
        if ranges.filter("has_breaks").isEmpty()
        else _merge_multiline_records(lines, ranges)
    )

    line_keys = ["file_id", "line_id"]
    if not files.filter("opens").isEmpty():
        headers = measured_lookup(
            records[[*line_keys, "line"]], files.drop("line"), line_keys, "inner"
        )
        files = materialize(headers)
    body = measured_lookup(
        records.filter(_is_non_empty_line()),
        files.select(*line_keys),
        line_keys,
        "left_anti",
    )
    return SplitFiles(
        files.select(
            "file_id", "path", "received_at", _strip_carriage_return().alias("header")
        ),
        body.select(*line_keys, _strip_carriage_return().alias("record")),
    )


def write_bundles(files: DataFrame, name_col: str, output_dir: str) -> None:
    """Pack each row's ``content`` into a few large text files, prefixing lines with name and tab.

    Many small files cost more to create, list and open than to parse. Values in ``name_col`` must
    be unique and contain no tabs or line breaks. A leading byte order mark is stripped, as it is
    when Spark reads a file directly.
    """
    prefix = F.concat(F.col(name_col).cast("string"), F.lit("\t"))
    text = F.regexp_replace("content", r"\A\uFEFF", "")
    prefixed = F.concat(
        prefix, F.replace(text, F.lit("\n"), F.concat(F.lit("\n"), prefix))
    )
    files.select(prefixed).write.text(output_dir)


def _read_lines(
    spark: SparkSession, path: str, pattern: str, range_bytes: int, bundled: bool
) -> DataFrame:
    """Read all lines and flag whether each ends inside quotes.

    ``opens`` assumes that the line starts outside quotes, and ``stays`` that it starts inside.
    """
    # Input splits depend on the settings of the session that created the scan. A dedicated session
    # pins them, so every pass sees the same ranges and line IDs even if the executor count changes.
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", max(range_bytes // 64, 1))
    scan_session.conf.set("spark.sql.files.minPartitionNum", 1)
    # Above this task count, each task reads several ranges, so small ranges add no overhead.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = max(
        n_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    scan_session.conf.set("spark.sql.files.maxPartitionNum", max_tasks)
    text = scan_session.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    line = F.col("value")
    metadata = F.col("_metadata")
    file_path = metadata["file_path"]
    if bundled:
        name = F.substring_index(line, "\t", 1)
        file_path = F.concat_ws("/", file_path, name)
        line = F.substr(line, F.length(name) + 2)
    lines = text.select(
        F.xxhash64(file_path).alias("file_id"),
        metadata["file_block_start"].alias("start"),
        file_path.alias("path"),
        metadata["file_modification_time"].alias("received_at"),
        F.monotonically_increasing_id().alias("line_id"),
        line.alias("line"),
        (line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays"),
    )
    return rebind_to_session(spark, lines)


def _summarize_quote_state(lines: DataFrame) -> DataFrame:
    """Summarize each byte range's effect on the quote state.

    ``settles`` is true if the range resets the state to outside quotes. ``turns`` counts the
    toggles since the last reset, or since the start of the range if there is none.
    """
    line_id = F.col("line_id")
    opens = F.col("opens")
    stays = F.col("stays")
    last_reset = F.col("settled")
    return (
        lines.groupBy(*_RANGE_KEYS, "path", "received_at")
        .agg(
            F.max(F.when(opens == stays, line_id)).alias("settled"),
            F.collect_list(F.when(opens, line_id)).alias("openings"),
            F.min(F.when(~stays, line_id)).alias("first_closing"),
            F.max(line_id).alias("last_line"),
            F.min_by(
                F.struct(line_id, "line", opens), F.when(_is_non_empty_line(), line_id)
            ).alias("first"),
        )
        .withColumns(
            {
                "settles": last_reset.isNotNull(),
                "turns": F.size(
                    F.filter("openings", lambda x: x >= F.zeroifnull(last_reset))
                ),
                "has_breaks": F.size("openings") > 0,
            }
        )
        .drop("settled", "openings")
    )


def _resolve_quote_state(ranges: DataFrame) -> DataFrame:
    """Add ``ends_inside`` to each range, and ``owner`` to those that start inside quotes.

    ``owner`` is the start offset of the range in which the continued record began.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_before_reset = F.max(
        F.when(F.col("settles"), F.col("so_far") - F.col("turns"))
    ).over(file_window)
    begins_record = ~F.col("starts_inside") | F.col("first_closing").isNotNull()
    owner_offset = F.max(F.when(begins_record, F.col("start"))).over(preceding_window)
    return (
        ranges.withColumn("so_far", F.sum("turns").over(file_window))
        .withColumn(
            "ends_inside",
            (F.col("so_far") - F.zeroifnull(toggles_before_reset)) % 2 == 1,
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn("owner", F.when(F.col("starts_inside"), owner_offset))
    )


def _merge_multiline_records(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merge each record's lines into one ``file_id, line_id, line`` row with the first line ID."""
    has_split_record = F.col("ends_inside") | F.col("owner").isNotNull()
    boundaries = ranges.filter(has_split_record).select(
        *_RANGE_KEYS, "owner", "first_closing", "last_line"
    )
    is_continuation = F.col("owner").isNotNull() & (
        F.col("line_id") <= F.coalesce("first_closing", "last_line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "line_id", "line")))[
        "line"
    ]
    continuations = (
        measured_lookup(lines, boundaries, _RANGE_KEYS, "inner")
        .filter(is_continuation)
        .groupBy("file_id", "owner")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    boundaries = materialize(
        lookup(boundaries, continuations.toDF(*_RANGE_KEYS, "rest"), _RANGE_KEYS)
    )
    if fits_broadcast(boundaries):
        lines = broadcast_lookup(lines, boundaries, _RANGE_KEYS)
    else:
        lines = (
            lookup(lines, boundaries, _RANGE_KEYS)
            .repartition(*_RANGE_KEYS)
            .sortWithinPartitions("line_id")
        )

    # Once its continuation is appended, the last line of a range ends outside quotes.
    is_last = F.col("line_id").eqNullSafe(F.col("last_line"))
    full_line = F.when(is_last, F.concat_ws("\n", "line", "rest")).otherwise(
        F.col("line")
    )
    flags = [(F.col(name) & ~is_last).alias(name) for name in ("opens", "stays")]
    aligned_lines = lines.filter(~is_continuation).select(
        "file_id", "line_id", full_line.alias("line"), *flags
    )
    return aligned_lines.mapInArrow(
        _merge_lines_in_partition, "file_id long, line_id long, line string"
    )


def _merge_lines_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        lines = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        opens, stays = (
            lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
        )
        toggles = np.cumsum(opens)
        toggles -= np.maximum.accumulate(np.where(opens == stays, toggles - opens, 0))
        offsets = np.append(0, np.flatnonzero(toggles % 2 == 0) + 1).astype(np.int32)
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["line"]), "\n")
        yield lines.select(["file_id", "line_id"]).take(offsets[:-1]).append_column(
            "line", records
        )
        carryover = [lines[offsets[-1] :]]


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
