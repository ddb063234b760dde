"""Mix sources to target weights, interleaved so that the weights hold throughout the output.

The mix is a sequence of slots, each holding one fixed-size block of tokens. Slot ``i`` maps to the
point ``i / phi`` modulo one and is assigned to the source whose cumulative weight interval contains
that point. Each source's documents are shuffled, concatenated and split into blocks, and its n-th
slot receives its n-th block. The golden-ratio sequence has low discrepancy, so in any contiguous
range of slots every source is within a few blocks of its share. Points lie on a grid with one point
per slot, so each source's block count is exact over the whole mix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import lengths_to_offsets
from ingotrisk.llm.frames import replicate_rows, get_shuffle_partitions
from ingotrisk.operators.relational import (
    broadcast_lookup,
    measured_lookup,
    salted_lookup,
)
from ingotrisk.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Weights are set per source, so the source table is collected and broadcast like configuration.
MAX_SOURCES = 200_000

# Cumulative sums are computed within ranges of about this many rows, and then across the ranges.
_ROWS_PER_RANGE = 8192
_TEXT_COLUMNS = ("doc_id", "text")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning zero for null."""
    n_words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return n_words.cast("long")


@dataclass(frozen=True)
class MixPlan:
    """The assignment of input rows to the token blocks of a mix.

    ``rows`` is the input plus ``row_id, source_size, target``. ``pieces`` has one record per
    document segment: ``n_tokens`` tokens of row ``row_id`` (``doc_id``, ``size``), starting at its
    token ``first``, are placed at token ``offset`` of block ``slot`` out of ``n_slots``. ``epoch``
    is the number of earlier passes over the source.
    """

    rows: DataFrame
    pieces: DataFrame
    n_slots: int

    def taken(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, slots`` for each input row.

        ``slots`` is the sorted list of blocks that contain any of the row's tokens.
        """
        totals_df = self.pieces.groupBy("row_id").agg(
            F.sum("n_tokens").alias("taken"),
            F.sort_array(F.collect_set("slot")).alias("slots"),
        )
        taken = F.coalesce("taken", F.lit(0)).alias("taken")
        slots = F.coalesce("slots", F.array()).alias("slots")
        joined_df = self.rows.join(totals_df, "row_id", "left")
        return joined_df.select(
            "doc_id", "size", "source_size", "target", taken, "source", slots
        )

    def uses(self) -> DataFrame:
        """Return ``doc_id, row_id, slot, offset`` where each use of at least half a row starts."""
        occurrences_df = self.pieces.groupBy("doc_id", "row_id", "size", "epoch").agg(
            F.min("slot").alias("slot"),
            F.min_by("offset", "slot").alias("offset"),
            F.sum("n_tokens").alias("taken"),
        )
        included_df = occurrences_df.filter(2 * F.col("taken") >= F.col("size"))
        return included_df.select("doc_id", "row_id", "slot", "offset")


def plan_mix(
    sizes_df: DataFrame,
    weights: Weights,
    *,
    total: int | None = None,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total`` tokens (default: the input total) from ``(doc_id, source, size)``.

    ``weights`` is either a mapping from source to weight (missing sources get zero) or a function
    that returns the weights for the sources sorted by code point, null last. Each source
    contributes its :func:`allocate_capped_targets` target, rounded to the nearest token, so its
    last block may be partial and end mid-document. No row is used more than ``max_epochs`` times.

    Null is a valid source, a null or negative size counts as zero, and duplicate rows and rows
    without an id are treated as separate documents. The result depends on the seed but not on
    partitioning. Raises ValueError for more than :data:`MAX_SOURCES` sources. Other columns are
    ignored, and empty input produces an empty mix.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    rows_df = sizes_df.select("doc_id", F.col("source").cast("string"), size)
    # Give duplicate rows a copy index so that each gets its own position in the random order.
    row_counts_df = rows_df.groupBy(*rows_df.columns).agg(F.count("*").alias("copy"))
    rows_df = materialize(replicate_rows(row_counts_df, "copy"))
    # Ids are assigned as rows are read from the checkpoint, so they are stable across reads.
    rows_df = rows_df.withColumn("row_id", F.monotonically_increasing_id())
    source_plan = _plan_sources(rows_df, weights, total, max_epochs, block_tokens)
    sources_df = sizes_df.sparkSession.createDataFrame(source_plan)
    rows_df = broadcast_lookup(rows_df, sources_df, ["source"])

    n_slots = int(source_plan["n_blocks"].to_numpy().sum())
    slots_df = _rank_slots(sources_df, n_slots, len(source_plan))
    segments_df = _split_into_blocks(rows_df, block_tokens, seed).join(
        slots_df, ["source_no", "block"]
    )
    doc_columns = "row_id", "doc_id", "source", "size"
    return MixPlan(
        rows_df.select(*doc_columns, "source_size", "target"),
        segments_df.select(
            "slot", "offset", *doc_columns, "epoch", "first", "n_tokens"
        ),
        n_slots,
    )


def mix_documents(docs: DataFrame, weights: Weights, **options: int) -> DataFrame:
    """Return documents with all their columns in :func:`plan_mix` order, sized by word count.

    The order holds across partitions, and therefore across output files. Documents are never split:
    each is placed where its first word is scheduled, and the one that crosses a source's quota is
    included if at least half of it fits. Documents without words are excluded. Rows with the same
    id, source and text are all represented by one of them.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))
    sizes_df = docs.select(
        key.alias("doc_id"), "source", word_count(F.col("text")).alias("size")
    )
    plan = plan_mix(sizes_df, weights, **options)
    occurrences_df = materialize(plan.uses().withColumnRenamed("doc_id", "key"))

    # Deduplicate only the rows with a repeated join key, to avoid shuffling the rest.
    duplicate_keys_df = (
        plan.rows.groupBy(F.col("doc_id").alias("key"))
        .count()
        .filter(F.col("count") > 1)
    )
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    keyed_df = measured_lookup(keyed_df, duplicate_keys_df, ["key"])
    is_unique = F.col("count").isNull()
    deduped_df = keyed_df.filter(is_unique).union(
        keyed_df.filter(~is_unique).dropDuplicates(["key"])
    )

    n_partitions = get_shuffle_partitions(docs)
    partition_id = _int_divide(F.col("slot") * n_partitions, max(plan.n_slots, 1)).cast(
        "int"
    )
    return (
        salted_lookup(occurrences_df, deduped_df.drop("count"), ["key"], "inner")
        .select("slot", "offset", "row")
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot", "offset")
        .select("row.*")
    )


def with_storage_positions(docs: DataFrame) -> DataFrame:
    """Return ``position, doc_id, text``, numbering a Parquet directory's rows from 0 as stored.

    This recovers the order of a saved mix. A DataFrame that is not read from files has no storage
    order, so its positions are null.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return docs.select(F.lit(None).cast("long").alias("position"), "doc_id", "text")
    rows_df = docs.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("place"),
        *_TEXT_COLUMNS,
    )
    directory_window = Window.partitionBy(
        F.regexp_replace("file", "[^/]*$", "")
    ).orderBy("file")
    file_offset = (F.sum("count").over(directory_window) - F.col("count")).alias(
        "n_before"
    )
    file_offsets_df = rows_df.groupBy("file").count().select("file", file_offset)
    position = (F.col("n_before") + F.col("place")).alias("position")
    return measured_lookup(rows_df, file_offsets_df, ["file"]).select(
        position, *_TEXT_COLUMNS
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for i in sorted(shares, key=lambda i: caps[i] / shares[i]):
        targets[i] = min(Fraction(caps[i]), remaining * shares[i] / remaining_weight)
        remaining = remaining - targets[i]
        remaining_weight = remaining_weight - shares[i]
    return targets


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that visits every grid point with low discrepancy.

    Smaller terms in the continued fraction of ``stride / n_slots`` give more evenly spread points.
    """

    def sum_partial_quotients(stride: int) -> int:
        dividend, total = n_slots, 0
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (math.isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = [
        s for s in range(max(ideal - 100, 1), ideal + 101) if math.gcd(s, n_slots) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _plan_sources(
    rows_df: DataFrame,
    weights: Weights,
    total: int | None,
    max_epochs: int,
    block_tokens: int,
) -> pa.Table:
    """Compute each source's token target and grid interval (``n_blocks`` from ``first_point``)."""
    stats = (
        rows_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, n_rows = ([row[i] for row in stats] for i in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [max_epochs * size for size in sizes]
    targets = allocate_capped_targets(
        source_weights, caps, sum(sizes) if total is None else total
    )
    quotas = np.array([round(target) for target in targets], np.int64)
    n_blocks = -(-quotas // block_tokens)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "n_stretches": -(-np.array(n_rows, np.int64) // _ROWS_PER_RANGE),
            "target": np.array(targets, np.float64),
            "quota": quotas,
            "n_blocks": n_blocks,
            "first_point": lengths_to_offsets(n_blocks)[:-1],
        }
    )


def _rank_slots(sources_df: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """Return ``slot, source_no, block``: each slot's source and 0-based rank within that source."""
    grid_size = max(n_slots, 1)
    first_point = F.col("first_point")
    point = F.col("point")
    last_point = first_point + F.col("n_blocks") - 1
    # Match points to sources with a binned range join. A source overlaps two bins on average.
    bin_width = math.ceil(grid_size / max(n_sources, 1))
    bins_df = sources_df.filter(F.col("n_blocks") > 0).withColumn(
        "cell",
        F.explode(
            F.sequence(
                _int_divide(first_point, bin_width), _int_divide(last_point, bin_width)
            )
        ),
    )
    grid_point = (
        F.col("id").cast("decimal(19, 0)") * golden_ratio_stride(grid_size) % grid_size
    )
    slots_df = (
        sources_df.sparkSession.range(n_slots)
        .select(F.col("id").alias("slot"), grid_point.cast("long").alias("point"))
        .withColumn("cell", _int_divide(point, bin_width))
        .join(F.broadcast(bins_df), "cell")
        .filter(point.between(first_point, last_point))
        .select(
            "slot",
            "source_no",
            _int_divide(F.col("slot"), _ROWS_PER_RANGE).alias("stretch"),
        )
    )
    return _with_exclusive_cumsum(slots_df, ["slot"], F.lit(1), "block").drop("stretch")


def _split_into_blocks(rows_df: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Reshuffle each source's documents per epoch and split their tokens into numbered blocks."""
    last_epoch = _int_divide(F.col("quota") - 1, F.col("source_size"))
    range_id = F.col("epoch") * F.col("n_stretches") + F.pmod("draw", "n_stretches")
    duplicate_index = F.nullifzero("copy")
    epoch_rows_df = (
        rows_df.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size", duplicate_index)
        )
        .withColumn("stretch", range_id)
    )
    start = F.col("start")
    block_start = F.col("block") * block_tokens
    end = F.least(start + F.col("size"), "quota")
    blocks = F.sequence(
        _int_divide(start, block_tokens), _int_divide(end - 1, block_tokens)
    )
    segment_start = F.greatest(start, block_start)
    return (
        _with_exclusive_cumsum(
            epoch_rows_df, ["draw", "row_id"], F.col("size"), "start"
        )
        .filter(start < F.col("quota"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first": segment_start - start,
                "n_tokens": F.least(end, block_start + block_tokens) - segment_start,
            }
        )
    )


def _with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add a per-source exclusive cumulative sum of ``value``, ordered by ``stretch``, ``order_by``.

    The sum runs in two stages so that no task has to process all rows of a source: each window
    partition holds either the rows of one range (``stretch``) or one subtotal per range.
    """
    keys = ["source_no", "stretch"]
    preceding = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source_no").orderBy("stretch").rowsBetween(*preceding)
    )
    range_window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*preceding)
    offsets_df = df.groupBy(*keys).agg(F.sum(value).alias("own"))
    offsets_df = offsets_df.select(
        *keys, F.coalesce(F.sum("own").over(source_window), F.lit(0)).alias("base")
    )
    cumsum = F.col("base") + F.coalesce(F.sum(value).over(range_window), F.lit(0))
    return df.join(offsets_df, keys).withColumn(output_col, cumsum).drop("base")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
