"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within ``d`` bits if some variant is within ``d / 2`` bits of both. Each
fingerprint therefore emits all of its variants, and fingerprints whose variants collide are
linked. At a distance of four bits, that is 2,081 variants each. Variants are partitioned by their
low bits. All variants of a fingerprint that share those bits are shuffled as a single prefix row
(``stem``), which the receiving task expands.
"""

import math
import re
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ingotrisk.llm.arrays import changes, lookup_indices, whole
from ingotrisk.llm.frames import map_documents, group_without_coalescing
from ingotrisk.llm.linking import component_ids, local_connected_components
from ingotrisk.operators.relational import measured_lookup
from ingotrisk.session import materialize

BITS = 64
HASH_SEED = 42

# Long texts are processed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")
_FEWEST_NEW_BITS, _MOST_NEW_BITS = 4, 12


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`fingerprint` as a long; null text counts as empty."""

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return [pa.array(np.array(fingerprints, np.uint64).view(np.int64))]

    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return map_documents(texts, "text", fingerprint_batch, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row; see :func:`group_fingerprints`.

    Other columns are ignored regardless of their names, and empty input gives an empty result.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are all
    kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_representative = F.bool_or(F.col("doc_id") == F.col("component_id"))
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(is_representative.alias("leads"), F.count("doc_id").alias("n_rows"))
        .filter(~F.col("leads") | (F.col("n_rows") > 1))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = measured_lookup(rows, duplicate_ids, ["doc_id"])
    text = F.coalesce("row.text", F.lit(""))
    deduplicated = (
        rows.filter("leads").groupBy("doc_id").agg(F.min_by("row", text).alias("row"))
    )
    return (
        rows.filter(F.col("leads").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket_variants: int = 2**21
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows, with no false negatives.

    ``component_id`` is the lowest id in the connected component, where fingerprints are linked if
    their Hamming distance is at most ``max_distance``. Rows with a null id are not linked and get
    a null component. Duplicate rows are preserved. No task holds more than
    ``max_bucket_variants`` variants at once.
    """
    fingerprints = materialize(
        fingerprints.select("doc_id", F.col("fingerprint").alias("key"))
    )
    by_fingerprint = fingerprints.dropna().groupBy("key")
    distinct = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = distinct.select(F.struct("id", "key").alias("node"))
    prefixes = _bucket_variant_prefixes(
        nodes, math.ceil(max_distance / 2), max_bucket_variants
    )
    node_type = prefixes.schema["node"].dataType
    edges = group_without_coalescing(prefixes, "depth", "bucket").applyInArrow(
        lambda bucket: _link_collisions(bucket, max_distance),
        StructType().add("node", node_type).add("other", node_type),
    )
    components = (
        component_ids(edges)
        .union(distinct.filter(F.col("copies") > 1).select("key", "id"))
        .groupBy("key")
        .agg(F.min("component_id").alias("lowest"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return measured_lookup(fingerprints, components, ["key"]).select(
        "doc_id", F.col("key").alias("fingerprint"), component_id.alias("component_id")
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of ``bits`` set, ordered by popcount."""
    values = [1 << bit for bit in bits]
    masks = [
        sum(subset) for n in range(radius + 1) for subset in combinations(values, n)
    ]
    return np.array(masks, np.uint64)


def _bucket_variant_prefixes(
    nodes: DataFrame, radius: int, max_bucket_variants: int
) -> DataFrame:
    """Return ``(node, stem, depth, bucket)`` for each variant of the lowest ``depth`` bits.

    Those bits are the bucket key. Near-duplicates skew towards a few buckets, so an oversized
    bucket is repeatedly split on additional bits until it fits.
    """
    prefixes = nodes.withColumn("stem", F.col("node.key"))
    n_flipped = F.bit_count(F.col("stem").bitwiseXOR(F.col("node.key")))
    depth, max_load, finalized = (
        0,
        max(nodes.count(), 1) * _hamming_ball_size(BITS, radius),
        [],
    )
    while True:
        bits_needed = math.ceil(math.log2(1.5 * max_load / max_bucket_variants))
        bits = range(
            depth,
            min(depth + min(max(bits_needed, _FEWEST_NEW_BITS), _MOST_NEW_BITS), BITS),
        )
        depth = bits.stop
        prefixes = (
            prefixes.withColumn(
                "mask", F.explode(F.lit(_flip_masks(bits, radius).view(np.int64)))
            )
            .select("node", F.col("stem").bitwiseXOR(F.col("mask")).alias("stem"))
            .filter(n_flipped <= radius)
            .withColumns(
                {"depth": F.lit(depth), "bucket": F.shiftleft("stem", BITS - depth)}
            )
        )
        remaining_variants = [
            _hamming_ball_size(BITS - depth, radius - n_flips)
            for n_flips in range(radius + 1)
        ]
        bucket_loads = prefixes.groupBy("bucket").agg(
            F.sum(F.lit(remaining_variants)[n_flipped]).alias("load")
        )
        skewed_buckets = materialize(
            bucket_loads.filter(F.col("load") > max_bucket_variants)
        )
        max_load = skewed_buckets.agg(F.max("load")).first()[0]
        if max_load is None or depth == BITS:
            return reduce(lambda acc, df: acc.union(df), finalized, prefixes)
        joined = measured_lookup(prefixes, skewed_buckets, ["bucket"])
        finalized.append(joined.filter(F.col("load").isNull()).drop("load"))
        prefixes = materialize(
            joined.filter(F.col("load").isNotNull()).select("node", "stem")
        )


def _link_collisions(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Expand a bucket's prefixes and return edges linking fingerprints that share a variant."""
    nodes = whole(bucket["node"])
    fingerprints = nodes.field("key").to_numpy().view(np.uint64)
    variants, source_rows = _expand_variants(
        bucket, fingerprints, math.ceil(max_distance / 2)
    )

    sorted_variants = np.sort(variants)
    shared_variants = sorted_variants[~changes(sorted_variants)]
    shared_variants = shared_variants[changes(shared_variants)]
    collision_ids = lookup_indices(variants, shared_variants)
    colliding = np.flatnonzero(collision_ids >= 0)
    collision_ids = collision_ids[colliding]
    source_rows = source_rows[colliding].astype(np.int64)
    flips = variants[colliding] ^ fingerprints[source_rows]

    # If two fingerprints sharing a variant are in range, both are in range of the one nearest to
    # that variant. Pairing each with the nearest thus gives the same components as all pairs.
    nearest = np.full(len(shared_variants), np.iinfo(np.int64).max)
    np.minimum.at(
        nearest,
        collision_ids,
        np.bitwise_count(flips).astype(np.int64) * len(nodes) + source_rows,
    )
    nearest_rows = nearest[collision_ids] % len(nodes)
    # Skip pairs that flip the same bit: they also collide on the variant without that flip.
    pairs = np.sort(
        (source_rows * len(nodes) + nearest_rows)[
            flips & (shared_variants[collision_ids] ^ fingerprints[nearest_rows]) == 0
        ]
    )
    left, right = np.divmod(pairs[changes(pairs)], len(nodes))
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )

    roots = local_connected_components(nodes, left[is_match], right[is_match])
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes.take(linked), "other": nodes.take(roots[linked])})


def _expand_variants(
    bucket: pa.Table, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a bucket's prefixes into all their variants, with the source row index of each."""
    prefixes = bucket["stem"].to_numpy().view(np.uint64)
    depth = bucket["depth"][0].as_py()
    masks = _flip_masks(range(depth, BITS), radius)
    flip_counts = np.bitwise_count(prefixes ^ fingerprints)
    variants, source_rows = [], []
    for n_flips in range(radius + 1):
        rows = np.flatnonzero(flip_counts == n_flips).astype(np.int32)
        allowed_masks = masks[: _hamming_ball_size(BITS - depth, radius - n_flips)]
        variants.append((prefixes[rows, None] ^ allowed_masks).ravel())
        source_rows.append(np.repeat(rows, len(allowed_masks)))
    return np.concatenate(variants), np.concatenate(source_rows)
