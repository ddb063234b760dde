"""Map-side pre-aggregation that reduces the number of rows to clean and shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

# Each task buffers this much before aggregating, so its memory use does not grow with its input.
_MAX_BUFFER_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 10_000


def compute_partial_sums(
    df: DataFrame,
    amount_col: str,
    count_col: str,
    packed_by: Sequence[str] = (),
    max_bytes: int = _MAX_BUFFER_BYTES,
) -> DataFrame:
    """Sum ``amount_col`` and count its values as ``count_col``, grouped by all other columns.

    There is no shuffle or sort, so a key may have several rows that still need a final aggregation.
    Rows with the same ``packed_by`` values are packed into one, with the other columns collected
    into aligned arrays.
    """
    # Use positional aliases, since Spark and Arrow both parse a dot in a name as a nested field.
    aliases = {name: f"c{i}" for i, name in enumerate([*df.columns, count_col])}
    dtypes = {
        aliases[name]: dtype for name, dtype in [*df.dtypes, (count_col, "bigint")]
    }
    keys = [aliases[name] for name in df.columns if name != amount_col]
    pack_keys = [aliases[name] for name in packed_by]
    array_cols = [name for name in dtypes if pack_keys and name not in pack_keys]
    amount_alias = aliases[amount_col]
    count_alias = aliases[count_col]

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(keys, use_threads=False)
        sums = groups.aggregate([(amount_alias, "sum"), (amount_alias, "count")])
        sums = sums.rename_columns(
            {f"{amount_alias}_sum": amount_alias, f"{amount_alias}_count": count_alias}
        )
        if pack_keys:
            groups = sums.group_by(pack_keys, use_threads=False)
            sums = groups.aggregate([(name, "list") for name in array_cols])
            sums = sums.rename_columns({f"{name}_list": name for name in array_cols})
        return sums.select(list(dtypes)).to_batches(_ROWS_PER_BATCH)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= max_bytes:
                yield from aggregate_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    dtypes |= {name: f"array<{dtypes[name]}>" for name in array_cols}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    aliased_df = df.toDF(*[aliases[name] for name in df.columns])
    return aliased_df.mapInArrow(aggregate_partition, schema).toDF(*aliases)
