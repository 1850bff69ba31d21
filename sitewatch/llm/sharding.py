"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, shiftright, struct, when, xxhash64
from pyspark.sql.types import IntegralType

from sitewatch.operators.joins import broadcast_if_small
from sitewatch.session import materialize

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard id of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        next_shard = (shard[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard[active_idx] = next_shard[in_range]
    return shard


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Compute each row's shard id. Integer keys are used as is, others are hashed, and null is 0."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    key_col = df[key]
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = key_col.cast("long") if is_integer else xxhash64(key_col)
    return jump_hash_udf(when(key_col.isNotNull(), numeric_key).otherwise(0))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    slice_bits: int = 8,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, which shuffles each shard deterministically and preserves the
    relative order of the remaining rows when shards are added. Each shard is numbered in parallel
    in ``2 ** slice_bits`` slices; the slice count does not affect the result.

    Rows with equal keys, including null, share a shard and get consecutive slots. For skewed keys,
    pass distinguishing columns in ``spread_by`` to salt the hash and distribute the rows across
    the shard's slots and slices. Existing ``shard`` and ``slot`` columns are replaced, and all
    other columns pass through unchanged. Empty input gives empty output.
    """
    sharded = df.select(
        struct(*df.drop("shard", "slot")).alias("row"),
        compute_shard_id(df, key, num_shards).alias("shard"),
        xxhash64(df[key], *spread_by).alias("lot"),
    ).withColumn("slice", shiftright("lot", 64 - slice_bits))
    offset_sql = "sum(count) OVER (PARTITION BY shard ORDER BY slice) - count AS before"
    sizes = sharded.groupBy("shard", "slice").count()
    offsets = materialize(sizes.selectExpr("shard", "slice", offset_sql))
    slot_sql = "before + row_number() OVER (PARTITION BY shard, slice ORDER BY lot) - 1 AS slot"
    with_offsets = sharded.join(
        broadcast_if_small(offsets, bound=offsets), ["shard", "slice"]
    )
    return with_offsets.selectExpr("row.*", "shard", slot_sql)


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": compute_shard_id(df, key, num_shards),
        "new_shard": compute_shard_id(df, key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard <> new_shard")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
