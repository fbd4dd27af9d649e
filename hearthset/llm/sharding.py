"""Sharding with jump consistent hashing (Lamping and Veach, 2014), implemented in pure Spark SQL.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Adding a shard moves a proportional share of rows to it from the other shards; no other rows move.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthset.workspace import materialize

# Multiplier of the paper's 64-bit linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757

_LOW_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard in ``[0, n_shards)``. A null key is treated as 0, which always maps to shard 0."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        next_shard = F.floor(
            (state["shard"] + 1) * (2.0**31 / (F.shiftright(state["high"], 1) + 1))
        )
        return F.when(
            next_shard < n_shards,
            _next_lcg_state(state["high"], state["low"], next_shard),
        ).otherwise(state)

    def run_jump_batch(state: Column, _: Column) -> Column:
        has_converged = jump(state, _)["shard"] == state["shard"]
        return F.when(has_converged, state).otherwise(
            F.aggregate(iterations, state, jump)
        )

    # A key needs about ln(n) jumps, and n at worst. Two nested loops cover the worst case at a typical cost of sqrt(n).
    iterations = F.array_repeat(F.lit(0), math.isqrt(n_shards) + 1)
    key = F.coalesce(key.cast("long"), F.lit(0))
    initial_state = _next_lcg_state(
        F.shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_BITS_MASK),
        F.lit(0).cast("long"),
    )
    return F.aggregate(iterations, initial_state, run_jump_batch)["shard"].cast("int")


def compute_shard(df: DataFrame, key: str, n_shards: int) -> Column:
    """Return each row's shard. An integer ``key`` is used directly; other types are hashed first."""
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return jump_hash(F.col(key) if is_integer else F.xxhash64(key), n_shards)


def assign_shard_slots(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the zero-based row number within the shard.

    Slots are ordered by ``key``, nulls first; rows with equal keys share a shard and get consecutive slots
    in arbitrary order. Rows are sorted globally and numbered within each partition, so neither a shard nor
    a hot key has to fit in one task. All other columns pass through, and empty input produces empty output.
    """
    passthrough_cols = df.drop("shard", "slot").columns
    order_col, first_id_col, offset_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("place", "first", "n_before")
    )
    sharded = df.withColumns(
        {order_col: F.col(key), "shard": compute_shard(df, key, n_shards)}
    )
    partitioned = sharded.withColumn("slot", F.spark_partition_id()).repartitionByRange(
        "shard", order_col, "slot"
    )
    ordered = partitioned.sortWithinPartitions("shard", order_col).withColumn(
        order_col, F.monotonically_increasing_id()
    )
    # The generated IDs are consecutive within a partition. "slot" temporarily holds the partition ID.
    materialized = materialize(ordered.withColumn("slot", F.spark_partition_id()))
    shard_window = Window.partitionBy("shard").orderBy("slot")
    offsets = materialized.groupBy("shard", "slot").agg(
        F.min(order_col).alias(first_id_col), F.count("*").alias("n")
    )
    offsets = offsets.select(
        "shard",
        "slot",
        first_id_col,
        (F.sum("n").over(shard_window) - F.col("n")).alias(offset_col),
    )
    # Safe to broadcast: the data is sorted, so there are at most (shards + partitions) offsets.
    with_offsets = materialized.join(F.broadcast(offsets), ["shard", "slot"])
    slot = F.col(offset_col) + F.col(order_col) - F.col(first_id_col)
    return with_offsets.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols),
        "shard",
        slot.alias("slot"),
    )


def find_moved_rows(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when scaling from ``n_shards`` up to ``new_n_shards``, with their new ``shard``."""
    return df.withColumn("shard", compute_shard(df, key, new_n_shards)).filter(
        F.col("shard") >= n_shards
    )


def write_shards(df: DataFrame, key: str, n_shards: int, path: str) -> None:
    """Write ``df`` as evenly sized Parquet files, partitioned by ``shard``. ``path`` must not already exist."""
    sharded = df.withColumn("shard", compute_shard(df, key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _next_lcg_state(high: Column, low: Column, shard: Column) -> Column:
    """Compute the next LCG state, ``key * _LCG_MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid long overflow."""
    # Treating the multiplier's low half as negative keeps both halves within 31 bits.
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = (_LCG_MULTIPLIER & _LOW_BITS_MASK) - 2**32
    next_low = low * multiplier_low + 1
    next_high = (
        (high * multiplier_low).bitwiseAND(_LOW_BITS_MASK)
        + low * multiplier_high
        + F.shiftright(next_low, 32)
    )
    halves = next_high.bitwiseAND(_LOW_BITS_MASK).alias("high"), next_low.bitwiseAND(
        _LOW_BITS_MASK
    ).alias("low")
    return F.struct(*halves, shard.alias("shard"))
