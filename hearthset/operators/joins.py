"""Join helpers that salt skewed keys and prefilter when one side is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.operators.bloom import probe_filter, build_filter

# Broadcast limits, in 8-byte key hashes or 72-byte Bloom filter blocks.
# At KEYS_PER_BLOCK keys per block, the filter's false positive rate is about 5%.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BLOCKS = 2_500_000
KEYS_PER_BLOCK = 70

# Skip file pruning when more than this many files match.
MAX_PRUNING_FILES = 20_000

# A hot key accounts for at least 0.1% of the rows, so there are at most 1,000 hot keys.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 1000
N_SALTS = 512


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Drop rows whose keys are not in ``lookup`` without a shuffle, if its size allows a broadcast filter.

    Unmatched rows may remain, so an exact join must follow. Unless ``n_keys`` is given, ``lookup`` is
    counted here and should be cached or materialized.
    """
    n_keys = lookup.count() if n_keys is None else n_keys
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    if n_keys <= MAX_BROADCAST_KEYS:
        hashes = lookup.selectExpr(f"{_key_hash_sql(keys)} AS wanted_hash")
        return df.join(
            F.broadcast(hashes), F.expr(f"{_key_hash_sql(keys)} = wanted_hash"), "semi"
        )
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        bloom_filter = F.broadcast(build_filter(lookup, keys, n_blocks))
        return (
            probe_filter(df, keys, bloom_filter, n_blocks)
            .filter("maybe_seen")
            .drop("maybe_seen")
        )
    return df


def prune_files(scan: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restrict a table scan to files containing a key from ``lookup``, unless too many files match.

    Finding the files reads only the key columns, which pays off when other columns hold image data.
    """
    files = (
        prefilter_by_keys(scan.select(*keys, "_metadata.file_path"), lookup, keys)
        .select("file_path")
        .distinct()
    )
    paths = [row.file_path for row in files.take(MAX_PRUNING_FILES + 1)]
    return (
        scan
        if len(paths) > MAX_PRUNING_FILES
        else scan.filter(F.col("_metadata.file_path").isin(paths))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with too many rows for one task, using a single-pass top-k sketch."""
    sketch_sql = f"approx_top_k({_key_hash_sql(keys)}, {MAX_HOT_KEYS})"
    top_keys, n_rows = df.selectExpr(sketch_sql, "count(*)").first()
    return [key for key, n in top_keys if n >= max(MIN_HOT_ROWS, n_rows / MAX_HOT_KEYS)]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key; ``how`` is inner, left, semi or anti.

    Hot keys are spread across tasks by salting with a hash of the row, which is deterministic on
    task retries. Only the lookup rows for hot keys are replicated. Detecting hot keys costs a pass
    over ``df``; pass their hashes as ``hot`` if a cheaper DataFrame can provide them.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    n_salts = f"IF({_key_hash_sql(keys)} IN ({', '.join(f'{key}L' for key in hot)}), {N_SALTS}, 1)"
    salted = df.selectExpr("*", f"int(pmod(xxhash64(*), {n_salts})) AS salt")
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS salt")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
