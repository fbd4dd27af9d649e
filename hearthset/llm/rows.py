"""Row ID assignment, sampling and filtering for a corpus whose document IDs may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthset.workspace import materialize, materialize_with_count

# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 500_000

_SAMPLE_HASH_RANGE = 2**62


def assign_row_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return ``rows`` with a unique ``row_id``, and the row count. Materializing keeps IDs stable across task retries."""
    return materialize_with_count(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )


def sample_distinct(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash, so the result does not depend on partitioning."""
    sample_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.1 * size + 20) / max(1, df.count()))
    sampled = materialize(
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .withColumn("lot", sample_hash)
    )
    max_hash = (
        sampled.select("lot").orderBy("lot").limit(size).agg(F.max("lot")).first()[0]
    )
    return sampled.filter(F.col("lot") <= (max_hash or 0)).drop("lot")


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text).alias("text_hash")


def exclude_by_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join ``docs`` with ``excluded_keys`` on ``doc_id`` and ``text_hash``.

    Texts are shuffled only if there are too many excluded keys to broadcast. In that case the hot
    keys are still broadcast and filtered out first, to avoid skew in the shuffle join.
    """
    keys, n_keys = materialize_with_count(
        excluded_keys.groupBy("doc_id", "text_hash").count()
    )
    if n_keys <= MAX_BROADCAST_ROWS:
        return _join_on_doc_keys(docs, F.broadcast(keys), "anti")
    n_rows = keys.agg(F.sum("count")).first()[0]
    hot_keys = keys.filter(F.col("count") > n_rows / MAX_BROADCAST_ROWS)
    return _join_on_doc_keys(
        _join_on_doc_keys(docs, F.broadcast(hot_keys), "anti"),
        keys.hint("shuffle_hash"),
        "anti",
    )


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` and ``text_hash`` in ``keys``, deduplicating map-side first."""
    if n_keys <= MAX_BROADCAST_ROWS:
        return _join_on_doc_keys(docs, F.broadcast(keys), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    return _join_on_doc_keys(
        docs.dropDuplicates(["doc_id", "text"]), keys.hint("shuffle_hash"), "semi"
    )


def _join_on_doc_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` with ``keys`` on ``doc_id`` (null-safe) and ``text_hash``."""
    keys = keys.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    return docs.join(
        keys,
        docs["doc_id"].eqNullSafe(keys["id"])
        & (text_hash(docs["text"]) == keys["hash"]),
        how,
    )
