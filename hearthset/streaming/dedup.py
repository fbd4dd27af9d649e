"""Stateful deduplication for skewed streams, where one hot key may account for a third of the rows.

``dropDuplicates`` shuffles every row for a key to one task. An aggregation combines rows map-side before
the shuffle, and its state store keeps the cost of a micro-batch independent of the number of keys already seen.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable


def deduplicate_first_seen(
    df: DataFrame, keys: Sequence[str], known_df: DataFrame | None = None
) -> DataFrame:
    """Emit each key once, with its minimum row from the first micro-batch that contains it.

    Requires update output mode. Keys in the ``known_df`` stream are never emitted, and state never expires.
    """
    return _emit_min_row_updates(
        df,
        keys,
        ["batch_time", *(name for name in df.columns if name not in keys)],
        known_df,
    )


def deduplicate_keep_min(
    df: DataFrame, keys: Sequence[str], known_df: DataFrame | None = None
) -> DataFrame:
    """Like ``deduplicate_first_seen``, but re-emit a key whenever a row that sorts lower arrives."""
    return _emit_min_row_updates(
        df,
        keys,
        [*(name for name in df.columns if name not in keys), "batch_time"],
        known_df,
    )


def stream_key_snapshot(
    dataset: DatasetFolder,
    name: str,
    template_df: DataFrame,
    read_keys: Callable[[], DataFrame],
) -> DataFrame:
    """Snapshot the distinct keys from ``read_keys`` on the first call and stream them all in the first micro-batch.

    The keys have the schema of ``template_df``. After that batch they are in the state store and are not read again.
    """
    key_table = KeyedTable(
        dataset.spark,
        dataset.path(f"checkpoints/{name}_history"),
        template_df.schema,
        template_df.columns,
    )
    if not key_table.versions():
        key_table.commit(read_keys().distinct(), 0)
    return dataset.spark.readStream.schema(template_df.schema).parquet(
        f"{key_table.path}/version=0"
    )


def _emit_min_row_updates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    known_df: DataFrame | None,
) -> DataFrame:
    """Emit each key's minimum row by ``order_by`` when it changes, i.e. when it has the latest batch timestamp."""
    flagged_df = df.selectExpr("*", "false AS is_known")
    if known_df is not None:
        flagged_df = flagged_df.unionByName(
            known_df.selectExpr("*", "true AS is_known"), allowMissingColumns=True
        )
    agg_exprs = exprs(
        f"min(struct({', '.join(order_by)})) AS least",
        "max(batch_time) AS latest",
        "any(is_known) AS is_known",
    )
    return (
        flagged_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*keys)
        .agg(*agg_exprs)
        .filter("least.batch_time = latest AND NOT is_known")
        .select(*keys, "least.*")
        .select(df.columns)
    )
