"""Stateful processing that converts file writes into deltas for a folder's totals.

State holds the latest write for each file. Files are hashed into buckets, and each bucket is one state store
key: a backlog costs one Python call per bucket instead of one per file, and a small micro-batch reads and
rewrites only the few buckets that it touches.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthset.workspace import ship_package

CHANGE_SCHEMA = "source string, n_images bigint, n_bytes bigint"


def compute_size_changes(writes_df: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``CHANGE_SCHEMA`` deltas from a stream of ``source``, ``filename``, ``modified_at`` and ``size_bytes``.

    A new file adds one image and its size; an overwrite adds only its size delta. The latest write wins, with ties
    going to the largest, so stale and duplicate writes are ignored. ``n_buckets`` must not change for a checkpoint.
    """
    ship_package(writes_df.sparkSession)
    keyed_df = writes_df.selectExpr(
        f"pmod(hash(filename), {n_buckets}) AS bucket",
        "xxhash64(filename) AS file",
        "source",
        "unix_micros(modified_at) AS time",
        "size_bytes",
    )
    writes_by_bucket = keyed_df.mapInPandas(
        _keep_latest_writes, keyed_df.schema
    ).groupBy("bucket")
    return writes_by_bucket.applyInPandasWithState(
        _update_bucket_state,
        CHANGE_SCHEMA,
        "files binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _keep_latest_writes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest write per file in each batch to reduce shuffle skew from frequently overwritten files."""
    for pdf in batches:
        yield pdf.sort_values(["time", "size_bytes"]).drop_duplicates(
            ["bucket", "file"], keep="last"
        )


def _update_bucket_state(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_rows = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, 3
    )
    latest_writes = {
        file_hash: (mtime, size) for file_hash, mtime, size in state_rows.tolist()
    }
    for pdf in batches:
        changes = []
        for source, file_hash, mtime, size in zip(
            pdf.source, pdf.file, pdf.time, pdf.size_bytes, strict=True
        ):
            previous = latest_writes.get(file_hash)
            if previous is None or (mtime, size) > previous:
                latest_writes[file_hash] = mtime, size
                changes.append(
                    (source, 1, size)
                    if previous is None
                    else (source, 0, size - previous[1])
                )
        if changes:
            yield pd.DataFrame(changes, columns=["source", "n_images", "n_bytes"])
    state.update(
        (
            np.array(
                [(file_hash, *write) for file_hash, write in latest_writes.items()],
                np.int64,
            ).tobytes(),
        )
    )
