"""Streaming deduplication of a landing table with bounded state.

The state store evicts an id once event time has advanced past its retention period. A watermark alone would also
drop any row arriving after that, even one that was produced on time but whose file was copied late. The stream
therefore indexes which files contain which days, and looks up a late row's id in the earlier files for its day.
The result is independent of file arrival order, and only late rows require a second read.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthset.functions.times import utc_epoch_day
from hearthset.operators.joins import prefilter_by_keys
from hearthset.sources.daily_table import DailyTable
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.tables import read_files
from hearthset.streaming.dedup import deduplicate_first_seen
from hearthset.streaming.runner import for_each_batch, get_or_create_state_param
from hearthset.workspace import exists, temporary

_FETCH_DAY_EXPR = utc_epoch_day("fetched_at")
_ARRIVAL_SCHEMA = "file_path string, fetched_at timestamp"


class ExpiringSeenSet:
    """Track the ``key`` values that stream ``name`` has read from ``table``. Rows sharing a key are exact duplicates.

    State covers the UTC day of the latest ``fetched_at`` and the preceding ``retention_days``, fixed on first use.
    An older row is treated as new if the file containing its earlier occurrence has been deleted.
    """

    def __init__(
        self,
        dataset: DatasetFolder,
        name: str,
        table: str,
        key: str,
        retention_days: int,
    ):
        self._dataset = dataset
        self._name = name
        self._table = table
        self._key = key
        self._n_days = get_or_create_state_param(
            dataset, f"{name}_days", lambda: retention_days
        )
        arrivals_path = dataset.path(f"checkpoints/{name}_arrivals")
        self._arrivals = DailyTable(
            dataset.spark, arrivals_path, StructType.fromDDL(_ARRIVAL_SCHEMA)
        )

    def for_each_batch(
        self,
        landing_df: DataFrame,
        columns: Sequence[str],
        batch_handler: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``batch_handler`` with the key, ``fetched_at`` and ``columns`` of each micro-batch's unseen rows."""
        select_exprs = [self._key, "fetched_at", *columns]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary(batch_df) as materialized_df:
                arrivals_df = (
                    materialized_df.filter("file_path IS NOT NULL")
                    .select("file_path", "fetched_at")
                    .distinct()
                )
                self._arrivals.commit(arrivals_df, batch_id)
                unseen_df = materialized_df.filter("file_path IS NULL").drop(
                    "file_path"
                )
                latest_day = self._arrivals.newest_day(batch_id)
                is_expired = (
                    "false"
                    if latest_day is None
                    else f"{_FETCH_DAY_EXPR} < {latest_day - self._n_days}"
                )
                if (late_arrivals_df := arrivals_df.filter(is_expired)).isEmpty():
                    batch_handler(unseen_df, batch_id)
                    return
                with temporary(
                    self._read(late_arrivals_df)
                    .filter(is_expired)
                    .selectExpr(*select_exprs)
                    .distinct()
                ) as late_df:
                    seen_keys_df = self._read(
                        self._arrivals.near(late_arrivals_df, 0, batch_id)
                    ).select(self._key)
                    unseen_late_df = late_df.join(
                        prefilter_by_keys(
                            seen_keys_df, late_df, [self._key]
                        ).distinct(),
                        self._key,
                        "anti",
                    )
                    batch_handler(
                        unseen_df.filter(f"NOT ({is_expired})").unionByName(
                            unseen_late_df
                        ),
                        batch_id,
                    )

        # The extra day keeps the watermark behind the start of the oldest retained day.
        watermarked_df = landing_df.selectExpr(*select_exprs).withWatermark(
            "fetched_at", f"{self._n_days + 1} days"
        )
        file_days_df = landing_df.selectExpr(
            "_metadata.file_path",
            f"timestamp_seconds({_FETCH_DAY_EXPR} * 86400L) AS fetched_at",
        )
        combined_df = deduplicate_first_seen(
            watermarked_df, [self._key, "fetched_at"]
        ).unionByName(file_days_df, allowMissingColumns=True)
        for_each_batch(combined_df, self._dataset, self._name, process_batch)

    def _read(self, arrivals_df: DataFrame) -> DataFrame:
        spark = arrivals_df.sparkSession
        uris = arrivals_df.select("file_path").distinct().collect()
        return read_files(
            spark, self._table, [uri for (uri,) in uris if exists(spark, unquote(uri))]
        )
