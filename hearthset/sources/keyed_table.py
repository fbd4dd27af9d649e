"""A versioned Parquet table that supports upserts without a full rewrite."""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthset.functions.sql import exprs
from hearthset.operators.dedup import last_per_key
from hearthset.operators.joins import prefilter_by_keys
from hearthset.workspace import cached, empty_frame, glob_paths, write_text

VERSIONS_PER_SNAPSHOT = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Changes go to a new ``version=N`` partition; reads take the latest version per key.

    A version is committed once Spark writes its ``_SUCCESS`` marker. An interrupted write leaves the table
    unchanged, and the next write reuses its version number. Concurrent writers are not supported.

    To avoid scanning the full history on every write, the current rows are periodically compacted into a
    snapshot sorted by key. Snapshots alternate between two directories, so one is always complete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    split_by: str | None = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and return the stored rows. Idempotent for a given version."""
        writer = df.select(*self.schema.names).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            f"{self.path}/version={version}",
            mode="overwrite",
            partitionBy=self.split_by,
        )
        return self._read([version]).drop("version")

    def start_with(self, df: DataFrame) -> None:
        """Commit ``df`` as version 0, unless the table already exists."""
        if not self.versions():
            self.commit(df, 0)

    def history(self, before: int | None = None) -> DataFrame:
        """Return all committed rows with their ``version``, optionally limited to versions below ``before``."""
        return self._read(
            [
                version
                for version in self.versions()
                if before is None or version < before
            ]
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        next_version = self.next_version()
        df = self._standing(next_version)
        return (
            last_per_key(df, self.keys, ["version"]) if next_version > 1 else df
        ).select(*self.schema.names)

    def upsert(
        self, df: DataFrame, order_by: Sequence[str], keep_first: bool = False
    ) -> None:
        """Commit the rows of ``df`` (one per key) that are new or sort after the stored row by ``order_by``.

        With ``keep_first``, the row that sorts first is kept instead. Upserts are idempotent.
        """
        version = self.next_version()
        upsert_condition = f"stored IS NULL OR struct({', '.join(order_by)}) {'<' if keep_first else '>'} stored"
        with self.beside_stored(df, order_by, version) as joined_df:
            self.commit(joined_df.filter(upsert_condition), version)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Sum ``increments_df`` by key and add the sums to the stored totals. Idempotent for a given version."""
        metric_cols = [name for name in self.schema.names if name not in self.keys]
        sums_df = increments_df.groupBy(*self.keys).agg(
            *exprs(*(f"sum({name}) AS {name}" for name in metric_cols))
        )
        total_exprs = [
            f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in metric_cols
        ]
        with self.beside_stored(sums_df, metric_cols, version) as joined_df:
            self.commit(joined_df.selectExpr(*self.keys, *total_exprs), version)

    @contextmanager
    def beside_stored(
        self, df: DataFrame, columns: Sequence[str], version: int
    ) -> Iterator[DataFrame]:
        """Yield ``df`` left-joined to each key's latest ``columns`` before ``version``, as the struct ``stored``.

        ``stored`` is null for new keys. Other columns are pruned, and a small batch does not shuffle a large table.
        """
        self._renew_snapshot(version)
        stored_df = self._standing(version).selectExpr(
            *self.keys, "version", f"struct({', '.join(columns)}) AS stored"
        )
        with ExitStack() as stack:
            if version > 0:
                stack.enter_context(cached(df))
                key_range = (
                    df.selectExpr(f"min({self.keys[0]})", f"max({self.keys[0]})")
                    .toArrow()
                    .to_pylist()[0]
                )
                stored_df = prefilter_by_keys(
                    stored_df.filter(
                        stored_df[self.keys[0]].between(*key_range.values())
                    ),
                    df,
                    self.keys,
                )
            yield df.join(
                last_per_key(stored_df, self.keys, ["version"]), list(self.keys), "left"
            )

    def _snapshot(self, before: int) -> tuple[int, int]:
        """Return the version count and directory index of the latest snapshot limited to versions below ``before``."""
        markers = glob_paths(self.spark, f"{self.path}/_snapshots/*/_BEFORE_*")
        matches = [re.search(r"(\d)/_BEFORE_(\d+)$", marker) for marker in markers]
        return max(
            (
                (int(match[2]), int(match[1]))
                for match in matches
                if int(match[2]) <= before
            ),
            default=(0, 1),
        )

    def _standing(self, before: int) -> DataFrame:
        """Union the latest usable snapshot with subsequent versions below ``before``, without deduplicating."""
        n_compacted, slot = self._snapshot(before)
        changes_df = self._read(range(n_compacted, before))
        if n_compacted == 0:
            return changes_df
        return changes_df.unionByName(
            self.spark.read.schema(changes_df.schema).parquet(
                f"{self.path}/_snapshots/{slot}"
            )
        )

    def _renew_snapshot(self, before: int) -> None:
        n_compacted, slot = self._snapshot(before)
        if before - n_compacted >= VERSIONS_PER_SNAPSHOT:
            path = f"{self.path}/_snapshots/{1 - slot}"
            latest_df = last_per_key(self._standing(before), self.keys, ["version"])
            latest_df.orderBy(*self.keys).write.parquet(path, mode="overwrite")
            write_text(self.spark, f"{path}/_BEFORE_{before}", "")

    def _read(self, versions: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return empty_frame(self.spark, schema)
        version_paths = [f"{self.path}/version={version}" for version in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*version_paths)
        )
