"""Publish file exports using a manifest-based commit protocol.

::

    manifests/<name>/version=N/    path, size and checksum of every file planned for export N
    manifests/<name>.json          the folders and manifest of the last committed export
    editions/<name>-K/             the folders of an export that conflicted with earlier ones

The manifest is written first, so a restarted run recognises the files of an interrupted one. The JSON commit marker
is written last, after all files have been read back and verified against the manifest. Files are never deleted, and
a file listed in a manifest is never given different content, so training jobs can keep reading an earlier export.
"""

import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.folders import with_file_content, write_files
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.listing import list_files
from hearthset.workspace import (
    empty_frame,
    make_folder,
    glob_paths,
    materialize,
    materialize_with_count,
    write_text,
)

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("size_bytes", "long")
    .add("content_md5", "string")
)

# Select expressions that compute the manifest's size and checksum columns from a file's ``content``.
CONTENT_STATS = ("bigint(length(content)) AS size_bytes", "md5(content) AS content_md5")


@dataclass(frozen=True)
class FileExport:
    """A named export that writes to the dataset's ``folders``, each of which must end in "/"."""

    dataset: DatasetFolder
    name: str
    folders: Sequence[str]

    def publish(
        self, plan: DataFrame, load_content: Callable[[DataFrame], DataFrame]
    ) -> tuple[str, DataFrame]:
        """Publish exactly the planned files. Return the edition and a manifest of the files as read back.

        ``plan`` has the manifest columns, plus any that ``load_content`` needs to return ``path`` and
        ``content`` for a subset of its rows. Only missing and corrupt files are written.

        The edition is the folders' path prefix within the dataset, initially "". If they contain a file that the plan
        drops or changes, or one that the export did not write, they are left untouched and a new edition is created.
        """
        spark = self.dataset.spark
        plan, n_planned = materialize_with_count(plan)
        manifests = KeyedTable(
            spark,
            self.dataset.path(f"manifests/{self.name}"),
            MANIFEST_SCHEMA,
            ["path"],
        )
        version = manifests.next_version()
        unchanged = _join_manifests(
            plan, manifests.history().filter(f"version = {version - 1}"), "semi"
        )
        edition, verified = self._edition_for(unchanged)
        root = self.dataset.path(edition)
        for folder in self.folders:
            make_folder(spark, root + folder)
        manifests.commit(plan, version)

        missing, n_missing = materialize_with_count(
            _join_manifests(plan, verified, "anti")
        )
        if n_missing:
            write_files(load_content(missing), root)
        paths = list_files(spark, root, self.folders).selectExpr("file_name AS path")
        files = verified.union(
            _build_manifest(
                paths.join(verified.hint("merge"), "path", "anti"), root, n_missing
            )
        )
        n_files, n_bytes = files.selectExpr(
            "count(*)", "coalesce(sum(size_bytes), 0)"
        ).first()
        if n_files != n_planned or not _join_manifests(files, plan, "anti").isEmpty():
            raise OSError(
                f"the files in {root} are not those that were written; the export is not committed"
            )

        commit = {
            "folders": [edition + folder for folder in self.folders],
            "n_files": n_files,
            "n_bytes": n_bytes,
        }
        commit["manifest"] = f"manifests/{self.name}/version={version}"
        write_text(
            spark,
            self.dataset.path(f"manifests/{self.name}.json"),
            f"{json.dumps(commit)}\n",
        )
        log.info(
            "published %d files in %s, of which %d had to be written",
            n_files,
            root,
            n_missing,
        )
        return edition, files

    def _edition_for(self, unchanged: DataFrame) -> tuple[str, DataFrame]:
        """Return the target edition and the ``unchanged`` files it already has with matching size and checksum."""
        spark = self.dataset.spark
        editions = glob_paths(spark, self.dataset.path(f"editions/{self.name}-*"))
        latest = max(
            (
                int(match[1])
                for path in editions
                if (match := re.search(r"-(\d+)$", path))
            ),
            default=1,
        )
        edition = f"editions/{self.name}-{latest}/" if latest > 1 else ""
        root = self.dataset.path(edition)
        existing = list_files(spark, root, self.folders).selectExpr("file_name AS path")
        if not (n_existing := existing.count()):
            return edition, empty_frame(spark, MANIFEST_SCHEMA)
        if conflict := existing.join(unchanged.hint("merge"), "path", "anti").first():
            log.warning(
                "%s%s is no part of this export, which therefore begins a new edition",
                root,
                conflict.path,
            )
            return f"editions/{self.name}-{latest + 1}/", empty_frame(
                spark, MANIFEST_SCHEMA
            )
        return edition, _join_manifests(
            _build_manifest(existing, root, n_existing), unchanged, "semi"
        )


def _build_manifest(paths: DataFrame, root: str, n_paths: int) -> DataFrame:
    """Build and materialize a manifest from the files' current content."""
    files = with_file_content(paths, root, "path", n_paths)
    return materialize(files.selectExpr("path", *CONTENT_STATS))


def _join_manifests(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.join(right.hint("merge"), MANIFEST_SCHEMA.names, how)
