"""Utilities for shared scratch storage and for materializing and caching intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PACKAGE_ARCHIVE = "hearthset-package.zip"
_shipping = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach: ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthset-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/hearthset-{purpose}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system that Spark can read."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def list_folder_entries(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_directory, size_bytes, mtime_ms)`` for each entry, paging lazily through the listing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        yield entry.getPath().getName(), entry.isDirectory(), entry.getLen(), entry.getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark would use."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_frame(spark, schema)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    _write_bytes(spark, path, text.encode())


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(content)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = new_folder_path(spark, "scratch")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from ``create_scratch_folder`` and delete it when the context exits."""
    path = create_scratch_folder(spark)
    try:
        yield path
    finally:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
        filesystem.delete(hadoop_path, True)


class ScratchTables:
    """Track a loop's scratch tables so that each can be deleted once no later iteration reads it."""

    def __init__(self):
        self._folders: dict[DataFrame, str] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to a new scratch table and return a DataFrame that reads from it."""
        folder = create_scratch_folder(frame.sparkSession)
        frame.write.parquet(f"{folder}/rows")
        stored_df = frame.sparkSession.read.schema(frame.schema).parquet(
            f"{folder}/rows"
        )
        self._folders[stored_df] = folder
        return stored_df

    def keep_only(self, *retained_dfs: DataFrame | None) -> None:
        """Delete all tables created by ``store`` except those backing ``retained_dfs``."""
        for stored_df in self._folders.keys() - set(retained_dfs):
            filesystem, hadoop_path = _get_filesystem_and_path(
                stored_df.sparkSession, self._folders.pop(stored_df)
            )
            filesystem.delete(hadoop_path, True)

    def clear(self) -> None:
        """Delete all tables created by ``store``."""
        self.keep_only()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch table, which survives executor loss and has a known size."""
    return ScratchTables().store(frame)


@contextmanager
def temporary(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the context exits. Useful in loops."""
    scratch_tables = ScratchTables()
    try:
        yield scratch_tables.store(frame)
    finally:
        scratch_tables.clear()


def materialize_with_count(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count the rows matching ``condition`` in the same pass."""
    observed_df, get_count = observe_count(frame, condition)
    return materialize(observed_df), get_count()


def observe_count(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Callable[[], int]]:
    """Count the rows matching ``condition`` as a side effect of the DataFrame's next action.

    Returns the DataFrame to run the action on and a function that returns the count afterwards.
    """
    observation = Observation()
    observed_df = frame.observe(observation, F.expr(f"count_if({condition}) AS n"))
    return observed_df, lambda: observation.get["n"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` on the executors until the context exits. Unlike ``materialize``, this leaves no files behind."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small writes can use cores left idle by a large one."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so that executors can import it without installing it."""
    package_dir = Path(__file__).parent
    with _shipping:
        is_shipped = any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if is_shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{create_scratch_folder(spark)}/{_PACKAGE_ARCHIVE}"
        _write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))


def ship_classes(spark: SparkSession, classes: Mapping[str, bytes]) -> None:
    """Bundle compiled Java classes, keyed by fully qualified name, into a JAR and add it to the session."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for class_name in classes:
            archive.writestr(
                f"{class_name.replace('.', '/')}.class", classes[class_name]
            )
    path = f"{create_scratch_folder(spark)}/hearthset-{uuid.uuid4().hex}.jar"
    _write_bytes(spark, path, buffer.getvalue())
    spark.sql(f'ADD JAR "{qualify_path(spark, path)}"')
