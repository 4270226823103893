"""Storage helpers for output directories and for scratch space that survives executor loss.

Paths are resolved through the Hadoop FileSystem API, so they may be on HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hearthcast.concurrency import map_concurrently
from hearthcast.functions.columns import quoted
from hearthcast.session import get_shared_dir

_FINISHED = "_FINISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write a completion marker to record that ``directory`` is fully written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{_FINISHED}")
    file_system.create(hadoop_path, True).close()


def list_finished_dir_numbers(
    spark: SparkSession, parent: str, prefix: str
) -> list[int]:
    """Return the sorted ``n`` of each ``<parent>/<prefix><n>`` that has a completion marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}*/{_FINISHED}"
    )
    directories = (
        marker.getPath().getParent() for marker in file_system.globStatus(pattern) or []
    )
    return sorted(
        int(directory.getName().removeprefix(prefix)) for directory in directories
    )


def list_dir_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the sorted ``n`` of each ``<parent>/<prefix><n>``, including incomplete directories."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/{prefix}*")
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    )
    return sorted(int(name.removeprefix(prefix)) for name in names)


def ensure_dir(spark: SparkSession, directory: str) -> bool:
    """Create a directory if it does not exist, and return whether it was created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` to a single small JSON file, overwriting any existing file."""
    encoded = json.dumps(content).encode()
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as file:
        file.write(encoded)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def enable_checkpoints(spark: SparkSession) -> None:
    """Checkpoint to the shared directory by default, so MLlib can truncate lineage in long fits."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, or else a unique path for this run in the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory, deleted when the application exits."""
    directory = resolve_output_dir(spark, None, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return directory


class OwnedDirs:
    """Tracks the directories created by this run, so that it never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, directory: str) -> str:
        """Create and track a directory. An existing directory is reused but not tracked."""
        if ensure_dir(self._spark, directory):
            self._made.add(directory)
        return directory

    def remove(self, directory: str) -> None:
        """Delete a directory if this run created it."""
        if directory in self._made:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, directory)
            file_system.delete(hadoop_path, True)
            self._made.remove(directory)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new directory under the shared directory and delete it when the block exits."""
    owned_dirs = OwnedDirs(spark)
    directory = owned_dirs.make(resolve_output_dir(spark, None, purpose))
    try:
        yield directory
    finally:
        owned_dirs.remove(directory)


def write_table(
    rows: DataFrame,
    output_dir: str | None,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting any existing one, and read it back."""
    spark = rows.sparkSession
    path = f"{resolve_output_dir(spark, output_dir, table_name)}/{table_name}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(rows.schema).parquet(path).select(*map(quoted, rows.columns))
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently, each under its name, and read them back."""
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, written_dfs))


def stage_to_disk(rows: DataFrame, table_name: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to a scratch directory and reading it back.

    Later reads benefit from column pruning, and losing an executor triggers no recomputation.
    """
    return write_table(
        rows, create_scratch_dir(rows.sparkSession, table_name), table_name
    )


def get_cache_capacity(spark: SparkSession) -> int:
    """Return a lower bound on the executors' total storage memory, in bytes.

    Spark's list includes the driver, so the largest entry is excluded when there are several.
    """
    statuses = spark._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    sizes = sorted(statuses.apply(i)._1() for i in range(statuses.size()))
    return sum(sizes[:-1] or sizes)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffled_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Reuse the shuffle output of ``rows`` across queries in a ``with`` block, then delete it.

    Without this, each query repeats the shuffle and its files remain until garbage collection.
    Cleanup is skipped if ``rows`` has no input files, as it may depend on an RDD that other jobs
    are reading.
    """
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.rdd()
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
        )
    finally:
        if len(rows._jdf.inputFiles()):
            jvm_rdd.cleanShuffleDependencies(True)
