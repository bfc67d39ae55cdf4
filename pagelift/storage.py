"""Helpers for persisting intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

#: A function that materializes a DataFrame: :func:`checkpoint` or :func:`stage`.
Saver = Callable[[DataFrame], DataFrame]

# Disable hidden ``.crc`` checksum files. Only affects ``file:`` paths.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pagelift-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path in the shared directory."""
    return str(out_dir) if out_dir else f"{shared_folder(spark)}/out-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically on the driver and executors."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_files(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths matching a glob under ``directory``, on any file system that Spark can read."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, directory, pattern)
    )


def has_files(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path under ``directory`` matches the glob."""
    return len(_glob(spark, directory, pattern)) > 0


def has_content(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has an entry that Spark would read. Stops listing at the first match."""
    fs, hadoop_path = _hadoop_path(spark, directory)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries and entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _hadoop_path(spark, path)
    (fs.getRaw() if fs.getScheme() == "file" else fs).create(hadoop_path, False).close()


def replace_folder(
    spark: SparkSession, staging_dir: str, target_dir: str, backup_dir: str
) -> None:
    """Rename ``staging_dir`` to ``target_dir``. An existing target moves to ``backup_dir``, and back on failure."""

    def rename(src: str, dst: str) -> None:
        dst_path = _hadoop_path(spark, dst)[1]
        if not (
            fs.mkdirs(dst_path.getParent())
            and fs.rename(_hadoop_path(spark, src)[1], dst_path)
        ):
            raise OSError(f"{src} could not be renamed to {dst}")

    fs, target_path = _hadoop_path(spark, target_dir)
    if target_existed := fs.exists(target_path):
        rename(target_dir, backup_dir)
    try:
        rename(staging_dir, target_dir)
    finally:
        if target_existed and not fs.exists(target_path):
            rename(backup_dir, target_dir)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from downstream plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(inline(lit(None).cast(ArrayType(struct_type.toNullable()))))
        .limit(0)
    )


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return ``rows.write`` with the options common to all outputs."""
    return rows.write.options(**_NO_CHECKSUM_OPTIONS)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so that later reads benefit from column pruning.

    Unlike a checkpoint, this also resets Catalyst's size estimate. An iterative self-join would otherwise square the
    estimate on each iteration, until planning takes longer than execution.
    """
    path = output_folder(rows.sparkSession)
    writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observed(
    materialize: Saver, rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return ``materialize(rows)`` and the aggregate metrics computed in the same pass."""
    observation = Observation()
    saved_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this block instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence:
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
    fs, hadoop_path = _hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def _hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
