"""Parquet tables with atomic commits.

Each write goes to a new directory, ``commit=<number>-<attempt>``, and becomes visible only once Spark has created its
``_SUCCESS`` marker. An interrupted write therefore leaves existing data readable, and the commit number makes retries
idempotent. Nothing is ever deleted: expiring old commits is up to the owner of the directory.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pagelift.storage import create_marker, empty_dataframe, find_files, writer

#: The writer option that controls whether the ``_SUCCESS`` marker is created.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Table:
    """A directory of numbered commits. The ``partition_by`` columns must be non-null strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def commits(self, before: int | None = None) -> dict[int, str]:
        """Return the completed commit directories by number, in order, limited to numbers below ``before`` if given."""
        commits = _list_commits(self.spark, self.path)
        return {
            number: commit_dir
            for number, commit_dir in commits.items()
            if before is None or number < before
        }

    def commit(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``rows`` as commit ``number`` (default: the next) unless it exists, and return the committed rows."""
        existing_commits = self.commits()
        if number is None:
            number = max(existing_commits, default=-1) + 1
        commit_dir = existing_commits.get(number)
        if commit_dir is None:
            commit_dir = _new_commit_folder(self.path, number)
            df_writer = writer(rows.select(*self.schema.names)).partitionBy(
                *self.partition_by
            )
            df_writer.option(SUCCESS_MARKER_OPTION, True).parquet(commit_dir)
        return self.read([commit_dir]).drop("commit")

    def read(self, commit_dirs: Sequence[str]) -> DataFrame:
        """Read the given commits, adding a ``commit`` column that sorts in commit order."""
        schema = StructType([*self.schema.fields, StructField("commit", StringType())])
        if not commit_dirs:
            return empty_dataframe(self.spark, schema)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
        )
        # Partition directory names do not distinguish an empty string from null.
        return rows.select(*schema.names).fillna("", self.partition_by)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all commits, or only those numbered below ``before``."""
        return self.read(list(self.commits(before).values())).drop("commit")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest commit, or the latest one numbered below ``before``."""
        return self.read(list(self.commits(before).values())[-1:]).drop("commit")


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``rows`` as the new version of the table at ``path``, and return the committed rows."""
    return Table(rows.sparkSession, path, rows.schema, partition_by).commit(rows)


@contextmanager
def next_commit(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new commit directory for writes that create no marker, and commit it only if the block succeeds."""
    commit_dir = _new_commit_folder(
        path, max(_list_commits(spark, path), default=-1) + 1
    )
    yield commit_dir
    create_marker(spark, f"{commit_dir}/_SUCCESS")


def published_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version published at ``path``."""
    return _list_folders(spark, path)[-1]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at ``path``."""
    return spark.read.parquet(published_folder(spark, path))


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows appended at ``path``, across all waves or batches."""
    return (
        spark.read.option("basePath", path)
        .parquet(*_list_folders(spark, path))
        .drop("commit")
    )


def _new_commit_folder(path: str, number: int) -> str:
    return f"{path}/commit={number:09d}-{uuid.uuid4().hex[:12]}"


def _list_folders(spark: SparkSession, path: str) -> list[str]:
    commit_dirs = list(_list_commits(spark, path).values())
    if not commit_dirs:
        raise FileNotFoundError(f"There is no complete commit at {path}")
    return commit_dirs


def _list_commits(spark: SparkSession, path: str) -> dict[int, str]:
    commit_dirs = [
        marker.removesuffix("/_SUCCESS")
        for marker in find_files(spark, path, "commit=*/_SUCCESS")
    ]
    return {
        int(commit_dir.rpartition("=")[2].partition("-")[0]): commit_dir
        for commit_dir in commit_dirs
    }
