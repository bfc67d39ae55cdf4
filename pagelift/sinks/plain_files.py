"""Write exports as single files at user-specified paths, which Spark's writers do not support.

The lines have already been formatted, sorted and written as part files in parallel. A single task streams each file's
parts into a staging file, then moves it to the target path with one rename. A lost or duplicated task therefore never
leaves a partial file. Each call creates its own staging directory and removes it afterwards.
"""

import errno
import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagelift.storage import stage
from pagelift.task_files import resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 2**20
_WRITTEN_FILE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "sha256": pa.string()}
)
_INVALID_PATH_ERRNOS = (errno.EEXIST, errno.ENOTDIR, errno.ENAMETOOLONG)


def merge_part_files(
    files: DataFrame, output_dir: str, tasks: int | None = None
) -> DataFrame:
    """Concatenate the part files in each row's ``parts`` directory into ``file_path`` under ``output_dir``.

    Both directories must have a URI scheme. Returns each ``file_path`` with the written file's ``size_bytes`` and
    ``sha256``. An existing file is overwritten, but conflicting paths are never deleted: both values are null if the
    target is a directory, one of its parents is a file, or the path is too long for the filesystem.
    """
    staging_dir = f"_drafts-{uuid.uuid4().hex}"

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(output_dir)
        for batch in batches:
            results = [
                row | _write_merged_file(fs, root, staging_dir, **row)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _WRITTEN_FILE_SCHEMA)

    tasks = tasks or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = files.select("file_path", "parts").repartition(tasks, "file_path")
    driver_fs, driver_root = resolve_filesystem(output_dir)
    driver_fs.create_dir(f"{driver_root}/{staging_dir}")
    try:
        return stage(
            partitioned_df.mapInArrow(
                merge_partition, from_arrow_schema(_WRITTEN_FILE_SCHEMA)
            )
        )
    finally:
        driver_fs.delete_dir(f"{driver_root}/{staging_dir}")


def _write_merged_file(
    fs: FileSystem, root: str, staging_dir: str, file_path: str, parts: str
) -> dict:
    target_path = f"{root}/{file_path}"
    staging_path = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
    if not _prepare_target_path(fs, target_path):
        return {}
    digest = hashlib.sha256()
    with fs.open_output_stream(staging_path, compression=None) as stream:
        for chunk in _read_part_chunks(parts):
            digest.update(chunk)
            stream.write(chunk)
    fs.move(staging_path, target_path)
    return {
        "size_bytes": fs.get_file_info(target_path).size,
        "sha256": digest.hexdigest(),
    }


def _prepare_target_path(fs: FileSystem, target_path: str) -> bool:
    """Create the parent directories of ``target_path``, and return whether it is usable as a file path."""
    try:
        fs.create_dir(posixpath.dirname(target_path))
        return fs.get_file_info(target_path).type != FileType.Directory
    except OSError as error:
        if error.errno in _INVALID_PATH_ERRNOS:
            return False
        raise


def _read_part_chunks(parts: str) -> Iterator[bytes]:
    fs, parts_dir = resolve_filesystem(parts)
    file_infos = fs.get_file_info(FileSelector(parts_dir))
    for part_path in sorted(
        info.path for info in file_infos if info.base_name.startswith("part-")
    ):
        with fs.open_input_stream(part_path, compression=None) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk
