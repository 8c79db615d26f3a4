"""File and folder operations for any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Callable
from contextlib import ExitStack, closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 2**20


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def plain_name(name: str) -> str:
    """Validate that ``name`` is a single, non-hidden folder name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, perhaps joined by '.', '_' or '-'"
        )
    return name


def list_partition_numbers(spark: SparkSession, parent: str, name: str) -> list[int]:
    """Return the values ``n`` of the ``<name>=<n>`` partitions in ``parent``, ascending."""
    fs, hadoop_path = _locate(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(int(value) for key, _, value in entries if key == name)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_atomically_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Atomically create the folder ``path``, unless it already exists.

    ``write_fn`` writes to a hidden sibling folder, which Spark's readers ignore, and a single
    rename commits it. The write can be retried after a failure without overwriting anything.
    """
    if not exists(spark, path):
        temp_path = _make_temp_sibling_path(path)
        write_fn(temp_path)
        rename(spark, temp_path, path)


def _make_temp_sibling_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")


def concatenate_part_files(
    spark: SparkSession,
    folder: str,
    path: str,
    header: str,
    footer: str,
    skip_bytes: int = 0,
) -> None:
    """Concatenate ``header``, any Spark part files in ``folder`` and ``footer`` into a new file.

    Bytes are streamed without parsing, omitting the first ``skip_bytes`` of the first part file.
    Gzipped part files are decompressed while copying.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    source_fs, source_path = _locate(spark, folder)
    statuses = (
        source_fs.listStatus(source_path) if source_fs.exists(source_path) else []
    )
    parts = [
        status.getPath()
        for status in statuses
        if status.getPath().getName().startswith("part-")
    ]
    temp_path = _make_temp_sibling_path(path)
    target_fs, temp_hadoop_path = _locate(spark, temp_path)
    with closing(target_fs.create(temp_hadoop_path, False)) as out_stream:
        out_stream.write(header.encode())
        for index, part in enumerate(parts):
            with ExitStack() as stack:
                in_stream = stack.enter_context(closing(source_fs.open(part)))
                if part.getName().endswith(".gz"):
                    gzip_stream = spark._jvm.java.util.zip.GZIPInputStream(
                        in_stream, _COPY_BUFFER_BYTES
                    )
                    in_stream = stack.enter_context(closing(gzip_stream))
                in_stream.skipNBytes(0 if index else skip_bytes)
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    in_stream, out_stream, _COPY_BUFFER_BYTES
                )
        out_stream.write(footer.encode())
    rename(spark, temp_path, path)


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class TemporaryFolder:
    """A new, uniquely named folder in ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, f"scratch-{uuid4().hex}")
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
