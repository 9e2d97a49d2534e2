"""File system helpers for Spark paths, using Hadoop on the driver and Arrow inside tasks."""

import io
from contextlib import closing
from typing import IO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# By default a file stream ignores files over a week older than its newest, which could skip late downloads.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class StorageError(Exception):
    """A storage read failure. Not an `OSError`, which ZIP readers would treat as corrupt content."""


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    # With dotted attribute access, each segment of the class name would cost a separate JVM call.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as Spark reports it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match `pattern`, most recently modified first."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = sorted(
        fs.globStatus(hadoop_path) or (),
        key=lambda status: -status.getModificationTime(),
    )
    return [status.getPath().toString() for status in matches]


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Read a Parquet file's row count from its footer without running a Spark job."""
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        resolve_hadoop_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return reader.getRecordCount()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def list_folder_entries(url: str) -> list[pyarrow.fs.FileInfo]:
    """List a folder's direct children, or none if it is missing. Needs no session, so tasks can call it."""
    fs, path = _resolve(url)
    return fs.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))


def open_file(url: str) -> IO[bytes]:
    """Open a file for random access from Python. Needs no session, so tasks can call it."""
    fs, path = _resolve(url)
    return io.BufferedReader(
        _RandomAccessFile(fs.open_input_file(path)), buffer_size=1 << 20
    )


def create_file(url: str) -> pyarrow.NativeFile:
    """Create a file for a task to write sequentially."""
    fs, path = _resolve(url)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def publish_file(source: str, target: str) -> None:
    """Move a file to its final path from a task. Also succeeds if another task attempt has already published it."""
    fs, path = _resolve(target)
    try:
        fs.move(_resolve(source)[1], path)
    except OSError:
        if not fs.get_file_info(path).is_file:
            raise


def open_range(url: str, offset: int, length: int) -> pyarrow.NativeFile:
    """Open a byte range of a file for a task to read sequentially."""
    fs, path = _resolve(url)
    return fs.open_input_file(path).get_stream(offset, length)


class _RandomAccessFile(io.RawIOBase):
    """An Arrow file wrapper that keeps out-of-range seeks from being reported as storage read failures."""

    def __init__(self, file: pyarrow.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative offset {offset}")
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        self._position = min(max(origin + offset, 0), self._size)
        return self._position

    def readinto(self, buffer) -> int:
        try:
            data = self._file.read_at(
                min(len(buffer), self._size - self._position), self._position
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _resolve(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URL."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(url.replace("s3a://", "s3://", 1), safe=":/@")
    )
