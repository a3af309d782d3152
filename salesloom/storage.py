"""File and folder operations that use the Hadoop FileSystem API to support any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from salesloom.errors import UnreadableFileError

MAX_FIRST_LINE_BYTES = 2**20
_READ_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of files and folders directly inside ``folder``, or 0 if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List the entries in ``folder``, skipping names that start with ``_`` or ``.`` as Spark does."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    named_statuses = (
        (status.getPath().getName(), status)
        for status in file_system.listStatus(hadoop_path)
    )
    return [
        Entry(
            name,
            f"{folder}/{name}",
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for name, status in named_statuses
        if not name.startswith(("_", "."))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    file_system, destination = _get_file_system_and_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(_get_file_system_and_path(spark, source)[1], destination):
        raise OSError(f"cannot move {source} to {target}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if another writer has already created it."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def set_modified(spark: SparkSession, path: str, modified_ms: int) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    file_system.setTimes(hadoop_path, modified_ms, -1)


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read a UTF-8 file up to its first line feed, decompressing if needed. Returns ``None`` for an empty file.

    Raises ``UnreadableFileError`` if the read fails. To avoid scanning the whole file, it also raises on CR-only
    line endings or a first line longer than ``MAX_FIRST_LINE_BYTES``.
    """
    buffer = bytearray()
    try:
        with closing(_open(spark, path)) as stream:
            while len(buffer) <= MAX_FIRST_LINE_BYTES and (
                chunk := stream.readNBytes(_READ_CHUNK_BYTES)
            ):
                buffer += chunk
                if re.search(rb"\n|\r[^\r]", buffer):
                    break
    except (Py4JJavaError, IllegalArgumentException) as error:
        raise UnreadableFileError(
            f"the file cannot be read: {getattr(error, 'java_exception', error)}"
        ) from error
    line = buffer.partition(b"\n")[0]
    if b"\r" in line.rstrip(b"\r"):
        raise UnreadableFileError("lines end in a carriage return alone")
    if len(line) > MAX_FIRST_LINE_BYTES:
        raise UnreadableFileError(
            f"the first line is longer than {MAX_FIRST_LINE_BYTES} bytes"
        )
    return line.decode(errors="replace") if buffer else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class OwnedFolder:
    """A folder that this run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.spark = spark
        self.path = path

    def remove(self) -> None:
        file_system, hadoop_path = _get_file_system_and_path(self.spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder inside ``parent``, and delete it when the block exits."""
    folder = OwnedFolder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    try:
        yield folder.path
    finally:
        folder.remove()


def _open(spark: SparkSession, path: str):
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    codec_factory_class = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_class(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    return (
        codec.createInputStream(file_system.open(hadoop_path))
        if codec
        else file_system.open(hadoop_path)
    )


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
