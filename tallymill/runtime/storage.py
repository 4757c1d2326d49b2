"""File system access for both the driver and the executors.

Spark resolves a location once, with :func:`qualify_uri`. Arrow file systems can then open the
resulting URI anywhere on the cluster.
"""

import os
import re
from typing import BinaryIO

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile, fs
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

Location = str | os.PathLike

_URI_RE = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILE_URI_PREFIX = "file:///"
# Maps Arrow S3 option names to Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
OFFSET_WRITES = "spark.tallymill.offsetWrites"
# Cached connections are serialized to tasks along with the functions that use them.
_connections: dict[str, tuple[FileSystem, str]] = {}


def qualify_uri(spark: SparkSession, location: Location) -> str:
    """Resolve a location to a fully qualified URI, as Spark's readers and writers would."""
    file_system, path = _in_hadoop(spark, os.fspath(location))
    uri = file_system.makeQualified(path).toString()
    configure_arrow_s3(spark, uri)
    return uri


def configure_arrow_s3(spark: SparkSession, uri: str) -> None:
    """Configure Arrow to use Spark's endpoint and credentials for an S3 bucket."""
    root_uri = _get_filesystem_root(uri)
    bucket = _URI_RE.fullmatch(uri)["host"]
    if root_uri.startswith("s3:") and root_uri not in _connections:
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            option: conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or conf.get(f"fs.s3a.{name}")
            for option, name in _S3_SETTINGS.items()
        }
        if any(options.values()):
            _connections[root_uri] = fs.S3FileSystem(**options), bucket


def get_size_bytes(spark: SparkSession, location: Location) -> int:
    """Return the total size of a file or folder on any file system that Spark can read."""
    file_system, path = _in_hadoop(spark, os.fspath(location))
    return file_system.getContentSummary(path).getLength()


def escape_glob(uri: str) -> str:
    """Escape a URI so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", uri)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it."""
    root_uri = _get_filesystem_root(uri)
    if root_uri not in _connections:
        _connections[root_uri] = FileSystem.from_uri(root_uri)
    file_system, root_path = _connections[root_uri]
    return file_system, re.sub(
        "/+", "/", f"{root_path}/{_URI_RE.fullmatch(uri)['path']}"
    )


def supports_offset_writes(spark: SparkSession, uri: str) -> bool:
    """Return whether multiple tasks can write to the same file concurrently.

    A mount may be backed by an object store or a caching client, where concurrent writes lose
    data, so they must be explicitly enabled with the ``OFFSET_WRITES`` setting.
    """
    return (
        _get_filesystem_root(uri) == _FILE_URI_PREFIX
        and spark.conf.get(OFFSET_WRITES, "false").lower() == "true"
    )


def is_missing_or_empty(spark: SparkSession, uri: str) -> bool:
    """Return whether a folder is missing or empty, without fetching its full listing."""
    file_system, path = _in_hadoop(spark, uri)
    return not (
        file_system.exists(path) and file_system.listStatusIterator(path).hasNext()
    )


def can_concatenate(spark: SparkSession, uri: str) -> bool:
    """Return whether the file system supports native file concatenation."""
    file_system, path = _in_hadoop(spark, uri)
    return file_system.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, sources: list[str], target: str) -> None:
    """Natively concatenate files into a new file in the same folder. May delete the sources."""
    file_system, path = _in_hadoop(spark, target)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    source_paths = spark.sparkContext._gateway.new_array(hadoop_path, len(sources))
    source_paths[:] = [hadoop_path(source) for source in sources]
    file_system.create(path).close()
    file_system.concat(path, source_paths)


def can_rename_between(source: str, target: str) -> bool:
    """Return whether a file can be moved between two existing folders without copying."""
    if _get_filesystem_root(source) != _get_filesystem_root(target):
        return False
    if _get_filesystem_root(source) != _FILE_URI_PREFIX:
        return True
    return os.stat(locate(source)[1]).st_dev == os.stat(locate(target)[1]).st_dev


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, path = locate(uri)
    return file_system.open_input_file(path)


def create_file(uri: str, offset: int | None = None) -> NativeFile | BinaryIO:
    """Open a file for writing without compression, regardless of its extension.

    Writing at an ``offset`` requires :func:`supports_offset_writes` and does not truncate the file.
    """
    file_system, path = locate(uri)
    if offset is None:
        return file_system.open_output_stream(path, compression=None)
    file = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    file.seek(offset)
    return file


def create_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = locate(uri)
    file_system.create_dir(path)


def file_size(uri: str) -> int | None:
    """Return the size of a file in bytes, or ``None`` if there is no such file."""
    file_system, path = locate(uri)
    info = file_system.get_file_info(path)
    return info.size if info.type == FileType.File else None


def list_subfolders(folder: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or ``[]`` if ``folder`` is missing."""
    return [entry.base_name for entry in _entries(folder) if not entry.is_file]


def rename(source: str, target: str) -> None:
    """Rename a file within one file system, overwriting any existing target file."""
    file_system, path = locate(source)
    file_system.move(path, locate(target)[1])


def _in_hadoop(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _entries(folder: str) -> list[FileInfo]:
    file_system, path = locate(folder)
    entries = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def _get_filesystem_root(uri: str) -> str:
    parsed = _URI_RE.fullmatch(uri)
    scheme = _ARROW_SCHEMES.get(parsed["scheme"], parsed["scheme"])
    return f"{scheme}://{parsed['host'] or ''}/"
