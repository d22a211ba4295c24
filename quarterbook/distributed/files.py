"""File system helpers that work with any Hadoop-compatible storage."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. Only these are ever deleted.
_own_folders: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses to report file paths."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def register_owned_folder(spark: SparkSession, folder: str) -> None:
    """Register a folder that this process is about to create. Paths that already exist are ignored."""
    if not exists(spark, folder):
        _own_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete the folder if this process owns it, and return whether it was owned."""
    if folder not in _own_folders:
        return False
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
    _own_folders.discard(folder)
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file without starting a Spark job."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` through the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
