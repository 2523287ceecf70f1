"""Directory listing and small-file I/O on any file system that Spark is configured for."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob characters in a location, so that readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_file_sizes(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> dict[str, int]:
    """Map each file in a folder that matches a glob to its size in bytes, sorted by name."""
    matches = _glob(spark, folder, pattern)
    return dict(
        sorted((m.getPath().getName(), m.getLen()) for m in matches if m.isFile())
    )


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the files and subfolders in a folder that match a glob pattern."""
    return [match.getPath().getName() for match in _glob(spark, folder, pattern)]


def read_bytes(spark: SparkSession, location: str, limit: int = 1 << 30) -> bytes:
    """Read up to `limit` bytes from the start of a file."""
    fs, path = resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readNBytes(limit))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file atomically, by writing a temporary file and renaming it."""
    fs, path = resolve_path(spark, location)
    temp_path = path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or folder within one file system; the destination must not exist."""
    (fs, source), (_, target) = resolve_path(spark, location), resolve_path(
        spark, new_location
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {location} to {new_location}")


def replace_with_backup(
    spark: SparkSession, staged: str, location: str, kept_at: str
) -> None:
    """Move `staged` to `location`, backing up existing data to `kept_at`; roll back on failure."""
    target_existed = exists(spark, location)
    if target_existed:
        move(spark, location, kept_at)
    try:
        move(spark, staged, location)
    except Exception:
        if target_existed:
            move(spark, kept_at, location)
        raise


def copy(spark: SparkSession, location: str, new_location: str) -> None:
    """Copy a file; the destination must not exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    source = resolve_path(spark, location)
    target = resolve_path(spark, new_location)
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, *target, delete_source, overwrite, hadoop_conf
    )


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    fs, path = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return list(fs.globStatus(path) or [])
