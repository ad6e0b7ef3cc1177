"""File utilities built on the session's Hadoop FileSystem."""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write options that disable Spark's own success marker, so :func:`write_success_marker` can write it later.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a PyArrow-compatible URI, for tasks that write files directly."""
    return get_qualified_uri(spark, path).replace("s3a://", "s3://", 1)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the write to this directory completed, based on the success marker, which is written last."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, path: str) -> None:
    write_text(spark, f"{path}/{SUCCESS_MARKER}", "")


def _list_statuses(spark: SparkSession, path: str) -> list:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted file and directory names directly under ``path``, or an empty list if it does not exist."""
    return sorted(status.getPath().getName() for status in _list_statuses(spark, path))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the directories directly under ``path``."""
    return sorted(
        status.getPath().getName()
        for status in _list_statuses(spark, path)
        if status.isDirectory()
    )


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the largest file directly under ``path``, or 0 if there is none."""
    return max(
        (status.getLen() for status in _list_statuses(spark, path) if status.isFile()),
        default=0,
    )


def list_dirs_at_depth(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Return the relative paths of the directories exactly ``depth`` levels below ``path``."""
    names = list_subdirs(spark, path)
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_dirs_at_depth(spark, f"{path}/{name}", depth - 1)
    ]


def get_max_numeric_entry(spark: SparkSession, path: str) -> int:
    """Return the highest numeric name in :func:`list_entries`, or 0 if there is none."""
    return max(
        (int(name) for name in list_entries(spark, path) if name.isdecimal()), default=0
    )


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, dest_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dest_path.getParent())
    if fs.exists(dest_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], dest_path
    ):
        raise OSError(f"could not move {source} to {destination}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Only use this on paths that the caller created and exclusively owns."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file atomically by renaming a temporary file, so a crash never leaves a partial file at ``path``."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
