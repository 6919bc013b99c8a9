"""Helpers for small control files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def generate_token() -> str:
    return uuid.uuid4().hex[:16]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden and marker files, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, paths: list[str]) -> dict:
    """Hash the paths, sizes and modification times of all files at `paths` without opening them."""
    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    n_files, digest = file_listing.agg(count("*"), F.hex(bit_xor(file_hash))).first()
    return {"files": n_files, "digest": digest}


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _make_scratch_folder(spark: SparkSession, parent: str) -> str:
    path = join(parent, f"scratch-{generate_token()}")
    make_folder(spark, path)
    return path


def make_transient_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    path = _make_scratch_folder(spark, parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that this process created with a unique token."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under `parent` and delete it when the context exits."""
    path = _make_scratch_folder(spark, parent)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def replace_file(spark: SparkSession, staged_path: str, target: str) -> None:
    """Replace `target` with a staged file, atomically if the file system supports it."""
    hadoop, (fs, destination) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, target
    )
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        fs.makeQualified(hadoop.Path(staged_path)),
        fs.makeQualified(destination),
        options,
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, raising if `target` already exists."""
    fs, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically, so readers never see a partial write. It must not already exist."""
    temp_path = join(folder, f".{generate_token()}.partial")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, join(folder, name))
