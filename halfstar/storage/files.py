"""Filesystem operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any path that Spark can write to.
"""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from file sizes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, length and modification time of every data file at or under ``path``, without reading contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    count, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}-{digest}"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children. Return an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid two Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return (
        f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        if len(paths)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    filesystem, temp_path = resolve_filesystem(spark, f"{path}.{uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, resolve_filesystem(spark, path)[1]):
        raise OSError(f"could not create {path}")
