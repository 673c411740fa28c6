"""Small files in the storage that Spark uses: listing, reading, and creating each of them once."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, sorted; none when it does not exist."""
    target, files = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(target)) if files.exists(target) else []


def read_text(spark: SparkSession, path: str) -> str:
    target, files = _file_system(spark, path)
    stream = files.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another path, at which nothing may be yet."""
    start, files = _file_system(spark, source)
    end, _ = _file_system(spark, target)
    files.mkdirs(end.getParent())
    if files.exists(end) or not files.rename(start, end):
        raise OSError(f"could not move {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file whole or not at all; False, and no change, if it exists already.

    The text is written under a hidden name first, so a reader never sees a part of it.
    """
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    hidden, files = _file_system(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = files.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    target = jvm.org.apache.hadoop.fs.Path(path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(hidden, target, keep_existing)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception.getClass().getName()):
            raise
        files.delete(hidden, False)
        return False
