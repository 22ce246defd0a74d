"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark can write to (local disk, HDFS, object
stores), which a ``os``-based helper would not.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files (not markers) directly under ``path``."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isFile())
    return sorted(n for n in names if not n.startswith(("_", ".")))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, such as ``folder/*/_SUCCESS``, in one request."""
    fs, hpath = _path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(hpath) or [])


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if it does not exist."""
    fs, hpath = _path(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of names, sizes and change times of all files under the paths."""
    held = hashlib.sha1()
    for path in paths:
        fs, hpath = _path(spark, path)
        files = fs.listFiles(hpath, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        held.update("\n".join([path, *sorted(found), ""]).encode())
    return held.hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if it exists already."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    fs, hdraft = _path(spark, draft)
    stream = fs.create(hdraft)
    stream.write(text.encode())
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(hdraft, jvm.org.apache.hadoop.fs.Path(path), no_options)
    except Py4JJavaError as error:
        fs.delete(hdraft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    claim(spark, path)
    return True


# Files and folders that this process made, the only ones it may delete.
_own: set[str] = set()


def claim(spark: SparkSession, path: str) -> None:
    """Remember a path that this process is about to make, or has just made."""
    _own.add(qualify(spark, path))


def is_own(spark: SparkSession, path: str) -> bool:
    """Whether this process made the path or a folder above it."""
    whole = qualify(spark, path)
    return any(whole == own or whole.startswith(f"{own}/") for own in _own)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process made."""
    if not is_own(spark, path):
        raise ValueError(f"{path} was not made by this process")
    fs, hpath = _path(spark, path)
    fs.delete(hpath, True)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (with scheme)."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())
