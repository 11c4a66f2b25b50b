"""Small file-system helpers over Hadoop's FileSystem API.

Paths may use any scheme the session's Hadoop configuration knows (file://,
hdfs://, s3a://, ...). Only metadata (names, existence) passes through the
driver; data is always read and written by Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_file: bool
    length: int


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem of `path` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly inside a folder (not recursive)."""
    fs, hpath = hadoop_path(spark, path)
    return [
        Entry(
            path=st.getPath().toString(),
            name=st.getPath().getName(),
            is_file=bool(st.isFile()),
            length=int(st.getLen()),
        )
        for st in fs.listStatus(hpath)
    ]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    fs.mkdirs(hpath)


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move `src` to `dst`, replacing an existing file at `dst` in one step.

    Uses FileContext's overwrite rename, which is atomic on HDFS and local
    file systems, so readers see either the old file or the new one.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fs, _ = hadoop_path(spark, dst)
    qualified_dst = fs.makeQualified(dst_path)
    parent = qualified_dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(qualified_dst.toUri(), conf)
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(src_path), qualified_dst, options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
