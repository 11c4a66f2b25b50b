"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from reelstat.session import checkpoint_root
from reelstat.sources.files import hadoop_path


def new_shared_folder(spark, name: str) -> str:
    """A new folder below `spark.checkpoint.dir`; it goes when the session's JVM ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    fs, hpath = hadoop_path(spark, path)
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def save_shared(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and return a DataFrame that reads it.

    This cuts lineage: what follows survives lost executors without computing
    `df` again, and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{new_shared_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
