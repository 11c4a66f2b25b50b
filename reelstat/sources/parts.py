"""Finding the CSV parts of a result folder and merging them into one file.

Parts are the files directly inside the folder whose names end in `.csv`;
markers such as `_SUCCESS`, other files and sub-folders are ignored. Merging
parses the parts as CSV (quoted line breaks stay inside their record), checks
that every part carries the same header, and writes one headed file through a
single-partition write into a scratch folder beside the destination, which is
then moved over the destination in one rename. The source parts stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources import files
from reelstat.sources.delimited import RESULT_SEP


class HiddenPartsError(ValueError):
    """A part has a name that Spark's readers skip, so its rows would be lost."""


class NoPartsError(FileNotFoundError):
    """A result folder is missing or holds no CSV part."""


def discover_parts(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the `.csv` files directly inside `folder`, sorted by name.

    Spark skips files whose names start with `_` or `.`; such a part is an error.
    """
    if not files.is_dir(spark, folder):
        raise NoPartsError(f"result folder does not exist: {folder}")
    parts = sorted(
        (e for e in files.list_dir(spark, folder) if e.is_file and e.name.endswith(".csv")),
        key=lambda e: e.name,
    )
    if not parts:
        raise NoPartsError(f"no .csv part file directly inside {folder}")
    _refuse_hidden([e.path for e in parts])
    return [e.path for e in parts]


def _refuse_hidden(parts: Sequence[str]) -> None:
    hidden = [p for p in parts if p.rsplit("/", 1)[-1].startswith(("_", "."))]
    if hidden:
        raise HiddenPartsError(f"Spark skips files with these names, rename them: {hidden}")


def _read_parts(spark: SparkSession, parts: Sequence[str], sep: str) -> DataFrame:
    # Headers are compared as they are written; the caller's session keeps its settings.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return (
        exact.read.format("csv")
        .option("sep", sep)
        .option("header", "true")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .load(list(parts))
    )


def part_row_counts(spark: SparkSession, folder: str, sep: str = RESULT_SEP) -> DataFrame:
    """One row per part of `folder`: file_name and data_rows (records after the header)."""
    parts = discover_parts(spark, folder)
    # Spark reports file names URL-encoded.
    encoded = [files.hadoop_path(spark, p)[1].toUri().getRawPath().rsplit("/", 1)[-1] for p in parts]
    names = spark.createDataFrame(
        [(p.rsplit("/", 1)[-1], e) for p, e in zip(parts, encoded)], "file_name string, encoded string"
    )
    rows = (
        spark.read.format("csv")
        .option("sep", sep)
        .option("header", "true")
        .option("multiLine", "true")
        .load(parts)
        .select(F.col("_metadata.file_name").alias("encoded"))
        .groupBy("encoded")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    return names.join(rows, "encoded", "left").select(
        "file_name", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows")
    )


def consolidate_parts(
    spark: SparkSession, parts: Sequence[str], destination: str, sep: str = RESULT_SEP
) -> str:
    """Merge headed CSV parts into one headed file at `destination`; returns its path.

    Empty parts are skipped, parts with a different header make it fail, and a
    data row equal to the header stays data. Values pass through as text with
    no trimming. An existing file at `destination` is replaced.
    """
    _refuse_hidden(parts)
    non_empty = [p for p in parts if files.is_file(spark, p) and _length(spark, p) > 0]
    if not non_empty:
        raise NoPartsError(f"no non-empty part among {len(parts)} given parts")
    merged = _read_parts(spark, non_empty, sep)
    parent = destination.rstrip("/").rsplit("/", 1)[0]
    scratch = f"{parent}/_merge-{uuid.uuid4().hex}"
    (
        merged.repartition(1)
        .write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(scratch)
    )
    written = [e for e in files.list_dir(spark, scratch) if e.is_file and e.name.endswith(".csv")]
    if len(written) != 1:
        raise RuntimeError(f"expected one merged part in {scratch}, found {len(written)}")
    files.rename_replacing(spark, written[0].path, destination)
    files.remove_own_folder(spark, scratch)
    return destination


def consolidate_folder(
    spark: SparkSession, folder: str, destination: str, sep: str = RESULT_SEP
) -> str:
    """Find the parts of a result folder and merge them into one export file."""
    return consolidate_parts(spark, discover_parts(spark, folder), destination, sep)


def read_text_export(spark: SparkSession, path: str, sep: str = RESULT_SEP) -> DataFrame:
    """A merged export parsed back with every column as text and no trimming."""
    return _read_parts(spark, [path], sep)


def _length(spark: SparkSession, path: str) -> int:
    fs, hpath = files.hadoop_path(spark, path)
    return int(fs.getFileStatus(hpath).getLen())
