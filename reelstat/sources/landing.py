"""Landing raw datasets into the input zone, once.

A dataset counts as present when its name exists in the zone as a plain file,
or as a folder holding the `_SUCCESS` completion marker. Present datasets are
neither read nor changed. A folder without the marker is the leftover of an
interrupted landing and is landed again, replacing it.

A missing dataset is copied line for line by Spark tasks (`text` in, `text`
out, lines split only at LF), so bytes pass unchanged, invalid UTF-8 and CR
included, and large files copy in parallel. A file whose quoted fields may hold line
breaks is copied by one task, so that no record is cut in two. A last line without line
feed gets one. The copy writes the marker last,
so a stop part-way leaves a folder that the next run lands again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources import files

SUCCESS_MARKER = "_SUCCESS"
RAW_DATASETS = ("ratings", "movies", "users")
#: Datasets with quoted fields, which may hold line breaks.
QUOTED_DATASETS = ("movies",)
_WHOLE_FILE = str(1 << 62)


def is_landed(spark: SparkSession, path: str) -> bool:
    if files.is_file(spark, path):
        return True
    return files.is_dir(spark, path) and files.is_file(
        spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}"
    )


def land_dataset(spark: SparkSession, source: str, target: str, quoted: bool = False) -> None:
    """Copy one raw dataset, line for line, into `target` (a folder of parts).

    With `quoted`, each source file stays in one part.
    """
    if quoted:
        spark = spark.newSession()
        spark.conf.set("spark.sql.files.maxPartitionBytes", _WHOLE_FILE)
        spark.conf.set("spark.sql.files.openCostInBytes", _WHOLE_FILE)
    lines = spark.read.option("lineSep", "\n").text(source)
    lines.write.mode("overwrite").option("lineSep", "\n").text(target)


def ingest_missing(
    spark: SparkSession, sources: Mapping[str, str], input_zone: str
) -> DataFrame:
    """Land each dataset of `sources` (name -> raw file) that `input_zone` lacks.

    Returns one row per dataset: dataset and action ('landed' or 'skipped').
    """
    report = []
    for name, source in sources.items():
        target = f"{input_zone.rstrip('/')}/{name}"
        if is_landed(spark, target):
            report.append((name, "skipped"))
        else:
            land_dataset(spark, source, target, name in QUOTED_DATASETS)
            report.append((name, "landed"))
    return spark.createDataFrame(report, "dataset string, action string")
