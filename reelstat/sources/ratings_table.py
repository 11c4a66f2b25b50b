"""A stored ratings table in buckets by movie, loaded one delivery at a time.

The rows of a movie lie in one bucket, whichever delivery brought them, so jobs that
group or join ratings by movie read the table without a shuffle. Each delivery is a
partition of its own with a mark that is set once it is complete. A load that
stopped half-way has no mark: readers leave it out, and the next load replaces it.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources import files
from reelstat.sources.schemas import RATINGS_SCHEMA

BUCKETS = 32
_LOADED = "_loaded"


def create_ratings_table(spark: SparkSession, table: str, folder: str) -> None:
    """Register `table`, which is kept in `folder`; an existing table stays as it is."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RATINGS_SCHEMA)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} ({columns}, delivery STRING) USING parquet LOCATION '{folder}'
        PARTITIONED BY (delivery) CLUSTERED BY (item_id) SORTED BY (item_id) INTO {BUCKETS} BUCKETS""")


def loaded_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the deliveries that are complete."""
    marks = f"{folder.rstrip('/')}/{_LOADED}"
    return sorted(unquote(e.name) for e in files.list_dir(spark, marks)) if files.is_dir(spark, marks) else []


def write_delivery(ratings: DataFrame, table: str, name: str) -> None:
    """Put `ratings` in place of whatever the table holds of this delivery."""
    # Rows of a bucket go to one task, so each bucket gets one file.
    rows = ratings.select(*RATINGS_SCHEMA.names).repartition(BUCKETS, "item_id")
    delivery = name.replace("\\", "\\\\").replace("'", "\\'")
    ratings.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (delivery = '{delivery}') SELECT * FROM {{rows}}", rows=rows)


def load_delivery(ratings: DataFrame, table: str, folder: str, name: str) -> bool:
    """Load a delivery unless it is complete already; returns whether it was loaded.

    Loads of one table must follow one another.
    """
    spark = ratings.sparkSession
    create_ratings_table(spark, table, folder)
    if name in loaded_deliveries(spark, folder):
        return False
    write_delivery(ratings, table, name)
    files.make_dirs(spark, f"{folder.rstrip('/')}/{_LOADED}/{quote(name, safe='')}")
    return True


def bucket_of(item_id: str | Column) -> Column:
    """The bucket, from 0, in which Spark keeps a movie."""
    return F.pmod(F.hash(item_id), F.lit(BUCKETS))


def read_ratings_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """The ratings of all complete deliveries."""
    return spark.table(table).where(F.col("delivery").isin(loaded_deliveries(spark, folder))).select(*RATINGS_SCHEMA.names)
