"""Loading the landed tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the ratings tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self._get("ratings")

    @property
    def movies(self) -> DataFrame:
        return self._get("movies")

    @property
    def users(self) -> DataFrame:
        return self._get("users")

    @property
    def genres(self) -> DataFrame:
        return self._get("genres")

    @property
    def occupations(self) -> DataFrame:
        return self._get("occupations")
