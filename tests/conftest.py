from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

TABLE_NAMES = ("ratings", "movies", "users", "genres", "occupations")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _timestamps_as_micros(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols), [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
    ]


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    return value


def _sort_key(row):
    return tuple(
        (0, round(v, 6), "") if isinstance(v, float) else (1, 0.0, "" if v is None else str(v))
        for v in row
    )


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare two bags of rows; doubles within a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for left, right in zip(a, b):
        for x, y in zip(left, right):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (left, right)
            else:
                assert x == y, (left, right, Counter(a) - Counter(b))


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Spark result against DuckDB SQL over the same tables, as bags of rows."""
    df, ts_cols = _timestamps_as_micros(df)
    if ts_cols:
        replaced = ", ".join(f"epoch_us({c}) AS {c}" for c in ts_cols)
        sql = f"SELECT * REPLACE ({replaced}) FROM ({sql})"
    expected = con.sql(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_bag(actual, expected)
