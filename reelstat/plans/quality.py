"""Landing checks: defect reports, duplicates, re-ratings and quarantine.

Reports count each defect independently (one row can count in several checks)
and always return every check, so two landings can be compared line by line.
Row-level checks run as conditional counts in one aggregation pass; checks
against another table (unknown movie or user) first count rows per id, so the
anti-join sees one row per id rather than one per rating.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import epoch_to_timestamp, in_valid_time_range
from reelstat.operators.stats import dealt_by, latest_ratings
from reelstat.session import checkpoint_root
from reelstat.sources.schemas import GENRES
from reelstat.sources import files
from reelstat.sources.tables import Tables

# Canonical movie ids: a digit 1-9 followed only by digits.
CANONICAL_ID_PATTERN = r"^[1-9][0-9]*\z"
# Postal codes: exactly five characters, each a digit or an upper-case letter.
ZIP_PATTERN = r"^[0-9A-Z]{5}\z"
# Leading or trailing white space (Unicode white space).
OUTER_SPACE_PATTERN = r"(?U)^\s|\s\z"
# Characters that force quoting in a delimited export.
DELIMITER_CHARS_PATTERN = r"[|\"\\\r\n]"

def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _report(*parts: DataFrame) -> DataFrame:
    """Union one-row wide aggregates into (check, row_count) rows."""
    rows = [
        p.unpivot([], p.columns, "check", "row_count").select(
            "check", F.coalesce(F.col("row_count").cast("long"), F.lit(0)).alias("row_count")
        )
        for p in parts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _rows_without_match(
    ratings: DataFrame, key: str, lookup: DataFrame, lookup_key: str, check: str
) -> DataFrame:
    per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    ids = lookup.select(F.col(lookup_key).alias(key)).distinct()
    return per_key.join(ids, key, "left_anti").agg(F.sum("c").alias(check))


# Ratings.


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings rows delivered more than once (identical in all four columns)."""
    cols = ["user_id", "item_id", "rating", "timestamp"]
    return (
        dealt_by(ratings, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, item_id, rating, timestamp, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""


def repeat_ratings_same_user_item(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more distinct rating events."""
    events = ratings.select("user_id", "item_id", "rating", "timestamp").distinct()
    return (
        events.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("rating").alias("distinct_scores"),
        )
        .where(F.col("events") >= 2)
    )


REPEAT_RATINGS_SAME_USER_ITEM_SQL = """
WITH events AS (SELECT DISTINCT user_id, item_id, rating, timestamp FROM ratings)
SELECT user_id, item_id, count(*) AS events, count(DISTINCT rating) AS distinct_scores
FROM events GROUP BY user_id, item_id HAVING count(*) >= 2
"""


def latest_rating_per_user_item(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest event, highest on a tie."""
    latest = latest_ratings(ratings, ["user_id", "item_id"])
    return latest.select(
        "user_id", "item_id", "rating", epoch_to_timestamp("timestamp").alias("rated_at")
    )


LATEST_RATING_PER_USER_ITEM_SQL = """
SELECT user_id, item_id, arg_max(rating, (timestamp, rating)) AS rating,
       make_timestamp(max(timestamp) * 1000000) AS rated_at
FROM ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, item_id
"""


def ratings_quality_report(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Counts of each ratings defect; all nine checks, always.

    Equal rows are counted first; row checks and repeats both come from these counts.
    """
    rating, ts, copies = F.col("rating"), F.col("timestamp"), F.col("copies")
    rows_if = lambda cond: F.sum(F.when(cond, copies))
    cols = ["user_id", "item_id", "rating", "timestamp"]
    distinct_rows = dealt_by(ratings, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    row_checks = distinct_rows.agg(
        F.sum(copies).alias("total_rows"),
        rows_if(rating.isNull()).alias("null_rating"),
        rows_if(~rating.between(1, 5)).alias("rating_out_of_range"),
        rows_if(ts.isNull()).alias("null_timestamp"),
        rows_if(ts.isNotNull() & ~in_valid_time_range(ts)).alias("timestamp_out_of_range"),
        F.sum(copies - 1).alias("duplicate_rows"),
        rows_if(~F.col("item_id").rlike(CANONICAL_ID_PATTERN)).alias("noncanonical_item_id"),
    )
    return _report(
        row_checks,
        _rows_without_match(ratings, "item_id", movies, "id", "unknown_item"),
        _rows_without_match(ratings, "user_id", users, "id", "unknown_user"),
    )


RATINGS_QUALITY_REPORT_SQL = """
SELECT 'total_rows' AS "check", count(*) AS row_count FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'rating_out_of_range',
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) FROM ratings
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM ratings
UNION ALL SELECT 'timestamp_out_of_range', count(*) FILTER (
  WHERE timestamp IS NOT NULL AND NOT (timestamp >= 946684800 AND timestamp < 4102444800))
  FROM ratings
UNION ALL SELECT 'duplicate_rows',
  (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'unknown_item', count(*) FROM ratings
  WHERE item_id NOT IN (SELECT id FROM movies)
UNION ALL SELECT 'unknown_user', count(*) FROM ratings
  WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'noncanonical_item_id', count(*) FROM ratings
  WHERE NOT regexp_full_match(item_id, '[1-9][0-9]*')
"""


def validate_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every ratings row as stored, with `reason` = the first failed check or NULL.

    One movie or one user may hold a large share of all rating rows; adaptive
    execution splits such keys in the two lookups.
    """
    base = ratings.select("user_id", "item_id", "rating", "timestamp")
    known_items = movies.select(F.col("id").alias("item_id")).distinct().withColumn(
        "_known_item", F.lit(True)
    )
    known_users = users.select(F.col("id").alias("user_id")).distinct().withColumn(
        "_known_user", F.lit(True)
    )
    checked = base.join(known_items, "item_id", "left")
    checked = checked.join(known_users, "user_id", "left")
    rating, ts = F.col("rating"), F.col("timestamp")
    reason = (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~rating.between(1, 5), F.lit("rating_out_of_range"))
        .when(ts.isNull(), F.lit("null_timestamp"))
        .when(~in_valid_time_range(ts), F.lit("timestamp_out_of_range"))
        .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
        .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
    )
    return checked.select("user_id", "item_id", "rating", "timestamp", reason.alias("reason"))


def quarantine_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, output_dir: str
) -> tuple[str, str]:
    """Write valid rows and rejected rows (with reason) as two Parquet tables.

    Both tables come out of one pass: the validated rows are written once,
    partitioned by outcome. Returns the paths of the valid and quarantine tables;
    an outcome without rows leaves an empty table.
    """
    validated = validate_ratings(ratings, movies, users).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    root = output_dir.rstrip("/")
    validated.write.mode("overwrite").partitionBy("outcome").parquet(root)
    tables = f"{root}/outcome=valid", f"{root}/outcome=quarantine"
    for table in tables:
        if not files.exists(ratings.sparkSession, table):
            validated.drop("outcome").limit(0).write.parquet(table)
    return tables


def read_quarantine_outcome(spark: SparkSession, output_dir: str) -> DataFrame:
    """Valid and quarantined rows read back together, reason NULL for valid rows."""
    return spark.read.parquet(output_dir.rstrip("/")).select(
        "user_id", "item_id", "rating", "timestamp", "reason"
    )


QUARANTINE_BAD_RATINGS_SQL = """
SELECT user_id, item_id, rating, timestamp,
  CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN NOT (timestamp >= 946684800 AND timestamp < 4102444800)
         THEN 'timestamp_out_of_range'
       WHEN item_id NOT IN (SELECT id FROM movies) THEN 'unknown_item'
       WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
  END AS reason
FROM ratings
"""


# Movies.


def movies_quality_report(movies: DataFrame) -> DataFrame:
    """Counts of each catalogue defect; all eight checks, always."""
    title = F.col("title")
    flags = [F.col(g) for g in GENRES]
    any_one = F.greatest(*[F.coalesce((f == 1).cast("int"), F.lit(0)) for f in flags]) == 1
    any_bad = F.greatest(
        *[F.coalesce((f.isNotNull() & ~f.isin(0, 1)).cast("int"), F.lit(0)) for f in flags]
    ) == 1
    any_null = F.greatest(*[f.isNull().cast("int") for f in flags]) == 1
    row_checks = movies.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(title.isNull()).alias("null_title"),
        _count_if(title.rlike(OUTER_SPACE_PATTERN)).alias("title_outer_space"),
        _count_if(title.rlike(DELIMITER_CHARS_PATTERN)).alias("title_delimiter"),
        _count_if(~any_one).alias("no_genre"),
        _count_if(any_bad).alias("bad_flag"),
        _count_if(any_null).alias("null_flag"),
    )
    per_id = movies.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    repeated = per_id.agg(F.sum(F.col("c") - 1).alias("repeated_id_rows"))
    return _report(row_checks, repeated)


_ANY_FLAG = " OR ".join(f"{g} = 1" for g in GENRES)
_BAD_FLAG = " OR ".join(f"({g} IS NOT NULL AND {g} NOT IN (0, 1))" for g in GENRES)
_NULL_FLAG = " OR ".join(f"{g} IS NULL" for g in GENRES)

MOVIES_QUALITY_REPORT_SQL = f"""
SELECT 'total_rows' AS "check", count(*) AS row_count FROM movies
UNION ALL SELECT 'repeated_id_rows', count(*) - count(DISTINCT id) FROM movies
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'title_outer_space',
  count(*) FILTER (WHERE regexp_matches(title, '^\\s|\\s$')) FROM movies
UNION ALL SELECT 'title_delimiter',
  count(*) FILTER (WHERE regexp_matches(title, '[|"\\\\\\r\\n]')) FROM movies
UNION ALL SELECT 'no_genre', count(*) FILTER (WHERE NOT coalesce({_ANY_FLAG}, false)) FROM movies
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE coalesce({_BAD_FLAG}, false)) FROM movies
UNION ALL SELECT 'null_flag', count(*) FILTER (WHERE {_NULL_FLAG}) FROM movies
"""


# Users.


def users_conflicting_profiles(users: DataFrame) -> DataFrame:
    """User ids registered with two or more distinct profiles."""
    profiles = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        profiles.groupBy("id")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("c").alias("copies"))
        .where(F.col("profiles") >= 2)
    )


USERS_CONFLICTING_PROFILES_SQL = """
WITH profiles AS (SELECT id, count(*) AS c FROM users
  GROUP BY id, age, gender, occupation, zip_code)
SELECT id, count(*) AS profiles, sum(c)::BIGINT AS copies FROM profiles
GROUP BY id HAVING count(*) >= 2
"""


def users_quality_report(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Counts of each users-register defect; all seven checks, always."""
    cols = ["id", "age", "gender", "occupation", "zip_code"]
    age, gender, zip_code = F.col("age"), F.col("gender"), F.col("zip_code")
    row_checks = users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(age.isNull() | ~age.between(1, 120)).alias("bad_age"),
        _count_if(gender.isNull() | ~gender.isin("M", "F")).alias("bad_gender"),
        _count_if(zip_code.isNull() | ~zip_code.rlike(ZIP_PATTERN)).alias("bad_zip"),
    )
    profiles = users.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_id = profiles.groupBy("id").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("c").alias("copies")
    )
    conflicting = per_id.agg(
        F.sum(F.when(F.col("profiles") >= 2, F.col("copies"))).alias("conflicting_id_rows")
    )
    duplicates = profiles.agg(F.sum(F.col("c") - 1).alias("duplicate_rows"))
    per_occupation = users.groupBy("occupation").agg(F.count(F.lit(1)).alias("c"))
    known = occupations.select("occupation").distinct()
    unknown = per_occupation.join(
        known, per_occupation["occupation"] == known["occupation"], "left_anti"
    ).agg(F.sum("c").alias("unknown_occupation"))
    return _report(row_checks, duplicates, conflicting, unknown)


USERS_QUALITY_REPORT_SQL = """
WITH profiles AS (SELECT id, count(*) AS c FROM users
  GROUP BY id, age, gender, occupation, zip_code),
per_id AS (SELECT id, count(*) AS profiles, sum(c) AS copies FROM profiles GROUP BY id)
SELECT 'total_rows' AS "check", count(*) AS row_count FROM users
UNION ALL SELECT 'duplicate_rows', (SELECT sum(c - 1) FROM profiles)
UNION ALL SELECT 'conflicting_id_rows',
  (SELECT coalesce(sum(copies), 0) FROM per_id WHERE profiles >= 2)
UNION ALL SELECT 'bad_age', count(*) FILTER (WHERE age IS NULL OR age NOT BETWEEN 1 AND 120)
  FROM users
UNION ALL SELECT 'bad_gender', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F'))
  FROM users
UNION ALL SELECT 'unknown_occupation', count(*) FILTER (
  WHERE occupation IS NULL OR occupation NOT IN (SELECT occupation FROM occupations)) FROM users
UNION ALL SELECT 'bad_zip', count(*) FILTER (
  WHERE zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9A-Z]{5}')) FROM users
"""


# Entry points over a folder of landed tables.


def run_duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rating_rows(Tables(spark, tables_dir).ratings)


def run_repeat_ratings_same_user_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_ratings_same_user_item(Tables(spark, tables_dir).ratings)


def run_latest_rating_per_user_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rating_per_user_item(Tables(spark, tables_dir).ratings)


def run_ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ratings_quality_report(t.ratings, t.movies, t.users)


def run_movies_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_quality_report(Tables(spark, tables_dir).movies)


def run_users_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return users_quality_report(t.users, t.occupations)


def run_users_conflicting_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_conflicting_profiles(Tables(spark, tables_dir).users)


def run_quarantine_bad_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the ratings, write the valid and quarantine tables, read both back.

    Without `output_dir` the tables go to a new folder below the session's
    checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    out = output_dir or f"{checkpoint_root(spark).rstrip('/')}/quarantine-{uuid.uuid4().hex}"
    quarantine_ratings(t.ratings, t.movies, t.users, out)
    return read_quarantine_outcome(spark, out)
