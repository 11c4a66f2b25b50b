"""Fixed schemas of the three raw datasets and the genre flag list.

The raw files carry no header, so every column is taken by position with these
types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen one-hot genre flag columns of the movies file, in file order.
# The column names double as the genre labels of every genre-level result.
GENRES: tuple[str, ...] = (
    "unknown",
    "action",
    "adventure",
    "animation",
    "children",
    "comedy",
    "crime",
    "documentary",
    "drama",
    "fantasy",
    "film_noir",
    "horror",
    "musical",
    "mystery",
    "romance",
    "sci_fi",
    "thriller",
    "war",
    "western",
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("occupation", T.StringType(), True),
        T.StructField("zip_code", T.StringType(), True),
    ]
)

MOVIE_ATTRIBUTES: tuple[str, ...] = (
    "id",
    "title",
    "release_date",
    "video_release_date",
    "imdb_url",
)

MOVIES_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in MOVIE_ATTRIBUTES]
    + [T.StructField(genre, T.IntegerType(), True) for genre in GENRES]
)

# Delimiters of the raw landing files.
RATINGS_SEP = "\t"
USERS_SEP = "|"
MOVIES_SEP = "|"
