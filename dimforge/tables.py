"""Declared schemas of the raw inputs and a reader that applies them.

Each raw table is one Parquet dataset named after the table inside a data
folder. Reading with a declared schema (instead of inferring one) keeps column
types stable from run to run and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.session import apply_settings

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LISTEN_LOG = _schema(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S), ("log_file", S),
)

SONG_CATALOG = _schema(
    ("num_songs", I), ("artist_id", S), ("artist_name", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I), ("source_file", S),
)

COUNTRY_CODES = _schema(
    ("index", I), ("country", S), ("alpha_2_code", S), ("alpha_3_code", S), ("numeric_code", I),
)

POPULATION_COUNTS = _schema(
    ("index", I), ("country", S), ("alpha_3_code", S), ("indicator_name", S),
    ("indicator_code", S), ("population", L),
)

BED_RATES = _schema(
    ("country_code", S), ("indicator", S), ("subject", S), ("measure", S), ("frequency", S),
    ("year", I), ("hospital_beds_per_1000", D),
)

GEO_PLACES = _schema(
    ("city", S), ("city_ascii", S), ("lat", D), ("lng", D), ("country", S), ("iso2", S),
    ("iso3", S), ("admin_name", S), ("capital", S), ("population", L), ("id", L),
)

CASE_REPORTS = _schema(
    ("state", S), ("country", S), ("lat", D), ("long", D), ("date_of_record", S),
    ("confirmed", I), ("deaths", I), ("recovered", I),
)

TWEET_POSTS = _schema(
    ("tweet", S), ("tweet_id", L), ("time", TS), ("favorited", I), ("retweeted", I),
    ("ss_favourited", I), ("is_retweeted", I), ("is_retweet", I), ("retweet_from", S),
    ("country", S), ("user_name", S), ("user_id", L), ("user_description", S),
    ("user_creation_time", TS), ("user_language", S), ("user_location", S),
    ("user_time_zone", S), ("user_statuses", I), ("user_followers", I), ("user_friends", I),
    ("user_favourites", I), ("source_file", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "listen_log": LISTEN_LOG,
    "song_catalog": SONG_CATALOG,
    "country_codes": COUNTRY_CODES,
    "population_counts": POPULATION_COUNTS,
    "bed_rates": BED_RATES,
    "geo_places": GEO_PLACES,
    "case_reports": CASE_REPORTS,
    "tweet_posts": TWEET_POSTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Sources:
    """Lazy access to the raw tables of one data folder.

    Opening a folder applies the session settings the models rely on (UTC
    time zone, adaptive execution), so results do not depend on the host.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
