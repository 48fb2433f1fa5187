"""Declared schemas of the raw feed tables and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "posts": _schema(("post_id", S), ("ts", T), ("tag_id", S), ("language", S),
                     ("compose_type", S)),
    "plays": _schema(("user_id", L), ("post_id", L), ("ts", T), ("duration", D),
                     ("percentage", D), ("repeat_count", L), ("tag_id", S)),
    "engagements": _schema(("user_id", S), ("post_id", S), ("ts", T), ("referrer", S),
                           ("name", S)),
    "post_views": _schema(("user_id", S), ("post_id", S), ("ts", T), ("referrer", S),
                          ("lang", S)),
    "popup_opens": _schema(("distinct_id", L), ("post_id", L), ("ts", T), ("referrer", S)),
    "users": _schema(("id", S), ("phone_model", S), ("city", S), ("state", S), ("country", S)),
    "phone_prices": _schema(("model_name", S), ("price_1", L), ("price_2", L)),
    "city_buckets": _schema(("city", S), ("state", S), ("country", S), ("location_bucket", S)),
    "state_buckets": _schema(("state", S), ("country", S), ("location_bucket", S)),
    "ffm_vectors": _schema(("model", S), ("kind", S), ("entity_id", S), ("bias", D),
                           ("to_user", S), ("to_post", S), ("to_context", S)),
    "trainer_scores": _schema(("model", S), ("user_id", S), ("post_id", S), ("context", S),
                              ("score", IntegerType()), ("predicted_score", D)),
    "feed_requests": _schema(
        ("request_id", L), ("user_id", S), ("content_type", S), ("context", S),
        ("seen_posts", ArrayType(S, True)), ("op", S), ("normalize", B), ("ts", T),
        ("m_like", D), ("c_like", D), ("m_share", D), ("c_share", D), ("m_fav", D),
        ("c_fav", D), ("m_vplay", D), ("c_vplay", D), ("m_lpo", D), ("c_lpo", D)),
    "signal_requests": _schema(
        ("request_id", L), ("user_id", S), ("seen_posts", ArrayType(S, True)), ("op", S),
        ("normalize", B), ("ts", T),
        *[(f"{weight}_{objective}", D) for objective in ("like", "share", "fav", "vplay", "click", "skip")
          for weight in ("m", "c")]),
}
SCHEMAS["signal_vectors"] = SCHEMAS["ffm_vectors"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Sources:
    """Lazily read raw tables of one folder; each table is read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
