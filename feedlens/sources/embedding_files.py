"""Post and context embeddings as the comma-separated files that a ranker loads."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.delimited import CSV_OPTIONS, READ_NULL_MARKER

# Per entity kind: file column -> column of the model vectors.
FILE_COLUMNS = {
    "post": {"postId": "entity_id", "post_user": "to_user", "post_referrer": "to_context", "bias": "bias"},
    "context": {"referrer": "entity_id", "referrer_post": "to_post", "referrer_user": "to_user", "bias": "bias"},
}
VECTORS = ("to_user", "to_post", "to_context")


def publish_embeddings(vectors: DataFrame, folder: str) -> None:
    """Write ``<folder>/<kind>/model=<model>/`` files with a header and vectors as JSON arrays."""
    for kind, columns in FILE_COLUMNS.items():
        rows = vectors.where((F.col("kind") == kind) & F.col("entity_id").isNotNull())
        rows.select("model", *[(F.to_json(c) if c in VECTORS else F.col(c)).alias(name)
                               for name, c in columns.items()]) \
            .write.partitionBy("model").options(**CSV_OPTIONS).option("header", True) \
            .csv(os.path.join(folder, kind))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Published embeddings of all models under the columns of the model vectors."""
    kinds = []
    for kind, columns in FILE_COLUMNS.items():
        schema = ", ".join(f"{name} {'double' if c == 'bias' else 'string'}" for name, c in columns.items())
        rows = spark.read.schema(schema + ", model string").options(**CSV_OPTIONS).option("header", True) \
            .option("multiLine", True).option("nullValue", READ_NULL_MARKER).option("mode", "FAILFAST") \
            .csv(os.path.join(folder, kind))
        found = {c: F.from_json(name, "array<float>") if c in VECTORS else F.col(name)
                 for name, c in columns.items()}
        kinds.append(rows.select(
            "model", F.lit(kind).alias("kind"), found["entity_id"].alias("entity_id"), "bias",
            *[found.get(c, F.lit(None).cast("array<float>")).alias(c) for c in VECTORS]))
    return reduce(DataFrame.unionByName, kinds)
