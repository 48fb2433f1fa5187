"""Field-aware factorization machine (FFM) model tables and scoring.

A model is a table of entities (users, posts, contexts), each with a linear
weight ``bias`` and one latent vector toward every other field, plus one
global bias. Fields are 0 = user, 1 = post, 2 = context. For a user u, post
p and context c::

    pairs = u.to_post . p.to_user + u.to_context . c.to_user + p.to_context . c.to_post
    logit = g + b * (w_u + w_p + w_c) + a * pairs

with ``(a, b)`` set by the scaling: ``instance`` (1/n, 1/sqrt(n) for n
fields), ``serving`` (0.5, 1/sqrt(2)) or ``none`` (1, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.vectors import FACTORS, dot, sigmoid
from feedlens.operators.joins import small_side

VECTOR_COLUMNS = ("to_user", "to_post", "to_context")
# Vectors an entity row needs: those toward the two other fields.
REQUIRED_VECTORS = {
    "user": ("to_post", "to_context"),
    "post": ("to_user", "to_context"),
    "context": ("to_user", "to_post"),
}
COLD_BIAS = -10000.0
FLOAT_MAX = 3.4028234663852886e38


def scaling_factors(scaling: str, fields: int = 3) -> tuple[float, float]:
    """(a, b): weights of the pairwise and the linear terms."""
    if scaling == "instance":
        return 1.0 / fields, 1.0 / math.sqrt(fields)
    if scaling == "serving":
        return 0.5, 0.7071067811865475
    if scaling == "none":
        return 1.0, 1.0
    raise ValueError(f"unknown scaling {scaling!r}")


def _parse_vector(text: Column) -> tuple[Column, Column]:
    """(array<float> or NULL, is_valid) for a JSON array of FACTORS finite numbers."""
    arr = F.from_json(text, "array<double>")

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(FLOAT_MAX))

    valid = arr.isNotNull() & (F.size(arr) == FACTORS) & F.forall(arr, finite)
    return F.when(valid, arr.cast("array<float>")), F.coalesce(valid, F.lit(False))


def parse_model_vectors(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed model rows and a quarantine of invalid rows with their reason.

    Identical repeated rows count once. A row is valid when every non-NULL
    vector is a JSON array of exactly 32 finite numbers and an entity row has
    both vectors toward the other two fields; a global row has no entity id.
    """
    rows = raw.distinct()
    parsed = rows
    reasons = []
    for col in VECTOR_COLUMNS:
        vec, ok = _parse_vector(F.col(col))
        parsed = parsed.withColumn(f"_{col}", vec)
        reasons.append(F.when(F.col(col).isNotNull() & ~ok, F.lit(f"malformed {col}")))
    kind = F.col("kind")
    for k, needed in REQUIRED_VECTORS.items():
        for col in needed:
            reasons.append(F.when((kind == k) & F.col(col).isNull(), F.lit(f"missing {col}")))
    reasons.append(F.when(~kind.isin("global", *REQUIRED_VECTORS), F.lit("unknown kind")))
    reasons.append(F.when((kind != "global") & F.col("entity_id").isNull(), F.lit("missing entity_id")))
    reasons.append(F.when(F.col("bias").isNull(), F.lit("missing bias")))
    parsed = parsed.withColumn("reason", F.coalesce(*reasons))
    valid = parsed.where(F.col("reason").isNull()).select(
        "model", "kind", "entity_id", "bias",
        F.col("_to_user").alias("to_user"), F.col("_to_post").alias("to_post"),
        F.col("_to_context").alias("to_context"))
    quarantine = parsed.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return valid, quarantine


class ModelTables:
    """Per-field views of one model's parsed vectors."""

    def __init__(self, vectors: DataFrame, model: str):
        self.model = model
        v = vectors.where(F.col("model") == F.lit(model))
        self.users = v.where(F.col("kind") == "user").select(
            F.col("entity_id").alias("user_id"), F.col("bias").alias("w_user"),
            F.col("to_post").alias("u_post"), F.col("to_context").alias("u_ctx"))
        self.posts = v.where(F.col("kind") == "post").select(
            F.col("entity_id").alias("post_id"), F.col("bias").alias("w_post"),
            F.col("to_user").alias("p_user"), F.col("to_context").alias("p_ctx"))
        self.contexts = v.where(F.col("kind") == "context").select(
            F.col("entity_id").alias("context"), F.col("bias").alias("w_ctx"),
            F.col("to_user").alias("c_user"), F.col("to_post").alias("c_post"))
        # At most one row per model: safe to broadcast.
        self.global_bias = v.where(F.col("kind") == "global").groupBy("model") \
            .agg(F.min("bias").alias("g"))


def pair_terms(with_context: bool = True) -> Column:
    """Sum of the pairwise dot products of the joined entity vectors."""
    terms = dot(F.col("u_post"), F.col("p_user"))
    if with_context:
        terms = terms + dot(F.col("u_ctx"), F.col("c_user")) + dot(F.col("p_ctx"), F.col("c_post"))
    return terms


def linear_terms(with_context: bool = True) -> Column:
    total = F.col("w_user") + F.col("w_post")
    return total + F.col("w_ctx") if with_context else total


def attach_model(rows: DataFrame, tables: ModelTables, with_context: bool = True) -> DataFrame:
    """Join rows (user_id, post_id[, context]) to the model's entities and bias.

    Rows whose user, post or context has no entity row drop out.
    """
    joined = rows.join(tables.users, "user_id").join(tables.posts, "post_id")
    if with_context:
        joined = joined.join(small_side(tables.contexts, 100_000), "context")
    return joined.withColumn("model", F.lit(tables.model)) \
        .join(F.broadcast(tables.global_bias), "model")


def logit(scaling: str, with_context: bool = True, global_bias: Column | None = None) -> Column:
    a, b = scaling_factors(scaling, 3 if with_context else 2)
    g = F.col("g") if global_bias is None else global_bias
    return g + F.lit(b) * linear_terms(with_context) + F.lit(a) * pair_terms(with_context)


def score_rows(rows: DataFrame, vectors: DataFrame, model: str, scaling: str = "instance",
               with_context: bool = True) -> DataFrame:
    """Rows with ``predicted_score``, keyed by (user_id, post_id), never by position."""
    joined = attach_model(rows, ModelTables(vectors, model), with_context)
    return joined.withColumn("predicted_score", sigmoid(logit(scaling, with_context)))


def score_with_scalings(rows: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """The same rows scored under instance, serving and no scaling."""
    joined = attach_model(rows, ModelTables(vectors, model), True)
    return joined.select("user_id", "post_id", "score",
                         sigmoid(logit("instance")).alias("instance_score"),
                         sigmoid(logit("serving")).alias("serving_score"),
                         sigmoid(logit("none")).alias("none_score"))
