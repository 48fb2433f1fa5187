"""Exact cosine neighbours between embeddings of one model.

Candidates are cut into blocks that fit in a task and queries are streamed past them
a few hundred at a time (``blocks.py``). Each block gives its k best candidates per
query (ties by id) and a window merges them, so the all-pairs product is never
materialised as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from feedlens.functions.vectors import is_zero_vector
from feedlens.operators.blocks import stream_past_blocks
from feedlens.operators.ranking import top_indices

# Candidates held by one task, and queries streamed past one copy of a block.
BLOCK_ENTITIES = 50_000
QUERY_BATCH = 20_000
# Queries multiplied at once: 200 x 50,000 cosines are 80 MB.
QUERIES_AT_ONCE = 200

NEIGHBOUR_SCHEMA = StructType([
    StructField("model", StringType()), StructField("entity_id", StringType()),
    StructField("rank", IntegerType()), StructField("neighbour_id", StringType()),
    StructField("cosine", DoubleType())])


def _candidates(pdf: pd.DataFrame) -> dict:
    """Per model: ids in binary order and unit vectors (float64)."""
    out = {}
    for model, group in pdf.groupby("model"):
        group = group.sort_values("entity_id", kind="mergesort")
        mat = np.stack(group["vector"].to_list()).astype(float)
        mat = mat / np.linalg.norm(mat, axis=1, keepdims=True)
        out[model] = (group["entity_id"].to_numpy(dtype=object), mat)
    return out


def nearest_neighbours(entities: DataFrame, queries: DataFrame | None = None, k: int = 10,
                       block_size: int = BLOCK_ENTITIES) -> DataFrame:
    """Top-k cosine neighbours of each query among all entities of its model, itself included.

    ``entities`` has (model, entity_id, vector); all-zero vectors are left
    out. ``queries`` (model, entity_id) defaults to every entity. Returns
    (model, entity_id, rank, neighbour_id, cosine).
    """
    usable = entities.where(~is_zero_vector(F.col("vector"))).select("model", "entity_id", "vector")
    q = usable if queries is None else usable.join(queries.select("model", "entity_id"),
                                                   ["model", "entity_id"], "left_semi")

    def score(batch: pd.DataFrame, candidates: dict):
        for start in range(0, len(batch), QUERIES_AT_ONCE):
            found = _top_k_against(batch.iloc[start:start + QUERIES_AT_ONCE], candidates, k)
            if found is not None:
                yield found

    best = stream_past_blocks(usable, "entity_id", block_size, q, "entity_id", QUERY_BATCH, _candidates, score,
                              NEIGHBOUR_SCHEMA)
    w = Window.partitionBy("model", "entity_id").orderBy(F.col("cosine").desc(), F.col("neighbour_id"))
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _top_k_against(queries: pd.DataFrame, cands: dict, k: int) -> pd.DataFrame | None:
    """Top-k cosine rows of each query against the candidates of its model."""
    out = []
    for model, group in queries.groupby("model"):
        if model not in cands:
            continue
        ids, mat = cands[model]
        vecs = np.stack(group["vector"].to_list()).astype(float)
        vecs = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
        for qid, row in zip(group["entity_id"], vecs @ mat.T):
            best = top_indices(row, k)
            out.append(pd.DataFrame({"model": model, "entity_id": qid,
                                     "rank": np.arange(1, len(best) + 1, dtype=np.int32),
                                     "neighbour_id": ids[best], "cosine": row[best]}))
    return pd.concat(out, ignore_index=True) if out else None


def similar_contexts(vectors: DataFrame, k: int = 10, queries: DataFrame | None = None,
                     **limits) -> DataFrame:
    """Each context's k most similar contexts of the same model by post-facing vector."""
    entities = vectors.where(F.col("kind") == "context").select(
        "model", "entity_id", F.col("to_post").alias("vector"))
    return nearest_neighbours(entities, queries, k, **limits).select(
        "model", F.col("entity_id").alias("context"), "rank",
        F.col("neighbour_id").alias("similar_context"), "cosine")


def similar_posts(vectors: DataFrame, k: int = 10, **limits) -> DataFrame:
    """Each post's k most similar posts by user-facing vector, as ordered arrays."""
    entities = vectors.where(F.col("kind") == "post").select(
        "model", "entity_id", F.col("to_user").alias("vector"))
    pairs = nearest_neighbours(entities, None, k, **limits)
    grouped = pairs.groupBy("model", "entity_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbour_id", "cosine"))).alias("_n"))
    return grouped.select("model", F.col("entity_id").alias("post_id"),
                          F.col("_n.neighbour_id").cast(ArrayType(StringType())).alias("neighbour_ids"),
                          F.col("_n.cosine").cast(ArrayType(DoubleType())).alias("similarities"))
