"""Distributed training of field-aware factorization machines, any number of models at once.

Training rows carry the name of their ``model``, and parameters are keyed by model and feature, so ten
languages with two labels each are one training run. Rows are dealt once into parts of one model that fit in a
task: all rows of a user go to one part, only those of a very active user are spread over several. One pass
over the data is one job:

1. every part receives the parameters of its own features only;
2. a task runs AdaGrad over the part's rows in small chunks and gives back the changed parameters;
3. a feature of one part (most users) stays with its part; those of features in several parts (posts,
   contexts, the global bias) are averaged, weighted by their rows, and copied to these parts.

So a pass reads every row once, and its memory depends on the size of a part, not on the number of users or posts.
After each pass the validation AUC of every model is computed exactly; a model stops once it no longer
improves, and its best pass is kept.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedlens.functions.vectors import FACTORS
from feedlens.operators.ffm import scaling_factors
from feedlens.operators.joins import small_side
from feedlens.operators.metrics import roc_auc
from feedlens.session import ship_package
from feedlens.sources.stages import drop_stage, materialize, materialize_with_path

log = logging.getLogger(__name__)

MAPPINGS = ("user_mapping", "post_mapping", "context_mapping")
BIAS_FIELD = len(MAPPINGS)      # the global bias is the feature of mapping 0 in every row
LOSS_MAPPING = -1               # rows with a part's summed loss, beside the parameters
PLACE = ["part", "model", "mapping", "field", "shared", "n"]    # a feature in a part, with its rows there


@dataclass(frozen=True)
class FfmConfig:
    """Trainer settings: latent size, L2, AdaGrad rate, passes and row grouping."""

    k: int = FACTORS
    l2: float = 0.001
    rate: float = 0.5
    epochs: int = 10
    part_rows: int = 50_000     # rows in a task, on average
    chunk_rows: int = 64        # rows whose gradients are summed before a step
    patience: int = 2
    seed: int = 9745


def row_features() -> Column:
    """The (field, mapping) pairs of a row, the global bias included; a missing context has no mapping."""
    pairs = [F.struct(F.lit(i).alias("field"), F.col(c).alias("mapping")) for i, c in enumerate(MAPPINGS)]
    return F.array(*pairs, F.struct(F.lit(BIAS_FIELD).alias("field"), F.lit(0).cast("long").alias("mapping")))


def deal_rows(rows: DataFrame, cfg: FfmConfig) -> DataFrame:
    """Rows with the ``part`` they belong to: one for each user of a model, several for a very active one.

    Each model has parts of its own, so a part needs the posts of one model only.
    """
    # one row for each model
    models = rows.groupBy("model").agg(F.ceil(F.count("*") / cfg.part_rows).alias("_of"))
    earlier = Window.orderBy("model").rowsBetween(Window.unboundedPreceding, -1)
    models = models.withColumn("_first", F.coalesce(F.sum("_of").over(earlier), F.lit(0)))
    active = rows.groupBy("model", "user_mapping").agg(F.ceil(F.count("*") / cfg.part_rows).alias("_parts")) \
        .where(F.col("_parts") > 1)
    spread = F.pmod(F.xxhash64("post_mapping"), F.coalesce("_parts", F.lit(1)))
    within = F.pmod(F.xxhash64(F.lit(cfg.seed), "model", "user_mapping", spread), F.col("_of"))
    return rows.join(small_side(active), ["model", "user_mapping"], "left").join(F.broadcast(models), "model") \
        .withColumn("part", (F.col("_first") + within).cast("int")).drop("_parts", "_of", "_first")


def init_parameters(places: DataFrame, cfg: FfmConfig) -> DataFrame:
    """Start values of each part's features, equal in all parts: vectors uniform in [0, 1/sqrt(k)] from a seeded hash, weights zero.

    ``numbers`` holds the linear weight and the vectors toward fields 0, 1 and 2, then as many AdaGrad sums.
    """
    size = 3 * cfg.k

    def start(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(cfg.seed), "model", "mapping", i), F.lit(1000003)) / (1000003.0 * math.sqrt(cfg.k))

    vectors = F.when(F.col("field") == BIAS_FIELD, F.array_repeat(F.lit(0.0), size)) \
        .otherwise(F.transform(F.sequence(F.lit(1), F.lit(size)), start))
    numbers = F.concat(F.array(F.lit(0.0)), vectors, F.array_repeat(F.lit(1.0), size + 1))
    # dealt out first, so that the values are made where they are needed
    return places.repartition("part").select(
        *PLACE, F.lit(None).cast("binary").alias("packed"), numbers.cast("array<float>").alias("numbers"))


def known_numbers(features: pa.Table) -> np.ndarray:
    """The numbers of trained features, one row each, whether they are packed or not."""
    packed, plain = (features[c].combine_chunks() for c in ("packed", "numbers"))
    own = packed.is_valid().to_numpy(zero_copy_only=False)
    rows = np.frombuffer(b"".join(packed.drop_null().to_pylist()), np.float32), plain.drop_null().flatten().to_numpy()
    numbers = np.empty((len(own), sum(map(len, rows)) // len(own)), np.float32)
    for chosen, values in zip((own, ~own), rows):
        numbers[chosen] = values.reshape(-1, numbers.shape[1])
    return numbers


def sgd(theta: np.ndarray, squares: np.ndarray, at: np.ndarray, labels: np.ndarray, cfg: FfmConfig) -> np.ndarray:
    """Train on rows in the given order, changing ``theta`` and ``squares``; returns each row's log loss.

    ``at`` has the places in ``theta`` of each row's user, post, context and bias. The last place of ``theta``
    stands for a missing context and stays zero.
    """
    losses = np.empty(len(labels))
    labels = labels.astype(theta.dtype)
    shrink = np.full(len(theta), cfg.l2, theta.dtype)
    shrink[at[:, 3]] = 0  # none for a global bias
    for a in range(0, len(labels), cfg.chunk_rows):
        rows = at[a:a + cfg.chunk_rows]
        _, gradients, losses[a:a + cfg.chunk_rows] = row_gradients(theta, rows, labels[a:a + cfg.chunk_rows], cfg.k)
        flat = rows.T.ravel()
        places, first, times = np.unique(flat, return_index=True, return_counts=True)
        # most users have one row in a chunk; only the gradients of other features are summed
        step, several = gradients[first], times > 1
        step[several] = (places[several, None] == flat).astype(theta.dtype) @ gradients
        now, sums = theta[places], squares[places]
        step += (shrink[places] * times).astype(theta.dtype)[:, None] * now
        sums += step * step
        squares[places] = sums
        theta[places] = now - cfg.rate * step / np.sqrt(sums)
        theta[-1] = 0
    return losses


def row_gradients(theta: np.ndarray, rows: np.ndarray, labels: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors, gradients of the log loss (users, posts, contexts, then biases of all rows) and losses."""
    n = len(rows)
    two = rows[:, 2] == len(theta) - 1
    pair_weight, linear_weight = (np.where(two, x, y).astype(theta.dtype)
                                  for x, y in zip(scaling_factors("instance", 2), scaling_factors("instance", 3)))
    numbers = theta[rows[:, :3]]
    vectors = numbers[:, :, 1:].reshape(n, 3, 3, k)  # of each row's feature i toward field j
    pairs = sum(np.einsum("nk,nk->n", vectors[:, i, j], vectors[:, j, i]) for i, j in ((0, 1), (0, 2), (1, 2)))
    logit = theta[rows[:, 3], 0] + linear_weight * numbers[:, :, 0].sum(1) + pair_weight * pairs
    error = 1 / (1 + np.exp(-logit)) - labels
    out = np.zeros((4, n, 1 + 3 * k), theta.dtype)
    out[:3, :, 0], out[3, :, 0] = error * linear_weight, error
    scaled = (pair_weight * error)[:, None]
    for i, j in ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)):
        np.multiply(scaled, vectors[:, j, i], out=out[i, :, 1 + j * k:1 + (j + 1) * k])
    return error, out.reshape(4 * n, -1), np.logaddexp(0, (1 - 2 * labels) * logit)


def train_pass(rows: DataFrame, given: DataFrame, cfg: FfmConfig, epoch: int) -> DataFrame:
    """Parameters after one pass, one row for each part that has the feature, and each part's summed losses.

    ``given`` has the parameters with which the parts begin, in the same form.
    Features of one part are ``packed`` as bytes, which Spark moves as one value; shared ones are arrays, to be averaged.
    """
    kinds = {"packed": pa.binary(), "numbers": pa.list_(pa.float32())}

    def run(part: pa.Table, features: pa.Table) -> pa.Table:
        places = features.select(PLACE)
        if not len(part):
            return pa.table([*places.slice(0, 0).columns, *[pa.array([], kind) for kind in kinds.values()]], [*PLACE, *kinds])
        numbers = known_numbers(features)
        # the last place stands for a missing context
        theta, squares = (np.vstack([half, np.full_like(half[:1], last)]) for half, last in zip(np.hsplit(numbers, 2), (0, 1)))
        index = pd.Index(features["mapping"].to_numpy())
        keys = [part[c].to_pandas().fillna(LOSS_MAPPING).astype("int64") for c in MAPPINGS]
        at = np.stack([*map(index.get_indexer, keys), np.full(len(part), index.get_loc(0))], axis=1)
        at[at < 0] = len(theta) - 1
        # each pass has its own order, whatever order the rows arrive in
        order = np.lexsort(keys)[np.random.default_rng([cfg.seed, epoch]).permutation(len(part))]
        losses = sgd(theta, squares, at[order], part["score"].to_numpy().astype(float)[order], cfg)
        loss = dict(places.slice(0, 1).to_pylist()[0], mapping=LOSS_MAPPING, field=-1, shared=False, n=len(part))
        trained = list(zip(np.hstack([theta, squares]), features["shared"].to_pylist()))
        values = {"packed": [None if shared else row.tobytes() for row, shared in trained] + [None],
                  "numbers": [row if shared else None for row, shared in trained] + [[losses.sum()]]}
        out = pa.concat_tables([places, pa.Table.from_pylist([loss], places.schema)])
        for name, kind in kinds.items():
            out = out.append_column(name, pa.array(values[name], kind))
        return out

    ship_package()
    return rows.groupBy("part").cogroup(given.groupBy("part")).applyInArrow(
        run, "part int, model string, mapping long, field int, shared boolean, n long, packed binary, numbers array<float>")


def shared_means(updated: DataFrame) -> DataFrame:
    """The features of several parts, each with the mean of its parameters weighted by rows."""
    # sums are combined before the shuffle, so a feature of every row sends one vector a task
    means = updated.where("shared").groupBy("model", "mapping", "field").agg(
        Summarizer.mean(array_to_vector("numbers"), F.col("n").cast("double")).alias("mean"))
    return means.select("model", "mapping", "field", vector_to_array("mean", "float32").alias("numbers"))


def averaged(updated: DataFrame, k: int) -> DataFrame:
    """One row per feature, without AdaGrad sums: packed as trained, or for features of several parts their mean."""
    size = 1 + 3 * k
    own = updated.where(F.col("packed").isNotNull()).select(
        "model", "mapping", "field", F.substring("packed", 1, 4 * size).alias("packed"), F.lit(None).cast("array<float>").alias("numbers"))
    return own.unionByName(shared_means(updated).select(
        "model", "mapping", "field", F.lit(None).cast("binary").alias("packed"), F.slice("numbers", 1, size).alias("numbers")))


def dealt_again(updated: DataFrame) -> DataFrame:
    """What each part begins its next pass with: its own features as they are, shared ones as their mean."""
    shared = updated.where("shared").drop("numbers").join(shared_means(updated), ["model", "mapping", "field"])
    return updated.where(F.col("packed").isNotNull()).unionByName(shared)


def model_table(params: DataFrame, k: int) -> DataFrame:
    """Parameters as (model, mapping, field, w, v0, v1, v2); mapping 0 holds a model's global bias in w."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numbers = known_numbers(pa.Table.from_batches([batch]))
            vectors = [pa.array(list(numbers[:, 1 + f * k:1 + (f + 1) * k]), pa.list_(pa.float32())) for f in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(numbers[:, 0].astype(float)), *vectors],
                                             names=["model", "mapping", "field", "w", "v0", "v1", "v2"])

    ship_package()
    return params.select("model", "mapping", "field", "packed", "numbers").mapInArrow(
        unpack, "model string, mapping long, field int, w double, v0 array<float>, v1 array<float>, v2 array<float>")


def feature_places(rows: DataFrame) -> DataFrame:
    """How many rows of each part have a feature: (part, model, field, mapping, n)."""
    return rows.select("part", "model", F.inline(row_features())).where(F.col("mapping").isNotNull()) \
        .groupBy("part", "model", "field", "mapping").agg(F.count("*").alias("n"))


def predict_models(rows: DataFrame, params: DataFrame, k: int = FACTORS, cfg: FfmConfig = FfmConfig()) -> DataFrame:
    """Rows with ``predicted_score`` of their model, under instance scaling (1/n and 1/sqrt(n) for n fields).

    ``params`` is a ``model_table``. Rows with a feature that their model does not know drop out; a null
    context_mapping means a model of two fields.
    """
    dealt = deal_rows(rows, cfg)
    params = params.select("model", "mapping", "field", F.lit(None).cast("binary").alias("packed"),
                           F.concat(F.array(F.col("w").cast("float")), "v0", "v1", "v2").alias("numbers"))
    return predict_parts(dealt, feature_places(dealt), params, k).select(*rows.columns, "predicted_score")


def predict_parts(rows: DataFrame, places: DataFrame, params: DataFrame, k: int) -> DataFrame:
    """``predict_models`` for rows dealt into parts, with parameters as ``averaged`` gives them.

    Vectors travel once for each part that has their feature, not once for each row.
    """
    given = places.select("part", "model", "field", "mapping").join(params, ["model", "field", "mapping"])
    given = given.toDF(*given.columns)  # columns of its own, though both sides may come from one table
    columns = [c for c in rows.columns if c != "part"]

    def run(part: pa.Table, features: pa.Table) -> pa.Table:
        part = part.select(columns)
        if not len(part) or not len(features):
            return part.slice(0, 0).append_column("predicted_score", pa.array([], pa.float64()))
        index = pd.MultiIndex.from_arrays([features[c].to_pandas() for c in ("field", "mapping")])
        # the last place stands for a missing context and is zero
        numbers = np.vstack([known_numbers(features), np.zeros((1, 1 + 3 * k), np.float32)])
        weights, vectors = numbers[:, 0].astype(float), [numbers[:, 1 + f * k:1 + (f + 1) * k] for f in range(3)]
        keys = [part[c].to_pandas().fillna(LOSS_MAPPING).astype("int64") for c in MAPPINGS] + [pd.Series(0, range(len(part)))]
        u, p, c, g = (index.get_indexer(pd.MultiIndex.from_arrays([np.full(len(part), f), key])) for f, key in enumerate(keys))
        two = part[MAPPINGS[2]].is_null().to_numpy()
        known = (u >= 0) & (p >= 0) & (g >= 0) & ((c >= 0) | two)
        u, p, c, g, two = (x[known] for x in (u, p, c, g, two))
        pair_weight, linear_weight = (np.where(two, x, y) for x, y in zip(scaling_factors("instance", 2), scaling_factors("instance", 3)))
        pairs = sum(np.einsum("ij,ij->i", vectors[j][a], vectors[i][b], dtype=float) for i, a, j, b in ((0, u, 1, p), (0, u, 2, c), (1, p, 2, c)))
        logit = weights[g] + linear_weight * (weights[u] + weights[p] + weights[c]) + pair_weight * pairs
        return part.filter(pa.array(known)).append_column("predicted_score", pa.array(1 / (1 + np.exp(-logit))))

    ship_package()
    schema = StructType([*rows.select(columns).schema, StructField("predicted_score", DoubleType())])
    return rows.groupBy("part").cogroup(given.groupBy("part")).applyInArrow(run, schema)


def train_models(train: DataFrame, validation: DataFrame | None, cfg: FfmConfig = FfmConfig()) -> tuple[DataFrame, list[dict]]:
    """Fit one model for each value of ``model``; returns a ``model_table`` and the log of passes.

    Both tables have model, score and the field mappings; models without training rows are missing from the
    result. The log has one entry for each model and pass: its mean training loss and validation AUC.
    """
    spark = train.sparkSession
    columns = ["model", "score", *MAPPINGS]
    rows = materialize(deal_rows(train.select(*columns), cfg), "ffm-rows")
    # one name for each model of the run's settings
    active = [r["model"] for r in rows.select("model").distinct().collect()]
    if not active:
        nothing = "model string, mapping long, field int, packed binary, numbers array<float>"
        return model_table(spark.createDataFrame([], nothing), cfg.k), []
    places = materialize(feature_places(rows), "ffm-places")
    features = places.groupBy("model", "field", "mapping").agg((F.count("*") > 1).alias("shared"))
    given = init_parameters(places.join(features, ["model", "field", "mapping"]), cfg)
    if validation is not None:
        validation = materialize(deal_rows(validation.select(*columns), cfg), "ffm-validation")
        validation_places = materialize(feature_places(validation), "ffm-places")
    history: list[dict] = []
    best: dict[str, tuple[float | None, int]] = {}
    tables: dict[int, tuple[DataFrame, str]] = {}
    for epoch in range(1, cfg.epochs + 1):
        if not active:
            break  # every model has stopped
        training = F.col("model").isin(active)
        updated, path = materialize_with_path(
            train_pass(rows.where(training), given.where(training), cfg, epoch), "ffm-params")
        params, given = averaged(updated, cfg.k), dealt_again(updated)
        tables[epoch] = params, path
        losses = {r["model"]: r["loss"] for r in updated.where(F.col("mapping") == LOSS_MAPPING).groupBy("model").agg(
            (F.sum(F.get("numbers", F.lit(0))) / F.sum("n")).alias("loss")).collect()}
        aucs = {} if validation is None else {r["model"]: r["auc"] for r in roc_auc(
            predict_parts(validation.where(training), validation_places.where(training), params, cfg.k),
            by=["model"]).collect()}
        for model in list(active):
            auc = aucs.get(model)
            history.append({"model": model, "epoch": epoch, "train_loss": losses[model], "validation_auc": auc})
            log.info("ffm %s, pass %d: train loss %.6f, validation AUC %s", model, epoch, losses[model], auc)
            known = best.get(model)
            if known is None or auc is None or known[0] is None or auc > known[0]:
                best[model] = auc, epoch
            elif epoch - known[1] >= cfg.patience:
                active.remove(model)
        for old in [e for e in tables if e != epoch and e not in {e for _, e in best.values()}]:
            drop_stage(spark, tables.pop(old)[1])  # written above and no longer needed
    kept = None
    for epoch, (table, _) in tables.items():
        chosen = [m for m, (_, e) in best.items() if e == epoch]
        part = table.where(F.col("model").isin(chosen))
        kept = part if kept is None else kept.unionByName(part)
    return model_table(kept, cfg.k), history


def train_ffm(train: DataFrame, validation: DataFrame | None, cfg: FfmConfig = FfmConfig()) -> tuple[DataFrame, list[dict]]:
    """Fit a single model on encoded rows; returns (mapping, w, v0, v1, v2) and the log of passes."""
    def named(rows: DataFrame | None) -> DataFrame | None:
        return None if rows is None else rows.withColumn("model", F.lit("model"))

    params, history = train_models(named(train), named(validation), cfg)
    return params.drop("model", "field"), history
