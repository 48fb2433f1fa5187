"""FFM training: gradients against finite differences, and a planted signal is learned."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.metrics import roc_auc
from feedlens.operators.training import (FfmConfig, averaged, deal_rows, dealt_again, model_table, predict_models, row_gradients,
                                         train_ffm, train_models)

K = 4


def loss_of(params, rows, a, b):
    total = 0.0
    for y, u, p, c in rows:
        z = params["g"] + b * (params["w"][u] + params["w"][p]) + a * (params["v"][u][1] @ params["v"][p][0])
        if c is not None:
            z += b * params["w"][c] + a * (params["v"][u][2] @ params["v"][c][0] + params["v"][p][2] @ params["v"][c][1])
        prob = 1 / (1 + np.exp(-z))
        total -= y * np.log(prob) + (1 - y) * np.log(1 - prob)
    return total


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    feats = [1, 2, 3, 4, 5]
    params = {"g": 0.1, "w": {f: rng.normal() * 0.1 for f in feats},
              "v": {f: [rng.normal(size=K) * 0.3 for _ in range(3)] for f in feats}}
    for fields, rows in ((3, [(1, 1, 3, 5), (0, 2, 3, 5), (1, 1, 4, 5)]), (2, [(1, 1, 3, None), (0, 2, 4, None)])):
        a, b = 1 / fields, 1 / np.sqrt(fields)
        # places: 0 the global bias, then the features, last a missing context
        theta = np.zeros((7, 1 + 3 * K))
        theta[0, 0] = params["g"]
        for f in feats:
            theta[f] = np.r_[params["w"][f], np.concatenate(params["v"][f])]
        at = np.array([[u, p, 6 if c is None else c, 0] for _, u, p, c in rows])
        _, gradients, losses = row_gradients(theta, at, np.array([float(r[0]) for r in rows]), K)
        assert losses.sum() == pytest.approx(loss_of(params, rows, a, b))
        sums = np.zeros_like(theta)
        np.add.at(sums, at.T.ravel(), gradients)
        eps = 1e-6
        for f in feats:
            for slot in range(1 + 3 * K):
                def shifted(by):
                    changed = {"g": params["g"], "w": dict(params["w"]), "v": {k: [x.copy() for x in v] for k, v in params["v"].items()}}
                    if slot == 0:
                        changed["w"][f] += by
                    else:
                        changed["v"][f][(slot - 1) // K][(slot - 1) % K] += by
                    return loss_of(changed, rows, a, b)
                assert sums[f, slot] == pytest.approx((shifted(eps) - shifted(-eps)) / (2 * eps), abs=1e-6)


def planted(spark, seed, n=1500):
    # Made-up interactions: users like posts of their own residue class modulo 4.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        u, p, c = rng.randrange(40), rng.randrange(40), rng.randrange(3)
        y = 1 if (u % 4 == p % 4) != (rng.random() < 0.1) else 0
        rows.append((y, 100 + u, 1 + p, 200 + c))
    return spark.createDataFrame(rows, "score int, user_mapping long, post_mapping long, context_mapping long")


def test_planted_signal_is_learned(spark):
    train, valid = planted(spark, 1), planted(spark, 2, 600)
    # a second model without context, and a user whose rows are spread over several parts
    def twice(rows):
        other = rows.withColumn("context_mapping", F.lit(None).cast("long")).withColumn("model", F.lit("two"))
        return rows.withColumn("model", F.lit("three")).unionByName(other)

    params, history = train_models(twice(train), twice(valid), FfmConfig(k=8, epochs=8, part_rows=700, chunk_rows=16))
    for model in ("two", "three"):
        passes = [h for h in history if h["model"] == model]
        assert passes[-1]["train_loss"] < passes[0]["train_loss"] or len(passes) < 3
    aucs = {r["model"]: r["auc"] for r in roc_auc(predict_models(twice(valid), params, 8), by=["model"]).collect()}
    assert min(aucs.values()) > 0.75 and set(aucs) == {"two", "three"}
    row = params.where("mapping = 100").first()
    assert len(row["v0"]) == 8 and all(np.isfinite(row["v1"]))


def test_a_very_active_user_is_spread_over_parts(spark):
    rows = spark.range(1000).selectExpr("'m' AS model", "1 AS score", "1L AS user_mapping", "id + 10 AS post_mapping", "2L AS context_mapping")
    parts = [r["n"] for r in deal_rows(rows, FfmConfig(part_rows=100)).groupBy("part").agg(F.count("*").alias("n")).collect()]
    assert sum(parts) == 1000 and len(parts) > 3 and max(parts) < 500


def test_a_part_needs_the_posts_of_one_model_only(spark):
    rows = spark.range(3000).selectExpr("concat('m', id % 3) AS model", "1 AS score", "id AS user_mapping", "id % 7 AS post_mapping", "2L AS context_mapping")
    dealt = deal_rows(rows, FfmConfig(part_rows=300)).groupBy("part").agg(F.count_distinct("model").alias("models"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in dealt) == 3000 and len(dealt) > 6
    assert {r["models"] for r in dealt} == {1}


def test_parts_keep_their_own_features_and_share_means(spark):
    rows = spark.createDataFrame(
        [(0, "m", 1, 0, False, 5, np.float32([1, 2, 3, 4, 9, 9, 9, 9]).tobytes(), None), (0, "m", 2, 1, True, 1, None, [0.0] * 8),
         (1, "m", 2, 1, True, 3, None, [4.0] * 8), (1, "m", -1, -1, False, 3, None, [0.5])],
        "part int, model string, mapping long, field int, shared boolean, n long, packed binary, numbers array<float>")
    again = {(r["part"], r["mapping"]): r["numbers"] or list(np.frombuffer(r["packed"], np.float32)) for r in dealt_again(rows).collect()}
    assert again == {(0, 1): [1, 2, 3, 4, 9, 9, 9, 9], (0, 2): [3] * 8, (1, 2): [3] * 8}
    table = {r["mapping"]: (r["w"], r["v0"], r["v1"], r["v2"]) for r in model_table(averaged(rows, 1), 1).collect()}
    assert table == {1: (1, [2], [3], [4]), 2: (3, [3], [3], [3])}


def test_model_rows_all_have_finite_vectors(spark):
    train, valid = planted(spark, 3, 300), planted(spark, 4, 100)
    params, _ = train_ffm(train, valid, FfmConfig(k=4, epochs=1))
    rows = params.collect()
    assert any(r["mapping"] == 0 for r in rows)
    for r in rows:
        for f in ("v0", "v1", "v2"):
            assert len(r[f]) == 4 and all(np.isfinite(r[f]))


def test_vectors_travel_once_a_part_and_not_with_each_row(spark):
    ones, zeros = [1.0, 1.0], [0.0, 0.0]
    params = spark.createDataFrame(
        [("m", 0, 3, 0.5, zeros, zeros, zeros), ("m", 1, 0, 0.1, zeros, ones, ones), ("m", 2, 1, 0.2, ones, zeros, ones),
         ("m", 3, 2, 0.3, ones, ones, zeros)],
        "model string, mapping long, field int, w double, v0 array<float>, v1 array<float>, v2 array<float>")
    rows = spark.createDataFrame([("m", "a", 1, 2, 3), ("m", "b", 1, 2, None), ("m", "c", 1, 9, 3), ("m", "d", 1, 2, 9), ("x", "e", 1, 2, 3)],
                                 "model string, name string, user_mapping long, post_mapping long, context_mapping long")
    scored = predict_models(rows, params, 2)
    assert scored.columns == [*rows.columns, "predicted_score"]
    logits = {"a": 0.5 + 0.6 / 3 ** 0.5 + 6 / 3, "b": 0.5 + 0.3 / 2 ** 0.5 + 2 / 2}
    assert {r["name"]: r["predicted_score"] for r in scored.collect()} == pytest.approx({n: 1 / (1 + np.exp(-x)) for n, x in logits.items()})
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
