"""Scoring, ranking, blending and similarity on a small made-up model."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from feedlens.operators.ffm import parse_model_vectors, score_with_scalings
from feedlens.operators.similarity import similar_contexts, similar_posts

K = 32


def vec(rng, scale=0.3):
    return json.dumps([round(rng.uniform(-scale, scale), 6) for _ in range(K)])


def make_vectors(spark, models, seed=3, n_posts=30, n_users=6):
    rng = random.Random(seed)
    rows = []
    for m in models:
        rows.append((m, "global", None, 0.05, None, None, None))
        for u in range(n_users):
            bias = -10000.0 if u == 0 else rng.uniform(-0.5, 0.5)
            rows.append((m, "user", f"u{u}", bias, None, vec(rng), vec(rng)))
        for p in range(n_posts):
            if rng.random() < 0.8:
                rows.append((m, "post", f"p{p:02d}", rng.uniform(-0.5, 0.5), vec(rng), None, vec(rng)))
        for c in ("-1", "0", "1"):
            rows.append((m, "context", c, rng.uniform(-0.2, 0.2), vec(rng), vec(rng), None))
    # A malformed vector (31 numbers) and an exact repeat: made up to exercise validation.
    rows.append((models[0], "post", "bad", 0.1, json.dumps([0.1] * 31), None, vec(rng)))
    rows.append(rows[3])
    raw = spark.createDataFrame(rows, "model string, kind string, entity_id string, bias double, "
                                      "to_user string, to_post string, to_context string")
    return parse_model_vectors(raw)[0]


def requests(spark):
    rows = [(1, "u1", "video", "0", ["p01", "p01", "zz"], "mul", True),
            (2, "u2", "video", "1", [], "add", False),
            (3, "u0", "video", "0", [], "mul", True),       # cold user
            (4, "u3", "video", "9", [], "MUL", True),       # unknown context
            (5, "nobody", "video", "0", [], "sum", True)]   # unknown user
    df = spark.createDataFrame(rows, "request_id long, user_id string, content_type string, context string, "
                                     "seen_posts array<string>, op string, normalize boolean")
    for o in ("like", "share", "fav", "vplay"):
        df = df.withColumn(f"m_{o}", F.lit(0.1)).withColumn(f"c_{o}", F.lit(0.1))
    return df


def brute_logits(vectors, model, req):
    rows = [r for r in vectors if r["model"] == model]
    users = {r["entity_id"]: r for r in rows if r["kind"] == "user"}
    ctxs = {r["entity_id"]: r for r in rows if r["kind"] == "context"}
    posts = {r["entity_id"]: r for r in rows if r["kind"] == "post"}
    u, c = users.get(req["user_id"]), ctxs.get(req["context"])
    if u is None or c is None or u["bias"] == -10000:
        return None
    a, b = (0.5, 0.7071067811865475) if req["normalize"] else (1.0, 1.0)
    dot = lambda x, y: sum(float(i) * float(j) for i, j in zip(x, y))
    out = {}
    for pid, p in posts.items():
        pairs = dot(u["to_post"], p["to_user"]) + dot(u["to_context"], c["to_user"]) + dot(p["to_context"], c["to_post"])
        out[pid] = 0.1 + b * (u["bias"] + p["bias"] + c["bias"]) + a * pairs
    return out


def test_parse_quarantines_malformed_and_dedupes(spark):
    v = make_vectors(spark, ["video_like"])
    ids = [r["entity_id"] for r in v.where("kind = 'post'").collect()]
    assert "bad" not in ids and len(ids) == len(set(ids))
    # Made-up rows: a vector cut short, NaN, 33 numbers, a missing vector.
    rows = [("m", "post", "a", 0.1, json.dumps([0.1] * 31), None, json.dumps([0.1] * 32)),
            ("m", "post", "b", 0.1, "[" + ",".join(["NaN"] * 32) + "]", None, json.dumps([0.1] * 32)),
            ("m", "user", "c", 0.1, None, json.dumps([0.1] * 33), json.dumps([0.1] * 32)),
            ("m", "context", "d", 0.1, json.dumps([0.1] * 32), None, None),
            ("m", "post", "e", 0.1, json.dumps([1e-3] * 32), None, json.dumps([2e-3] * 32))]
    raw = spark.createDataFrame(rows, "model string, kind string, entity_id string, bias double, "
                                      "to_user string, to_post string, to_context string")
    valid, quarantine = parse_model_vectors(raw)
    assert [r["entity_id"] for r in valid.collect()] == ["e"]
    assert sorted(r["entity_id"] for r in quarantine.collect()) == ["a", "b", "c", "d"]


def test_scaling_example(spark):
    # S = 0.75, W = 0.3, g = 0.1: one user, post and context with unit-vector dot products.
    e = [1.0] + [0.0] * 31
    quarter = [0.25] + [0.0] * 31
    rows = [("m", "global", None, 0.1, None, None, None),
            ("m", "user", "u", 0.1, None, json.dumps(quarter), json.dumps(quarter)),
            ("m", "post", "p", 0.1, json.dumps(e), None, json.dumps(quarter)),
            ("m", "context", "c", 0.1, json.dumps(e), json.dumps(e), None)]
    raw = spark.createDataFrame(rows, "model string, kind string, entity_id string, bias double, "
                                      "to_user string, to_post string, to_context string")
    v, _ = parse_model_vectors(raw)
    test = spark.createDataFrame([("u", "p", "c", 1)], "user_id string, post_id string, context string, score int")
    got = score_with_scalings(test, v, "m").first()
    assert got["instance_score"] == pytest.approx(0.627897, abs=1e-6)
    assert got["serving_score"] == pytest.approx(0.665329, abs=1e-6)
    assert got["none_score"] == pytest.approx(0.759511, abs=1e-6)


def test_similarity_includes_self_first(spark):
    v = make_vectors(spark, ["video_like"])
    ctx = similar_contexts(v).collect()
    firsts = [r for r in ctx if r["rank"] == 1]
    assert all(r["context"] == r["similar_context"] for r in firsts)
    posts = similar_posts(v, k=3).collect()
    assert all(r["neighbour_ids"][0] == r["post_id"] and len(r["similarities"]) == 3 for r in posts)


def test_similarity_over_several_blocks_gives_the_rows_of_one(spark):
    v = make_vectors(spark, ["video_like", "video_fav"])

    def fix(x):
        if isinstance(x, float):
            return round(x, 9)
        return tuple(fix(y) for y in x) if isinstance(x, list) else x

    def rows(df):
        return sorted((tuple(fix(x) for x in r) for r in df.collect()), key=repr)

    assert rows(similar_posts(v, k=4, block_size=7)) == rows(similar_posts(v, k=4))
    assert rows(similar_contexts(v, block_size=2)) == rows(similar_contexts(v))
