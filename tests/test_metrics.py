"""Exact metrics against brute force on small made-up score lists with many ties."""

import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import metrics as mt
from feedlens.operators.ordering import global_rank, grouped_auc

EXAMPLE = [(1, 0.9), (1, 0.85), (0, 0.8), (0, 0.7), (1, 0.65), (0, 0.15)]


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_ndcg(rows, k):
    ranked = sorted(rows, key=lambda r: -r[1])
    gains = []
    for i, (_, s) in enumerate(ranked):
        tied = [y for y, t in rows if t == s]
        gains.append(sum(tied) / len(tied))
    dcg = sum(g / math.log2(i + 2) for i, g in enumerate(gains[:k]))
    ideal = sorted((y for y, _ in rows), reverse=True)
    idcg = sum(y / math.log2(i + 2) for i, y in enumerate(ideal[:k]))
    return dcg / idcg if idcg > 0 else 0.0


def brute_ap(rows, k):
    ranked = sorted(rows, key=lambda r: (-r[1], r[2]))
    p = sum(y for y, _, _ in rows)
    if p == 0:
        return 0.0
    hits, total = 0, 0.0
    for i, (y, _, _) in enumerate(ranked[:k], start=1):
        hits += y
        total += y * hits / i
    return total / min(p, k)


def scored_frame(spark, users):
    data = [(u, f"p{i:03d}", y, s) for u, rows in users.items() for i, (y, s) in enumerate(rows)]
    return spark.createDataFrame(data, "user_id string, post_id string, score int, predicted_score double")


def random_users(seed, n_users=12):
    rng = random.Random(seed)
    users = {}
    for u in range(n_users):
        n = rng.randint(1, 25)
        users[f"u{u}"] = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.2, 0.5, 0.7, 0.9])) for _ in range(n)]
    # One heavy user holding most rows, to exercise ranges spanning several tasks.
    users["heavy"] = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    return users


def test_worked_examples(spark):
    df = scored_frame(spark, {"a": EXAMPLE})
    assert mt.roc_auc(df).first()["auc"] == pytest.approx(0.777778, abs=1e-6)
    nd = mt.ndcg_at_k(df, ks=(5, 3)).first()
    assert nd["ndcg_5"] == pytest.approx(0.946902, abs=1e-6)
    assert nd["ndcg_3"] == pytest.approx(0.765361, abs=1e-6)
    ap = mt.average_precision_at_k(df, ks=(5, 3)).first()
    assert ap["ap_5"] == pytest.approx(0.866667, abs=1e-6)
    assert ap["ap_3"] == pytest.approx(0.666667, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_user_metrics_match_brute_force(spark, seed):
    users = random_users(seed)
    df = scored_frame(spark, users)
    aucs = {r["user_id"]: r["auc"] for r in mt.roc_auc(df, by=["user_id"]).collect()}
    ndcg = {r["user_id"]: r for r in mt.ndcg_at_k(df).collect()}
    ap = {r["user_id"]: r for r in mt.average_precision_at_k(df).collect()}
    for u, rows in users.items():
        want = brute_auc(rows)
        assert (aucs[u] is None) == (want is None)
        if want is not None:
            assert aucs[u] == pytest.approx(want, abs=1e-12)
        assert ndcg[u]["ndcg_5"] == pytest.approx(brute_ndcg(rows, 5), abs=1e-12)
        assert ndcg[u]["ndcg_10"] == pytest.approx(brute_ndcg(rows, 10), abs=1e-12)
        with_ids = [(y, s, f"p{i:03d}") for i, (y, s) in enumerate(rows)]
        assert ap[u]["ap_5"] == pytest.approx(brute_ap(with_ids, 5), abs=1e-12)
        assert ap[u]["ap_10"] == pytest.approx(brute_ap(with_ids, 10), abs=1e-12)


def test_overall_auc_independent_of_partitioning(spark):
    users = random_users(7)
    rows = [r for rs in users.values() for r in rs]
    df = scored_frame(spark, users)
    want = brute_auc(rows)
    for parts in (1, 3, 11):
        got = grouped_auc(df.repartition(parts), (), "predicted_score", "score", partitions=parts).first()
        assert got["auc"] == pytest.approx(want, abs=1e-12)


def test_one_class_gives_null_auc(spark):
    df = scored_frame(spark, {"a": [(1, 0.3), (1, 0.4)], "b": [(0, 0.1)]})
    aucs = {r["user_id"]: r["auc"] for r in mt.roc_auc(df, by=["user_id"]).collect()}
    assert aucs == {"a": None, "b": None}
    assert mt.roc_auc(df.where("false")).first()["n_rows"] == 0


def test_global_rank_is_dense_and_ordered(spark):
    names = [f"1_post_{i}" for i in (10, 2, 33, 4)] + ["2_user_7", "3_priceBucket_-1", "ज़"]
    df = spark.createDataFrame([(n,) for n in names], "feature_name string")
    got = {r["feature_name"]: r["mapping"] for r in
           global_rank(df, ["feature_name"], "mapping", partitions=3).collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


def test_sample_is_repeatable_and_capped(spark):
    keys = spark.createDataFrame([(f"u{i}",) for i in range(50)], "user_id string")
    a = mt.sample_entities(keys, n=7).orderBy("sample_rank").collect()
    b = mt.sample_entities(keys.repartition(5), n=7).orderBy("sample_rank").collect()
    assert a == b and len(a) == 7 and [r["sample_rank"] for r in a] == list(range(1, 8))
    import hashlib
    want = sorted((hashlib.md5(f"9745:u{i}".encode()).hexdigest(), f"u{i}") for i in range(50))[:7]
    assert [r["user_id"] for r in a] == [k for _, k in want]


def test_user_metric_means_with_eligibility(spark):
    users = random_users(5)
    df = scored_frame(spark, users)
    got = mt.user_metric_means(df, min_pos=2, min_rows=5, n=None).first()
    elig = {u: r for u, r in users.items()
            if len(r) >= 5 and sum(y for y, _ in r) >= 2 and sum(y for y, _ in r) < len(r)}
    assert got["n_users"] == len(elig)
    assert got["user_auc"] == pytest.approx(sum(brute_auc(r) for r in elig.values()) / len(elig), abs=1e-12)


def test_user_ranked_list(spark):
    df = scored_frame(spark, {"a": EXAMPLE, "b": [(1, 0.5), (0, 0.5)]})
    rows = mt.user_ranked_list(df).where(F.col("user_id") == "b").orderBy("rank").collect()
    assert [(r["rank"], r["post_id"]) for r in rows] == [(1, "p000"), (2, "p001")]


def test_grouped_sample_matches_brute_force(spark):
    import hashlib

    rows = [(g, f"k{i}") for g in ("a", "b", "c") for i in range({"a": 3, "b": 40, "c": 400}[g])]
    keys = spark.createDataFrame(rows, "grp string, user_id string")
    got = {(r["grp"], r["sample_rank"]): r["user_id"]
           for r in mt.sample_entities(keys, n=25, by=["grp"]).collect()}
    for g in ("a", "b", "c"):
        mine = sorted((hashlib.md5(f"9745:{k}".encode()).hexdigest(), k) for gg, k in rows if gg == g)[:25]
        assert [got[(g, i + 1)] for i in range(len(mine))] == [k for _, k in mine]
        assert (g, len(mine) + 1) not in got


@pytest.mark.parametrize("n_users", [1, 3, 10, 23])
def test_activity_buckets_follow_ntile(spark, n_users):
    from feedlens.plans.evaluation import user_activity_buckets

    rows = [(f"u{i:02d}", "p", None, 1) for i in range(n_users) for _ in range(1 + i % 4)]
    train = spark.createDataFrame(rows, "user_id string, post_id string, context string, score int")
    got = {r["user_id"]: r["bucket"] for r in user_activity_buckets(train).collect()}
    order = sorted(got, key=lambda u: (1 + int(u[1:]) % 4, u))
    q, r = divmod(n_users, 10)
    want, pos = {}, 0
    for b in range(10):
        size = q + (1 if b < r else 0)
        for u in order[pos:pos + size]:
            want[u] = b + 1
        pos += size
    assert got == want


def test_a_null_group_keeps_its_sample(spark):
    from feedlens.operators.metrics import sample_entities

    rows = spark.createDataFrame([(g, f"u{i}") for g in (None, "a") for i in range(9)], "g string, user_id string")
    sample = sample_entities(rows, n=3, by=["g"]).collect()
    assert sorted((r["g"] or "", r["sample_rank"]) for r in sample) == [(g, i) for g in ("", "a") for i in (1, 2, 3)]
