"""Jobs on the trainer's own scores, and AUC beyond 64-bit products."""

import pytest

from feedlens.operators.metrics import ndcg_whole_list
from feedlens.operators.ordering import grouped_auc
from feedlens.plans import jobs


def test_ndcg_of_a_whole_list_averages_ties(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, None), ("a", 1, float("nan")), ("b", 0, 0.1)]
    got = ndcg_whole_list(spark.createDataFrame(rows, "user_id string, score int, predicted_score double"))
    found = {r["user_id"]: (r["n_rows"], r["ndcg"]) for r in got.collect()}
    assert found["a"] == (3, pytest.approx(0.959860, abs=1e-6)) and found["b"] == (1, 0.0)


def test_pairs_share_user_and_post(spark, sf_dir):
    scores = spark.read.parquet(f"{sf_dir}/trainer_scores.parquet").distinct().collect()
    by_key = {(r["model"], r["user_id"], r["post_id"]): r for r in scores}
    want = {(m, u, p, r["context"], r["score"], r["predicted_score"], by_key[m + "_no_context", u, p]["score"],
             by_key[m + "_no_context", u, p]["predicted_score"])
            for (m, u, p), r in by_key.items() if (m + "_no_context", u, p) in by_key}
    assert want and {tuple(r) for r in jobs.pair_predictions(spark, sf_dir).collect()} == want


def test_auc_sums_do_not_overflow(spark):
    # one row stands for four billion positives, and their product passes 64 bits
    rows = [(0.1, 4_000_000_000), (0.2, 4_000_000_000), (0.3, 0)]
    row = grouped_auc(spark.createDataFrame(rows, "predicted_score double, score long")).first()
    assert row["n_pos"] == 8_000_000_000
