"""Embedding files, score parity and feed replay on made-up rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedlens.plans import jobs
from feedlens.plans.evaluation import feed_replay_report, score_parity
from feedlens.sources.embedding_files import publish_embeddings, read_embeddings

VECTORS = ("model string, kind string, entity_id string, bias double, to_user array<float>, to_post array<float>, "
           "to_context array<float>")


def test_embedding_files_keep_ids_and_numbers(spark, tmp_path):
    ids = ["", "007", " a ", "a,b", 'say "x"', "two\nlines", "cr\r\nlf", "दिल", "back\\slash", "#1", "\\", "null", "\t", '"']
    v = [0.1, -1.5e-30] + [1 / 3] * 30
    rows = [("m", "post", i, 0.1 + n / 3, v, None, v) for n, i in enumerate(ids)]
    rows += [("m", "context", i, -1e-17, v, v, None) for i in ids]
    sent = spark.createDataFrame(rows, VECTORS)
    publish_embeddings(sent, str(tmp_path / "files"))
    got = read_embeddings(spark, str(tmp_path / "files"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, sent.collect()))


def test_parity_finds_a_changed_weight(spark, sf_dir):
    vectors = jobs.model_vectors(spark, sf_dir)
    scores = spark.read.parquet(f"{sf_dir}/trainer_scores.parquet").distinct()
    same = {r["model"]: r for r in score_parity(scores, vectors, 1e-5).collect()}
    assert len(same) == 8
    for row in same.values():
        assert row["n_compared"] > 0 and row["n_mismatch"] < 0.05 * row["n_compared"], row
    changed = vectors.withColumn("bias", F.when(F.col("kind") == "global", F.col("bias") + 0.01).otherwise(F.col("bias")))
    for row in score_parity(scores, changed, 1e-5).collect():
        assert row["n_mismatch"] > 0.9 * row["n_compared"]


def test_replay_counts_later_unseen_posts_of_the_type(spark):
    at = [datetime(2024, 4, 1, h) for h in range(4)]
    requests = spark.createDataFrame(
        [(1, "u", "video", ["seen", None], at[1]), (2, "u", "image", [], at[1]), (3, "v", "video", [], at[3])],
        "request_id long, user_id string, content_type string, seen_posts array<string>, ts timestamp")
    feed = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (1, "c", 3)], "request_id long, post_id string, rank int")
    liked = [("u", "a", at[2], "Post Like"), ("u", "a", at[0], "Post Like"), ("u", "a", at[2], "Post Like"),
             ("u", "b", at[1], "Favourites"), ("u", "c", at[2], "Favourites"), ("u", "seen", at[2], "Post Like"),
             ("u", "d", at[2], "Post Shared-V2"), ("u", "pic", at[2], "Post Like"), ("u", "e", at[2], "post like")]
    engagements = spark.createDataFrame(liked, "user_id string, post_id string, ts timestamp, name string")
    posts = spark.createDataFrame([(p, "video") for p in ("a", "a", "b", "c", "d", "e", "seen")] + [("pic", "image")],
                                  "post_id string, compose_type string")
    got = {r["request_id"]: tuple(r)[2:] for r in feed_replay_report(requests, feed, engagements, posts).collect()}
    assert got == {1: (3, 3, 2, 2), 2: (0, 1, 0, None), 3: (0, 0, 0, None)}


@pytest.mark.parametrize("job", [jobs.rank_feed_with_signals, jobs.feed_replay_report, jobs.embedding_csv])
def test_jobs_give_rows(spark, sf_dir, job):
    assert job(spark, sf_dir).count() > 0
