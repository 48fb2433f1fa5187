"""Physical plans: pushed filters, pruned columns, and no single-task funnels."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import dataset as ds
from feedlens.operators import interactions as ia
from feedlens.operators import metrics as mt
from feedlens.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_scan_pushes_window_and_prunes_columns(spark, sf_dir):
    text = jobs.play_labels(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "plays" in line]
    assert scans
    for line in scans:
        assert "GreaterThanOrEqual(ts," in line and "LessThanOrEqual(ts," in line
        assert "tag_id" not in line.split("ReadSchema:")[1]


def scored(spark):
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(30)}", f"p{i}", rng.randint(0, 1), rng.random()) for i in range(3000)]
    return spark.createDataFrame(rows, "user_id string, post_id string, score int, predicted_score double")


def test_per_user_top_k_is_limited_before_the_shuffle(spark):
    for df in (mt.ndcg_at_k(scored(spark)), mt.average_precision_at_k(scored(spark))):
        df.collect()
        text = plan_of(df)
        assert "WindowGroupLimit" in text


def test_per_user_metrics_never_use_a_single_partition(spark):
    for df in (mt.roc_auc(scored(spark), by=["user_id"]), mt.ndcg_at_k(scored(spark)),
               mt.sample_entities(scored(spark).select("user_id", "score"), n=5, by=["score"])):
        df.collect()
        assert "SinglePartition" not in plan_of(df)


@pytest.fixture
def without_broadcasts(spark):
    """Joins by shuffle, as for a table of posts that is too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(df) -> float:
    """Share of the rows that the fullest partition holds."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_events_of_one_hot_post_are_split_between_tasks(spark, without_broadcasts):
    # the optimiser must not see that the post is a constant, or it drops the key from the join
    hot = F.when(F.col("id") >= 0, "hot").alias("post_id")
    users = spark.range(4000).select(F.concat(F.lit("u"), "id").alias("user_id"), hot,
                                     F.lit(dt.datetime(2024, 4, 1)).alias("ts"))
    catalog = spark.createDataFrame([("hot", "t"), ("other", "t")], "post_id string, tag_id string")
    durations = spark.createDataFrame([("hot", 20.0, True)], "post_id string, duration double, kept boolean")
    plays = users.withColumns({"duration": F.lit(20.0), "percentage": F.lit(90.0), "repeat_count": F.lit(0)})
    outcomes = ia.play_outcomes(plays, durations)
    views = users.withColumns({"referrer": F.lit("feed"), "lang": F.lit("Hindi")})
    results = [outcomes, ia.play_labels(outcomes, catalog), ia.dedupe_views(views, catalog),
               ia.engagement_flags(views.withColumn("name", F.lit("Post Like")), catalog),
               ia.popup_flags(views.withColumnRenamed("user_id", "distinct_id"), catalog)]
    for result in results:
        assert result.count() == 4000
        assert largest_share(result) < 0.8


def test_durations_are_counted_before_posts_are_looked_up(spark, without_broadcasts):
    plays = spark.createDataFrame([("a", 9.0)] * 3 + [("b", 7.0)], "post_id string, duration double")
    modal = ia.modal_duration(plays, spark.createDataFrame([("a", "t")], "post_id string, tag_id string"))
    assert [tuple(r) for r in modal.collect()] == [("a", 9.0, True)]
    below_join = plan_of(modal).split("SortMergeJoin")[1]
    assert "hashpartitioning(post_id" in below_join and "partial_count(1)" in below_join


def test_rows_are_not_shuffled_to_meet_few_posts(spark, without_broadcasts):
    rows = spark.createDataFrame([("u", "a", "t", "c", 1)] * 3 + [("u", "b", "t", "c", 1)],
                                 "user_id string, post_id string, tag_id string, context string, score int")
    only_posts = ds.SupportMinima(post=(2, 1), user=None, context=None)
    kept = ds.support_filter(rows, only_posts)
    known = ds.restrict_to_train(rows, kept)
    assert kept.count() == known.count() == 3
    assert "SortMergeJoin" not in plan_of(kept)
    assert plan_of(known).count("SortMergeJoin") == 1  # by user
