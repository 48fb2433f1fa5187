"""Reports that train several models in one run and compare them on their own test rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators import metrics as mt
from feedlens.operators.ranking import rank_feed
from feedlens.operators.training import BIAS_FIELD
from feedlens.plans.evaluation import user_activity_buckets
from feedlens.plans.experiments import NO_CONTEXT, ModelSets, embeddings, name_part

MEANS = ["user_auc", "ndcg_5", "ndcg_10", "map_5", "map_10"]
CONTEXT_NAMES = {"price_bucket": "price", "location_bucket": "location", "action_time_bucket": "actionTime",
                 "referrer": "referrer", NO_CONTEXT: NO_CONTEXT}


def _short_context() -> Column:
    names = F.create_map(*[F.lit(x) for pair in CONTEXT_NAMES.items() for x in pair])
    return names[F.col("context")].alias("context")


def _counts(rows: DataFrame, n_rows: str, n_pos: str | None = None) -> DataFrame:
    positives = [F.sum("score").cast("long").alias(n_pos)] if n_pos else []
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias(n_rows), *positives)


def language_report(sets: ModelSets) -> DataFrame:
    """Per language and label: dataset sizes before and after the support filter, and the model's test AUC."""
    counts = ["base_rows", "base_positives", "train_rows", "test_rows", "n_features"]
    split = F.col("split")
    report = sets.per_model(
        _counts(sets.labelled.where(split == "train"), "base_rows", "base_positives"),
        _counts(sets.encoded.where(split == "train"), "train_rows"), _counts(sets.encoded.where(split == "test"), "test_rows"),
        _counts(sets.vocabulary, "n_features"), mt.roc_auc(sets.scored, by=["model"]).select("model", F.col("auc").alias("test_auc")))
    return report.fillna(0, counts).select("language", "label", *counts, "test_auc")


def context_report(sets: ModelSets) -> DataFrame:
    """Per label: models of each context and one without, on the test rows that all contexts can score.

    Fails if the model without context and the one it is the twin of know different users or posts.
    """
    known = sets.params.where(F.col("field") < 2).select(name_part(2).alias("label"), name_part(3).alias("context"), "field", "mapping")
    twins = [known.where(F.col("context") == c).drop("context") for c in (sets.twin_of, NO_CONTEXT)]
    if not twins[0].exceptAll(twins[1]).unionByName(twins[1].exceptAll(twins[0])).isEmpty():
        raise ValueError("the models with and without context know different users or posts")
    scored = sets.scored.withColumn("label", name_part(2))
    contexts = len({n.split("/")[2] for n in sets.names} - {NO_CONTEXT})
    shared = scored.where(name_part(3) != NO_CONTEXT).groupBy("label", "user_id", "post_id") \
        .agg(F.count_distinct("model").alias("n")).where(F.col("n") == contexts)
    rows = scored.join(shared, ["label", "user_id", "post_id"], "left_semi")
    counts = ["train_rows", "n_features", "test_rows", "test_positives"]
    report = sets.per_model(
        _counts(sets.encoded.where(F.col("split") == "train"), "train_rows"),
        _counts(sets.params.where(F.col("field") != BIAS_FIELD), "n_features"), _counts(rows, "test_rows", "test_positives"),
        mt.roc_auc(rows, by=["model"]).select("model", F.col("auc").alias("overall_auc")),
        mt.user_metric_means(rows, by=["model"]).drop("n_users"))
    return report.fillna(0, counts).select("label", _short_context(), *counts, "overall_auc", *MEANS)


def activity_report(sets: ModelSets, buckets: int = 10) -> DataFrame:
    """Per model: quality over all test rows (bucket 0) and in each bucket of rising user activity."""
    keys = ["model", "bucket"]
    places = user_activity_buckets(sets.train, buckets, by=["model"]).select("model", "user_id", "bucket")
    whole = F.explode(F.array(F.lit(0), F.col("bucket"))).alias("bucket")
    users = places.select("model", whole).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"))
    rows = sets.scored.join(places, ["model", "user_id"])
    rows = rows.select("model", "user_id", "post_id", "score", "predicted_score", whole)
    # over all users only those with a long history count, in a bucket all with both labels
    means = mt.user_metric_means(rows.where(F.col("bucket") == 0), by=keys).unionByName(
        mt.user_metric_means(rows.where(F.col("bucket") > 0), 1, 1, by=keys)).drop("n_users")
    grid = sets.per_model().select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets))).alias("bucket"))
    report = grid.join(users, keys, "left").join(mt.roc_auc(rows, by=keys), keys, "left").join(means, keys, "left")
    return report.fillna(0, ["n_users", "n_rows", "n_pos"]).select(
        "label", _short_context(), "bucket", "n_users", "n_rows", "n_pos", "auc", *MEANS)


def trained_feed(sets: ModelSets, requests: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rank requests with the run's own models; ``labels`` maps each objective to the label it is trained on."""
    objectives = {o: name for o, label in labels.items() for name in sets.names if name.split("/")[1] == label}
    return rank_feed(requests, embeddings(sets), objectives)
