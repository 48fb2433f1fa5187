"""Evaluation reports: overall and user-level quality, per bucket and per referrer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import metrics as mt
from feedlens.operators.ffm import ModelTables, attach_model, logit
from feedlens.operators.ordering import grouped_auc, ntile_from_rank, rank_within
from feedlens.functions.vectors import sigmoid
from feedlens.sources.stages import materialize

REPORT_COLUMNS = ["label", "language", "overall_auc", "user_auc", "ndcg_5", "ndcg_10",
                  "map_5", "map_10", "context", "content_type"]


def offline_report(scored: DataFrame, label: str, language: str, context_name: str,
                   content_type: str, min_pos: int = 10, min_rows: int = 20,
                   n_users: int | None = 20_000) -> DataFrame:
    """One report row: AUC over all rows and five means over sampled eligible users."""
    overall = mt.roc_auc(scored).select(F.lit(label).alias("label"), F.col("auc").alias("overall_auc"))
    means = mt.user_metric_means(scored, min_pos, min_rows, n_users).withColumn("label", F.lit(label))
    row = overall.join(means, "label")
    return row.select("label", F.lit(language).alias("language"), "overall_auc", "user_auc",
                      "ndcg_5", "ndcg_10", "map_5", "map_10",
                      F.lit(context_name).alias("context"), F.lit(content_type).alias("content_type"))


def user_activity_buckets(train: DataFrame, buckets: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Ten buckets of rising training activity: ntile over (row count, user id), for each dataset on its own."""
    counts = train.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    ranked = rank_within(counts, by, ["n_train_rows", "user_id"], "_rank", "_users")
    return ranked.select(*by, "user_id", "n_train_rows",
                         ntile_from_rank(F.col("_rank"), F.col("_users"), buckets).alias("bucket"))


def bucket_report(scored: DataFrame, buckets: DataFrame, context_name: str, content_type: str,
                  language: str, label: str, n_users: int | None = 20_000) -> DataFrame:
    """Per activity bucket: rows, AUC and user-level means (minima 1 and 1)."""
    rows = scored.join(buckets.select("user_id", "bucket"), "user_id")
    auc = mt.roc_auc(rows, by=["bucket"]).select("bucket", "n_rows", "auc")
    means = mt.user_metric_means(rows, 1, 1, n_users, by=["bucket"]).drop("n_users")
    report = auc.join(means, "bucket", "left")
    return report.select(F.lit(context_name).alias("context"), F.lit(content_type).alias("content_type"),
                         F.lit(language).alias("language"), F.lit(label).alias("label"),
                         F.col("bucket").cast("int").alias("bucket"), "n_rows", "auc", "user_auc",
                         "ndcg_5", "ndcg_10", "map_5", "map_10")


def context_ablation(test: DataFrame, vectors: DataFrame, model: str, vocabulary: DataFrame,
                     context_prefix: str, language: str, label: str) -> DataFrame:
    """Per context value: AUC with the model's context terms and with them dropped."""
    joined = attach_model(test, ModelTables(vectors, model), True)
    scored = joined.select(
        "context", "score",
        sigmoid(logit("instance", True)).alias("with_ctx"),
        sigmoid(logit("instance", False)).alias("without_ctx"))
    with_ctx = grouped_auc(scored, ["context"], "with_ctx", "score") \
        .select("context", F.col("auc").alias("referrer_auc"), F.col("n_rows").alias("number_of_samples"))
    without = grouped_auc(scored, ["context"], "without_ctx", "score") \
        .select("context", F.col("auc").alias("no_referrer_auc"))
    mapping = vocabulary.where(F.col("feature_name").startswith(context_prefix)).select(
        F.expr(f"substring(feature_name, {len(context_prefix) + 1})").alias("context"), "mapping")
    report = with_ctx.join(without, "context").join(mapping, "context", "left")
    return report.select(F.lit(language).alias("language"), F.lit(label).alias("label"),
                         F.col("context").alias("referrer"), "mapping", "referrer_auc",
                         "no_referrer_auc", "number_of_samples")


def pair_predictions(a: DataFrame, b: DataFrame, keys: tuple[str, ...] = ("user_id", "post_id"),
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Align two models' scored rows on their keys, keeping both labels and scores.

    ``carry`` names further columns of ``a`` to keep.
    """
    left = a.select(*keys, *carry, F.col("score").alias("score_a"), F.col("predicted_score").alias("predicted_a"))
    right = b.select(*keys, F.col("score").alias("score_b"), F.col("predicted_score").alias("predicted_b"))
    return left.join(right, list(keys))


def pairing_counts(a: DataFrame, b: DataFrame, paired: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Rows of both sides before pairing (``rows_a``, ``rows_b``) and after it (``paired_rows``), per model."""
    sides = {"rows_a": a, "rows_b": b, "paired_rows": paired}
    tagged = stack_reports(*[rows.select(*by, F.lit(name).alias("_side")) for name, rows in sides.items()])
    return tagged.groupBy(*by).agg(*[F.count_if(F.col("_side") == name).alias(name) for name in sides])


def vocabulary_diff(left: DataFrame, right: DataFrame, ignore_prefix: str = "3_") -> DataFrame:
    """(feature_name, mapping) pairs on one side only, context features ignored."""
    lv = left.where(~F.col("feature_name").startswith(ignore_prefix)).select("feature_name", "mapping")
    rv = right.where(~F.col("feature_name").startswith(ignore_prefix)).select("feature_name", "mapping")
    return lv.subtract(rv).withColumn("side", F.lit("left_only")) \
        .unionByName(rv.subtract(lv).withColumn("side", F.lit("right_only")))


def coverage_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Users and (user, post) pairs present on one side only."""
    lu, ru = left.select("user_id").distinct(), right.select("user_id").distinct()
    lp, rp = left.select("user_id", "post_id").distinct(), right.select("user_id", "post_id").distinct()
    null_post = F.lit(None).cast("string").alias("post_id")
    users = lu.subtract(ru).select(F.lit("user").alias("level"), "user_id", null_post,
                                   F.lit("left_only").alias("side")) \
        .unionByName(ru.subtract(lu).select(F.lit("user").alias("level"), "user_id", null_post,
                                            F.lit("right_only").alias("side")))
    pairs = lp.subtract(rp).select(F.lit("pair").alias("level"), "user_id", "post_id",
                                   F.lit("left_only").alias("side")) \
        .unionByName(rp.subtract(lp).select(F.lit("pair").alias("level"), "user_id", "post_id",
                                            F.lit("right_only").alias("side")))
    return users.unionByName(pairs)


def stack_reports(*reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def score_parity(scores: DataFrame, vectors: DataFrame, tolerance: float) -> DataFrame:
    """Per exported model, how far its recomputed scores are from the given ones.

    ``scores`` has (model, user_id, post_id, context, predicted_score); models without
    exported vectors are left out.
    """
    def entities(kind: str, key: str, names: dict[str, str]) -> DataFrame:
        return vectors.where(F.col("kind") == kind).select(
            "model", F.col("entity_id").alias(key), *[F.col(c).alias(name) for name, c in names.items()])

    biases = vectors.where(F.col("kind") == "global").groupBy("model").agg(F.min("bias").alias("g"))
    rows = scores.join(biases, "model") \
        .join(entities("user", "user_id", {"w_user": "bias", "u_post": "to_post", "u_ctx": "to_context"}),
              ["model", "user_id"], "left") \
        .join(entities("post", "post_id", {"w_post": "bias", "p_user": "to_user", "p_ctx": "to_context"}),
              ["model", "post_id"], "left") \
        .join(entities("context", "context", {"w_ctx": "bias", "c_user": "to_user", "c_post": "to_post"}),
              ["model", "context"], "left")
    gap = F.abs(sigmoid(logit("instance")) - F.col("predicted_score"))
    return rows.select("model", gap.alias("gap")).groupBy("model").agg(
        F.count("gap").alias("n_compared"), F.count_if(F.col("gap").isNull()).alias("n_unmatched"),
        F.max("gap").alias("max_abs_gap"), F.count_if(F.col("gap") > tolerance).alias("n_mismatch"))


ENGAGED = ("Post Like", "Post Shared-V2", "Favourites")


def feed_replay_report(requests: DataFrame, feed: DataFrame, engagements: DataFrame, posts: DataFrame) -> DataFrame:
    """What a feed would have been worth: later engagements of each request's user that it holds.

    A later post is one that the user liked, shared or saved after the request, had not
    seen by then, and that has the request's content type. One row per request.
    """
    # A user engaged with a post after a request if the last time was after it.
    last = engagements.where(F.col("name").isin(*ENGAGED)).groupBy("user_id", "post_id").agg(F.max("ts").alias("last"))
    kinds = posts.select("post_id", F.col("compose_type").alias("content_type"))
    later = requests.select("request_id", "user_id", "content_type", "seen_posts", "ts").join(last, "user_id") \
        .where((F.col("last") > F.col("ts"))
               & ~F.coalesce(F.array_contains("seen_posts", F.col("post_id")), F.lit(False))) \
        .join(kinds, ["post_id", "content_type"], "left_semi") \
        .select("request_id", "post_id", F.lit(None).cast("int").alias("rank"), F.lit(True).alias("later"))
    both = feed.select("request_id", "post_id", "rank", F.lit(False).alias("later")).unionByName(later) \
        .groupBy("request_id", "post_id").agg(F.min("rank").alias("rank"), F.max("later").alias("later"))
    found = F.col("later") & F.col("rank").isNotNull()
    counts = both.groupBy("request_id").agg(
        F.count("rank").alias("feed_posts"), F.count_if("later").alias("later_posts"),
        F.count_if(found).alias("found_posts"), F.min(F.when(found, F.col("rank"))).alias("best_rank"))
    return requests.select("request_id", "content_type").join(counts, "request_id", "left") \
        .fillna(0, ["feed_posts", "later_posts", "found_posts"])


def model_gain_report(scores: DataFrame, positives: DataFrame, models: Sequence[str], twins: Sequence[str],
                      suffix: str = "_no_context") -> DataFrame:
    """Whether trained models rank test rows better than simpler baselines, overall and user by user.

    Every model meets ``popularity``, a post's number of positive training rows (``positives``: model,
    post_id, n_pos). Those in ``twins`` also meet ``no_context``, the model named with ``suffix``, on the
    rows that both scored. Rows without a finite prediction are left out. One row per comparison.
    """
    value = F.col("predicted_score")
    scores = scores.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    own = scores.where(F.col("model").isin(*models)).select("model", "user_id", "post_id", "score", "predicted_score")
    popular = own.join(positives, ["model", "post_id"], "left").select(
        "model", F.lit("popularity").alias("baseline"), "user_id", "score", "predicted_score",
        F.coalesce("n_pos", F.lit(0)).cast("double").alias("baseline_score"))
    other = scores.where(F.col("model").isin(*[m + suffix for m in twins])).select(
        F.expr(f"left(model, length(model) - {len(suffix)})").alias("model"), "user_id", "post_id",
        F.col("predicted_score").alias("baseline_score"))
    paired = own.join(other, ["model", "user_id", "post_id"]).select(
        "model", F.lit("no_context").alias("baseline"), "user_id", "score", "predicted_score", "baseline_score")
    sides = F.array(F.struct(F.lit("model").alias("side"), value.alias("value")),
                    F.struct(F.lit("baseline").alias("side"), F.col("baseline_score").alias("value")))
    keys = ["model", "baseline"]
    rows = materialize(popular.unionByName(paired), "compared").select(*keys, "user_id", "score", F.inline(sides))

    def beside(by: list[str]) -> DataFrame:
        """AUC of both sides in one row."""
        auc = grouped_auc(rows, [*by, "side"], "value", "score")
        return auc.groupBy(*by).agg(F.max("n_rows").alias("n_rows"), *[
            F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"{side}_auc") for side in ("model", "baseline")])

    model, baseline = F.col("model_auc"), F.col("baseline_auc")
    users = beside([*keys, "user_id"]).groupBy(*keys).agg(
        F.count("model_auc").alias("n_users"), F.avg(model).alias("model_user_auc"), F.avg(baseline).alias("baseline_user_auc"),
        F.count_if(model > baseline).alias("n_better"), F.count_if(model < baseline).alias("n_worse"))
    comparisons = scores.sparkSession.createDataFrame(
        [(m, "popularity") for m in models] + [(m, "no_context") for m in twins], "model string, baseline string")
    counts = ["n_rows", "n_users", "n_better", "n_worse"]
    return comparisons.join(beside(keys), keys, "left").join(users, keys, "left").fillna(0, counts).select(
        *keys, "n_rows", "model_auc", "baseline_auc", "n_users", "model_user_auc", "baseline_user_auc", "n_better", "n_worse")
