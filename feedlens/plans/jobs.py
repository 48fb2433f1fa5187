"""Entry points: each job takes a session and a folder of raw tables.

Every function here reads the whole raw tables of ``root`` with their
declared schemas and returns a DataFrame with the columns documented on it.
Defaults follow the production setup: language Hindi, end time
2024-05-01 00:00 UTC, 30 training and 3 test days. Stage tables of one
application run are shared between jobs under the session's checkpoint
folder, so base tables are built once and reused by every label and context.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import SplitWindows, TimeWindow
from feedlens.operators import context as ctx
from feedlens.operators import dataset as ds
from feedlens.operators import interactions as ia
from feedlens.plans import base_tables as bt
from feedlens.session import run_dir
from feedlens.sources.stages import content_state, materialize
from feedlens.sources.tables import SCHEMAS, Sources, table_path

WINDOWS = SplitWindows()
LANGUAGE = "Hindi"


# Session setting naming a stable stage folder. With it, a stopped job run
# again (in a new application) resumes from the stages already committed;
# without it stages are shared only within one application.
STAGE_DIR_CONF = "spark.feedlens.stageDir"


def stage_root(spark: SparkSession, root: str) -> str:
    """Stage folder for one input folder and the state of its tables: stable when configured, else per run.

    When a table has changed, the folder is a new one, so no stage of the old tables is reused.
    """
    place = root if "://" in root else os.path.abspath(root)
    state = [(name, content_state(spark, table_path(root, name))) for name in sorted(SCHEMAS)]
    digest = hashlib.sha1(repr((place, state)).encode("utf-8")).hexdigest()[:12]
    base = spark.conf.get(STAGE_DIR_CONF, None) or run_dir(spark)
    return os.path.join(base, digest)


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


# ---------------------------------------------------------------- scans

def scan_event_window(spark: SparkSession, root: str) -> DataFrame:
    """Plays with end - 30 days <= ts <= end."""
    return ia.scan_event_window(_src(spark, root).plays, TimeWindow.ending(WINDOWS.end, 30))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Plays tagged 'train' (30 days) or 'test' (3 days)."""
    return ia.temporal_split(_src(spark, root).plays, WINDOWS)


def clean_plays(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned plays of the training window."""
    return ia.clean_plays(ia.scan_event_window(_src(spark, root).plays, WINDOWS.train))


# ------------------------------------------------------------ catalogue

def post_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Training-window Hindi video posts, one row each, with the most frequent tag."""
    return ia.post_catalog(_src(spark, root).posts, WINDOWS.train, LANGUAGE, "video")


def approx_modal_tag(spark: SparkSession, root: str) -> DataFrame:
    """The video catalogue with each post's row count and its (exact) most frequent tag."""
    return ia.approx_modal_tag(_src(spark, root).posts, WINDOWS.train, LANGUAGE, "video")


def _video_train_parts(src: Sources):
    cat = ia.post_catalog(src.posts, WINDOWS.train, LANGUAGE, "video")
    cleaned = ia.clean_plays(ia.scan_event_window(src.plays, WINDOWS.train))
    return cat, cleaned


def modal_duration(spark: SparkSession, root: str) -> DataFrame:
    """Most frequently reported duration per catalogue video over cleaned training plays."""
    cat, cleaned = _video_train_parts(_src(spark, root))
    return ia.modal_duration(cleaned, cat)


def play_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Watched seconds, replay, qualifying-watch and skip tests per cleaned training play."""
    cat, cleaned = _video_train_parts(_src(spark, root))
    return ia.play_outcomes(cleaned, ia.modal_duration(cleaned, cat))


def play_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, video) training pair: first play time and the three play labels."""
    cat, cleaned = _video_train_parts(_src(spark, root))
    return ia.play_labels(ia.play_outcomes(cleaned, ia.modal_duration(cleaned, cat)), cat)


def action_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Local hour band and weekday of each training pair's first play."""
    return ctx.action_time_buckets(play_labels(spark, root))


def engagement_flags(spark: SparkSession, root: str, content_type: str = "video") -> DataFrame:
    """Per (user, post) training pair: like, share and favourite flags and first referrer class."""
    src = _src(spark, root)
    cat = ia.post_catalog(src.posts, WINDOWS.train, LANGUAGE, content_type)
    return ia.engagement_flags(ia.scan_event_window(src.engagements, WINDOWS.train), cat)


def referrer_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of every distinct raw referrer across engagements, views and popups."""
    src = _src(spark, root)
    return ia.referrer_classes(src.engagements, src.post_views, src.popup_opens)


def dedupe_views(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, image) viewed in Hindi in the training window, with its first referrer class."""
    src = _src(spark, root)
    cat = ia.post_catalog(src.posts, WINDOWS.train, LANGUAGE, "image")
    return ia.dedupe_views(ia.scan_event_window(src.post_views, WINDOWS.train), cat, LANGUAGE)


def popup_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, image) whose likers popup opened in the training window."""
    src = _src(spark, root)
    cat = ia.post_catalog(src.posts, WINDOWS.train, LANGUAGE, "image")
    return ia.popup_flags(ia.scan_event_window(src.popup_opens, WINDOWS.train), cat)


# ------------------------------------------------------------- contexts

def user_price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every user's mean device price and price bucket."""
    src = _src(spark, root)
    return ctx.user_price_buckets(src.users, src.phone_prices)


def user_location_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every user's location bucket: city, else state, else 'others'."""
    src = _src(spark, root)
    return ctx.user_location_buckets(src.users, src.city_buckets, src.state_buckets)


# ---------------------------------------------------------- base tables

def video_base_table(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Video interaction table of both splits (labels, engagement, three contexts), staged."""
    return bt.video_base_table(_src(spark, root), WINDOWS, LANGUAGE,
                               stage_root(spark, root), overwrite)


def image_base_table(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Image interaction table of both splits with the referrer context, staged."""
    return bt.image_base_table(_src(spark, root), WINDOWS, LANGUAGE,
                               stage_root(spark, root), overwrite)


def base_for(spark: SparkSession, root: str, content_type: str) -> DataFrame:
    """The staged base table of one content type."""
    if content_type == "image":
        return image_base_table(spark, root)
    return video_base_table(spark, root)


def labelled(spark: SparkSession, root: str, content_type: str = "video", label: str = "is_like",
             context: str = "price_bucket") -> DataFrame:
    """Labelled rows of one content type, label and context."""
    return ds.labelled_rows(base_for(spark, root, content_type), label, context)


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Video is_like rows with the price context, both splits."""
    return labelled(spark, root)


def action_time_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per time-of-day context: pairs and rates of success, single success, skip, like."""
    base = video_base_table(spark, root).where(F.col("split") == "train")

    def rate(flag: str):
        return F.avg(F.when(F.col(flag), 1.0).otherwise(0.0))

    return base.groupBy("action_time_bucket").agg(
        F.count(F.lit(1)).alias("n_pairs"), rate("is_vp_succ").alias("succ_rate"),
        rate("is_vp_succ2").alias("succ2_rate"), rate("is_vp_skip").alias("skip_rate"),
        rate("is_like").alias("like_rate"))


def label_rates_by_context(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of every label overall and per context value (training split).

    Each base table is scanned once: labels and contexts are unpivoted into
    long form inside one projection and counted in one aggregate.
    """
    parts = []
    for content_type, labels, contexts in (("video", bt.VIDEO_LABELS, bt.VIDEO_CONTEXTS),
                                           ("image", bt.IMAGE_LABELS, bt.IMAGE_CONTEXTS)):
        base = base_for(spark, root, content_type).where(F.col("split") == "train")
        label_items = F.array(*[F.struct(F.lit(lb).alias("label"),
                                         F.when(F.col(lb), 1).otherwise(0).alias("y"))
                                for lb in labels])
        context_items = F.array(
            F.struct(F.lit("all").alias("name"), F.lit(None).cast("string").alias("value")),
            *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
              for c in contexts])
        long = base.select(F.explode(label_items).alias("l"), context_items.alias("cs")) \
            .select("l", F.explode("cs").alias("c"))
        counts = long.groupBy(F.col("l.label").alias("label"), F.col("c.name").alias("context_name"),
                              F.col("c.value").alias("context_value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("l.y").cast("long").alias("n_pos"))
        parts.append(counts.select(F.lit(content_type).alias("content_type"), "label",
                                   "context_name", "context_value", "n_rows", "n_pos",
                                   (F.col("n_pos") / F.col("n_rows")).alias("positive_rate")))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------- datasets

def _train_test(spark, root, content_type="video", label="is_like", context="price_bucket"):
    rows = labelled(spark, root, content_type, label, context)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _minima(content_type: str) -> ds.SupportMinima:
    return ds.SupportMinima() if content_type == "video" else ds.SupportMinima(context=None)


def entity_support(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positives per post, user and context value of the training rows, with the keep flag."""
    train, _ = _train_test(spark, root)
    m = ds.SupportMinima()
    parts = [ds.entity_support(train, "post", *m.post), ds.entity_support(train, "user", *m.user),
             ds.entity_support(train, "context", *m.context)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def support_filter(spark: SparkSession, root: str) -> DataFrame:
    """Training rows left after the ordered post, user and context support filter."""
    train, _ = _train_test(spark, root)
    return ds.support_filter(train, ds.SupportMinima())


def restrict_to_train(spark: SparkSession, root: str) -> DataFrame:
    """Test rows whose post, user and context all occur in the filtered training rows."""
    train, test = _train_test(spark, root)
    return ds.restrict_to_train(test, ds.support_filter(train, ds.SupportMinima()))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1-based index of the filtered training features in binary string order, written as a table."""
    return datasets(spark, root).vocabulary


def decode_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary split back into feature kind and raw value."""
    return ds.decode_vocabulary(build_vocabulary(spark, root))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split 80/20 by a seeded hash of (user, post)."""
    train, _ = _train_test(spark, root)
    return ds.random_split(train)


def top_posts(spark: SparkSession, root: str) -> DataFrame:
    """The five posts with the most positive training labels."""
    train, _ = _train_test(spark, root)
    return ds.top_posts(train)


# ------------------------------------------------------ encoded datasets

MODEL_OF = {("video", "is_like"): "video_like", ("video", "is_share"): "video_share",
            ("video", "is_fav"): "video_fav", ("video", "is_vp_succ2"): "video_vplay",
            ("image", "is_like"): "image_like", ("image", "is_share"): "image_share",
            ("image", "is_fav"): "image_fav", ("image", "is_lpo"): "image_lpo"}
CONTEXT_NAME = {"price_bucket": "price", "location_bucket": "location",
                "action_time_bucket": "actionTime", "referrer": "referrer"}


def datasets(spark: SparkSession, root: str, content_type: str = "video", label: str = "is_like",
             context: str | None = "price_bucket", overwrite: bool = False):
    """Staged datasets of one run; ``context=None`` gives two-field data."""
    from feedlens.plans.datasets import build_datasets

    ctx_col = context if context is not None else ("referrer" if content_type == "image"
                                                   else "price_bucket")
    rows = labelled(spark, root, content_type, label, ctx_col)
    folder = os.path.join(stage_root(spark, root), "datasets", content_type, LANGUAGE, label,
                          context or "no_context")
    return build_datasets(rows, context, _minima(content_type), folder, overwrite)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Training and test rows with their vocabulary indices."""
    return datasets(spark, root).encoded.drop("line")


def ffm_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Trainer text lines of both splits; the text files are written as a stage."""
    data = datasets(spark, root)
    _ = data.text_dir
    return data.encoded.select("split", "user_id", "post_id", "line")


def video_ffm_datasets(spark: SparkSession, root: str, label: str = "is_like",
                       context: str = "price_bucket") -> DataFrame:
    """Encoded rows of both splits; vocabulary, encoding and text files are written."""
    data = datasets(spark, root, "video", label, context)
    _ = data.text_dir
    return data.encoded


def image_ffm_datasets(spark: SparkSession, root: str, label: str = "is_like") -> DataFrame:
    """Encoded referrer rows of both splits; vocabulary, encoding and text files are written."""
    data = datasets(spark, root, "image", label, "referrer")
    _ = data.text_dir
    return data.encoded


def vocabulary_diff(spark: SparkSession, root: str) -> DataFrame:
    """Post and user features whose index differs between the price and location vocabularies."""
    from feedlens.plans.evaluation import vocabulary_diff as diff

    return diff(datasets(spark, root, context="price_bucket").vocabulary,
                datasets(spark, root, context="location_bucket").vocabulary)


def coverage_diff(spark: SparkSession, root: str) -> DataFrame:
    """Users and pairs in one context's restricted test rows but not the other's."""
    from feedlens.plans.evaluation import coverage_diff as diff

    return diff(datasets(spark, root, context="price_bucket").test,
                datasets(spark, root, context="location_bucket").test)


# ---------------------------------------------------------------- models

def model_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid parsed model vectors; invalid rows go to a quarantine table of this run."""
    return _parsed_vectors(spark, root, "ffm_vectors", "model_vectors")


def _parsed_vectors(spark: SparkSession, root: str, table: str, stage: str) -> DataFrame:
    from feedlens.operators.ffm import parse_model_vectors as parse
    from feedlens.sources.stages import materialize_stage

    folder = os.path.join(stage_root(spark, root), stage)
    valid, quarantine = parse(getattr(_src(spark, root), table))
    materialize_stage(quarantine, os.path.join(folder, "quarantine"))
    return materialize_stage(valid, os.path.join(folder, "valid"))


def parse_model_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed and de-duplicated model vectors (invalid rows quarantined)."""
    return model_vectors(spark, root)


def scored_test(spark: SparkSession, root: str, content_type: str = "video",
                label: str = "is_like", context: str = "price_bucket") -> DataFrame:
    """Restricted test rows scored with the exported model of their label, staged.

    Reports read the scored rows several times (overall AUC, eligibility,
    per-user metrics); staging them scores every row once.
    """
    from feedlens.operators.ffm import score_rows
    from feedlens.sources.stages import materialize_stage

    model = MODEL_OF[(content_type, label)]
    test = datasets(spark, root, content_type, label, context).test
    scored = score_rows(test, model_vectors(spark, root), model)
    folder = os.path.join(stage_root(spark, root), "scored", content_type, LANGUAGE, label,
                          context, model)
    return materialize_stage(scored.select("user_id", "post_id", "context", "score", "predicted_score"),
                             folder)


def score_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Video is_like test rows scored with the exported video_like model."""
    return scored_test(spark, root)


def score_scalings(spark: SparkSession, root: str) -> DataFrame:
    """The scored test rows under instance, serving and no scaling."""
    from feedlens.operators.ffm import score_with_scalings

    test = datasets(spark, root).test
    return score_with_scalings(test, model_vectors(spark, root), "video_like")


# --------------------------------------------------------------- metrics

def eligible_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least 10 positives, 20 rows and one negative among scored rows."""
    from feedlens.operators.metrics import eligible_users as eligible

    return eligible(scored_test(spark, root))


def sample_entities(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20,000 eligible users in seeded hash order."""
    from feedlens.operators.metrics import sample_entities as sample

    return sample(eligible_users(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC over all scored test rows."""
    from feedlens.operators.metrics import roc_auc as auc

    return auc(scored_test(spark, root))


def grouped_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC and counts per user of the scored test rows."""
    from feedlens.operators.metrics import roc_auc as auc

    return auc(scored_test(spark, root), by=["user_id"])


def ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-user NDCG@5 and NDCG@10 of the scored test rows."""
    from feedlens.operators.metrics import ndcg_at_k as ndcg

    return ndcg(scored_test(spark, root))


def average_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-user AP@5 and AP@10 of the scored test rows."""
    from feedlens.operators.metrics import average_precision_at_k as ap

    return ap(scored_test(spark, root))


def user_metric_means(spark: SparkSession, root: str) -> DataFrame:
    """Means of the five user-level metrics over sampled eligible users."""
    from feedlens.operators.metrics import user_metric_means as means

    return means(scored_test(spark, root))


def user_ranked_list(spark: SparkSession, root: str) -> DataFrame:
    """Each user's scored test rows in ranked order."""
    from feedlens.operators.metrics import user_ranked_list as ranked

    return ranked(scored_test(spark, root))


def _offline(spark, root, content_type, label, context):
    from feedlens.plans.evaluation import offline_report as report

    scored = scored_test(spark, root, content_type, label, context)
    return report(scored, label, LANGUAGE, CONTEXT_NAME[context], content_type)


def offline_report(spark: SparkSession, root: str) -> DataFrame:
    """Video is_like report row, also appended to this run's metrics table."""
    from feedlens.sources.delimited import append_report

    row = materialize(_offline(spark, root, "video", "is_like", "price_bucket"), "report")
    append_report(row, os.path.join(stage_root(spark, root), "reports", "offline"), new_file=False)
    return row


def image_offline_report(spark: SparkSession, root: str) -> DataFrame:
    """Image is_like report row, also appended to this run's metrics table."""
    from feedlens.sources.delimited import append_report

    row = materialize(_offline(spark, root, "image", "is_like", "referrer"), "report")
    append_report(row, os.path.join(stage_root(spark, root), "reports", "image_offline"),
                  new_file=False)
    return row


def multi_label_report(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of four video and four image objectives, stacked and written."""
    from feedlens.plans.evaluation import stack_reports
    from feedlens.sources.stages import materialize_stage

    rows = [_offline(spark, root, "video", lb, "price_bucket")
            for lb in ("is_like", "is_share", "is_fav", "is_vp_succ2")]
    rows += [_offline(spark, root, "image", lb, "referrer")
             for lb in ("is_like", "is_share", "is_fav", "is_lpo")]
    stacked = stack_reports(*rows)
    return materialize_stage(stacked, os.path.join(stage_root(spark, root), "reports", "multi_label"),
                             overwrite=True)


def _trainer_scores(spark: SparkSession, root: str) -> DataFrame:
    """The trainer's scored test rows, identical rows counted once."""
    return _src(spark, root).trainer_scores.distinct()


def ndcg_whole_list(spark: SparkSession, root: str) -> DataFrame:
    """NDCG of each user's whole list of test rows, for every model the trainer scored."""
    from feedlens.operators.metrics import ndcg_whole_list as ndcg

    return ndcg(_trainer_scores(spark, root), by=("model",))


def pair_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each model beside those of its twin without the context field, per (user, post).

    Each model's row counts before and after pairing are appended to the report ``pairing``.
    """
    from feedlens.plans.evaluation import pair_predictions as pair
    from feedlens.plans.evaluation import pairing_counts

    scores = materialize(_trainer_scores(spark, root), "scores")
    suffix = "_no_context"
    twins = scores.where(F.col("model").endswith(suffix)) \
        .withColumn("model", F.expr(f"left(model, length(model) - {len(suffix)})"))
    paired = materialize(pair(scores, twins, ("model", "user_id", "post_id"), carry=("context",)), "pairs")
    _reported(spark, root, pairing_counts(scores, twins, paired), "pairing")
    return paired.select("model", "user_id", "post_id", "context", F.col("score_a").alias("ref_score"),
                         F.col("predicted_a").alias("ref_predicted_score"),
                         F.col("score_b").alias("no_ref_score"),
                         F.col("predicted_b").alias("no_ref_predicted_score"))


def user_activity_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Ten buckets of rising training activity over the filtered users."""
    from feedlens.plans.evaluation import user_activity_buckets as buckets

    return buckets(datasets(spark, root).train)


def bucket_report(spark: SparkSession, root: str) -> DataFrame:
    """Per activity bucket: rows, AUC and user-level means; appended to the bucket report."""
    from feedlens.plans.evaluation import bucket_report as report
    from feedlens.sources.delimited import append_report

    rows = materialize(report(scored_test(spark, root), user_activity_buckets(spark, root), "price", "video",
                              LANGUAGE, "like"), "report")
    append_report(rows, os.path.join(stage_root(spark, root), "reports", "buckets"), new_file=False)
    return rows


def context_ablation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per referrer class, image AUC with and without referrer terms; appended to a report."""
    from feedlens.plans.evaluation import context_ablation
    from feedlens.plans.evaluation import vocabulary_diff as diff
    from feedlens.sources.delimited import append_report

    with_ctx = datasets(spark, root, "image", "is_like", "referrer")
    without = datasets(spark, root, "image", "is_like", None)
    if not diff(with_ctx.vocabulary, without.vocabulary).isEmpty():
        raise ValueError("vocabularies with and without the referrer context disagree")
    rows = materialize(context_ablation(with_ctx.test, model_vectors(spark, root), "image_like",
                                        with_ctx.vocabulary, "3_referrer_", LANGUAGE, "is_like"), "report")
    append_report(rows, os.path.join(stage_root(spark, root), "reports", "ablation"), new_file=False)
    return rows


# ---------------------------------------------------------------- ranking

def _requests(spark: SparkSession, root: str, content_type: str) -> DataFrame:
    return _src(spark, root).feed_requests.where(F.col("content_type") == F.lit(content_type))


def score_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every video_like post scored for each warm video request."""
    from feedlens.operators.ranking import score_catalog as catalog

    return catalog(_requests(spark, root, "video"), model_vectors(spark, root), "video_like")


def recommend(spark: SparkSession, root: str) -> DataFrame:
    """Top 5,500 unseen video_like posts per warm video request."""
    from feedlens.operators.ranking import recommend as rec

    return rec(_requests(spark, root, "video"), model_vectors(spark, root), "video_like")


def rank_feed_video(spark: SparkSession, root: str) -> DataFrame:
    """Blended top 6,000 video feed per request over four objectives."""
    from feedlens.operators.ranking import VIDEO_OBJECTIVES, rank_feed

    return rank_feed(_requests(spark, root, "video"), model_vectors(spark, root), VIDEO_OBJECTIVES)


def rank_feed_image(spark: SparkSession, root: str) -> DataFrame:
    """Blended top 6,000 image feed per request over four objectives."""
    from feedlens.operators.ranking import IMAGE_OBJECTIVES, rank_feed

    return rank_feed(_requests(spark, root, "image"), model_vectors(spark, root), IMAGE_OBJECTIVES)


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """Blended score of every video candidate before the final cut."""
    from feedlens.operators.ranking import VIDEO_OBJECTIVES, rank_feed

    rows = rank_feed(_requests(spark, root, "video"), model_vectors(spark, root), VIDEO_OBJECTIVES,
                     k=None)
    return rows.select("request_id", "post_id", "combined_score")


def similar_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Ten most similar contexts of every context per model."""
    from feedlens.operators.similarity import similar_contexts as similar

    return similar(model_vectors(spark, root))


def similar_posts(spark: SparkSession, root: str) -> DataFrame:
    """Ten most similar posts of every post per model, as arrays."""
    from feedlens.operators.similarity import similar_posts as similar

    return similar(model_vectors(spark, root))


def neighbour_report(spark: SparkSession, root: str, model: str = "video_vplay",
                     label: str = "is_vp_succ2", pattern: str = ".*", n: int = 12,
                     k: int = 10) -> DataFrame:
    """Neighbours of up to n sampled contexts matching a pattern; also written as a file."""
    from feedlens.operators.metrics import sample_entities as sample
    from feedlens.operators.similarity import similar_contexts as similar
    from feedlens.sources.delimited import export_delimited

    vectors = model_vectors(spark, root).where(F.col("model") == F.lit(model))
    contexts = vectors.where((F.col("kind") == "context") & F.col("entity_id").rlike(pattern)) \
        .select("entity_id")
    chosen = sample(contexts, "entity_id", n).select(F.lit(model).alias("model"), "entity_id")
    pairs = similar(vectors, k, chosen)
    report = materialize(pairs.select(F.lit(label).alias("label"), F.lit(LANGUAGE).alias("language"),
                                      "context", "similar_context", "cosine"), "report")
    export_delimited(report, os.path.join(stage_root(spark, root), "reports", "neighbours",
                                          model), single_file=True)
    return report


# ------------------------------------------------------------ interchange

def export_delimited(spark: SparkSession, root: str, single_file: bool = False) -> DataFrame:
    """Export the vocabulary as CSV with a header and read it back with its schema."""
    from feedlens.session import work_dir
    from feedlens.sources.delimited import export_delimited as export
    from feedlens.sources.delimited import read_delimited

    vocab = build_vocabulary(spark, root)
    path = work_dir(spark, "export")
    export(vocab, path, header=True, single_file=single_file)
    rows, _ = read_delimited(spark, path, vocab.schema, ",", header=True)
    return rows


def read_ffm_text(spark: SparkSession, root: str) -> DataFrame:
    """Parse the trainer text files of the default dataset back into indices."""
    from feedlens.sources.text_formats import read_ffm_text as read

    ds_ = datasets(spark, root)
    return read(spark, ds_.text_dir)


def model_parameters(vectors: DataFrame, vocab: DataFrame, model: str) -> DataFrame:
    """A parsed model as a parameter table (mapping, w, v0, v1, v2) over a vocabulary.

    Each vocabulary feature with an entity row in the model keeps its weight
    and vectors toward fields 0 (user), 1 (post) and 2 (context); the
    own-field vector, absent from the export, is zeros. Mapping 0 holds the
    global bias.
    """
    from feedlens.operators.dataset import decode_vocabulary

    zeros = F.array_repeat(F.lit(0.0).cast("float"), 32)
    decoded = decode_vocabulary(vocab).withColumn(
        "_kind", F.when(F.col("kind").isin("post", "user"), F.col("kind")).otherwise("context"))
    v = vectors.where(F.col("model") == F.lit(model))
    ents = v.where(F.col("kind") != "global").select(
        F.col("kind").alias("_kind"), F.col("entity_id").alias("value"), "bias", "to_user",
        "to_post", "to_context")
    joined = decoded.join(ents, ["_kind", "value"])
    kind = F.col("_kind")
    params = joined.select(
        "mapping", F.col("bias").alias("w"),
        F.when(kind == "user", zeros).otherwise(F.col("to_user")).alias("v0"),
        F.when(kind == "post", zeros).otherwise(F.col("to_post")).alias("v1"),
        F.when(kind == "context", zeros).otherwise(F.col("to_context")).alias("v2"))
    null_vec = F.lit(None).cast("array<float>")
    glob = v.where(F.col("kind") == "global").select(
        F.lit(0).cast("long").alias("mapping"), F.col("bias").alias("w"),
        null_vec.alias("v0"), null_vec.alias("v1"), null_vec.alias("v2"))
    return glob.unionByName(params)


def write_model_text(spark: SparkSession, root: str) -> DataFrame:
    """The video_like model over the default vocabulary as trainer text lines."""
    from feedlens.sources.text_formats import model_text_lines, write_model_text as write

    params = model_parameters(model_vectors(spark, root), build_vocabulary(spark, root),
                              "video_like")
    lines = model_text_lines(params)
    write(lines, os.path.join(stage_root(spark, root), "models", "video_like", "text"))
    return lines


def read_model_text(spark: SparkSession, root: str) -> DataFrame:
    """The written video_like model text parsed back into a parameter table."""
    from feedlens.sources.text_formats import read_model_text as read

    write_model_text(spark, root)
    return read(spark, os.path.join(stage_root(spark, root), "models", "video_like", "text"))


def append_report(spark: SparkSession, root: str) -> DataFrame:
    """Start a report with the is_like row, append the is_vp_succ2 row, read it back."""
    from feedlens.plans.evaluation import REPORT_COLUMNS
    from feedlens.session import work_dir
    from feedlens.sources.delimited import append_report as append
    from feedlens.sources.delimited import read_report

    first = _offline(spark, root, "video", "is_like", "price_bucket")
    second = _offline(spark, root, "video", "is_vp_succ2", "price_bucket")
    path = work_dir(spark, "report")
    append(first, path, new_file=True)
    append(second, path, new_file=False)
    return read_report(spark, path, first.select(*REPORT_COLUMNS).schema)


# ---------------------------------------------------------------- training

def _run_folder(spark: SparkSession, root: str, content_type: str, label: str,
                context: str | None) -> str:
    return os.path.join(stage_root(spark, root), "experiments", content_type, LANGUAGE, label,
                        context or "no_context")


def trained(spark: SparkSession, root: str, content_type: str = "video", label: str = "is_like",
            context: str | None = "price_bucket", overwrite: bool = False):
    """Datasets and trained model of one run (reused when already written)."""
    from feedlens.plans.experiments import train_on

    data = datasets(spark, root, content_type, label, context)
    return data, train_on(data, _run_folder(spark, root, content_type, label, context),
                          overwrite=overwrite)


def train_ffm(spark: SparkSession, root: str) -> DataFrame:
    """FFM parameters trained on the default video dataset, validated on its test rows."""
    _, model = trained(spark, root)
    return model.params


LANGUAGES = ("Hindi", "Tamil", "Telugu", "Kannada", "Punjabi", "Odia", "Bengali", "Marathi", "Malayalam", "Gujarati")
FEED_LABELS = {"like": "is_like", "share": "is_share", "fav": "is_fav", "vplay": "is_vp_succ2"}


def base_of_languages(spark: SparkSession, root: str, languages: Sequence[str]) -> DataFrame:
    """The staged video interaction table of several languages, with ``language``."""
    if set(languages) == {LANGUAGE}:
        return video_base_table(spark, root).withColumn("language", F.lit(LANGUAGE))
    return bt.video_base_tables(_src(spark, root), WINDOWS, languages, stage_root(spark, root))


def model_sets(spark: SparkSession, root: str, languages: Sequence[str], labels: Sequence[str], contexts: Sequence[str],
               minima: ds.SupportMinima = ds.SupportMinima(), twin_of: str | None = None):
    """Datasets and models of every language, label and context, trained in one run on shared video base tables."""
    from feedlens.plans.experiments import ModelSets

    languages = sorted(set(languages))
    base = base_of_languages(spark, root, languages)
    run = repr((languages, sorted(labels), sorted(contexts), minima, twin_of))
    folder = os.path.join(stage_root(spark, root), "runs", hashlib.sha1(run.encode("utf-8")).hexdigest()[:12])
    return ModelSets(base, languages, labels, contexts, folder, minima, twin_of=twin_of)


def video_experiment(spark: SparkSession, root: str, labels: Sequence[str] = ("is_like", "is_vp_succ2"),
                     context: str = "price_bucket", language: str = LANGUAGE) -> DataFrame:
    """Train a model per label; every encoded test row with its context, score and prediction."""
    from feedlens.plans.experiments import name_part

    scored = model_sets(spark, root, [language], labels, [context]).scored
    return scored.select(name_part(2).alias("label"), "user_id", "post_id", "context", "score", "predicted_score")


def all_languages_experiment(spark: SparkSession, root: str, languages: Sequence[str] = LANGUAGES,
                             labels: Sequence[str] = ("is_like", "is_vp_succ2"), context: str = "price_bucket",
                             minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Train a model per language and label in one run: dataset sizes and test AUC of each."""
    from feedlens.plans.model_reports import language_report

    return language_report(model_sets(spark, root, languages, labels, [context], minima))


def context_choice_experiment(spark: SparkSession, root: str, labels: Sequence[str] = ("is_like", "is_vp_succ2"),
                              minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Compare models of each user context with one without, on the same test rows; appended to a report."""
    from feedlens.plans.model_reports import context_report

    sets = model_sets(spark, root, [LANGUAGE], labels, bt.VIDEO_CONTEXTS, minima, twin_of="price_bucket")
    return _reported(spark, root, context_report(sets), "context_choice")


def activity_bucket_experiment(spark: SparkSession, root: str, language: str = LANGUAGE,
                               labels: Sequence[str] = ("is_like", "is_vp_succ2"), contexts: Sequence[str] = bt.VIDEO_CONTEXTS,
                               minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Quality of a model per label and context, over all users and per activity bucket; appended to a report."""
    from feedlens.plans.model_reports import activity_report

    return _reported(spark, root, activity_report(model_sets(spark, root, [language], labels, contexts, minima)), "activity")


def _reported(spark: SparkSession, root: str, rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and appended to the metrics report of that name."""
    from feedlens.sources.delimited import append_report

    rows = materialize(rows, "report")
    append_report(rows, os.path.join(stage_root(spark, root), "reports", name), new_file=False)
    return rows


def logs_to_feed(spark: SparkSession, root: str, minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Train the four video objectives, publish their embeddings and rank the video requests with them."""
    from feedlens.plans.model_reports import trained_feed

    sets = model_sets(spark, root, [LANGUAGE], list(FEED_LABELS.values()), ["price_bucket"], minima)
    return trained_feed(sets, _requests(spark, root, "video"), FEED_LABELS).select(
        "request_id", "rank", "post_id", "combined_score", *[f"{o}_score" for o in FEED_LABELS])


def image_experiment(spark: SparkSession, root: str,
                     labels: tuple[str, ...] = ("is_like", "is_share", "is_fav", "is_lpo")) -> DataFrame:
    """Per label: train on referrer datasets; the named parameters and validation AUC."""
    from feedlens.plans.evaluation import stack_reports
    from feedlens.plans.experiments import model_with_names

    parts = []
    for label in labels:
        data, model = trained(spark, root, "image", label, "referrer")
        parts.append(model_with_names(data, model, label))
    return stack_reports(*parts)


def score_parity(spark: SparkSession, root: str, tolerance: float = 1e-5) -> DataFrame:
    """The trainer's own scores against scores recomputed from each exported model.

    One row per model: rows compared, rows without a score on either side, the largest
    gap and the number of gaps beyond the tolerance (scores are printed to six decimals).
    """
    from feedlens.plans.evaluation import score_parity as parity

    return parity(_trainer_scores(spark, root), model_vectors(spark, root), tolerance)


def rank_feed_with_signals(spark: SparkSession, root: str) -> DataFrame:
    """Six video objectives without context: like, share, fav, vplay, click and skip.

    Skip supplies candidates and is reported but is not blended.
    """
    from feedlens.operators.ranking import VIDEO_OBJECTIVES, rank_feed

    vectors = model_vectors(spark, root).unionByName(
        _parsed_vectors(spark, root, "signal_vectors", "signal_vectors"))
    objectives = VIDEO_OBJECTIVES | {"click": "video_click", "skip": "video_skip"}
    return rank_feed(_src(spark, root).signal_requests, vectors, objectives, with_context=False,
                     blended=("like", "share", "fav", "vplay", "click"))


def feed_replay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per past request: size of its feed, posts engaged with afterwards, how many the feed holds and the best rank."""
    from feedlens.plans.evaluation import feed_replay_report as replay

    feeds = [f(spark, root).select("request_id", "post_id", "rank") for f in (rank_feed_video, rank_feed_image)]
    source = _src(spark, root)
    requests = source.feed_requests.where(F.col("content_type").isin("video", "image"))
    return replay(requests, feeds[0].unionByName(feeds[1]), source.engagements, source.posts)


def embedding_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every model's post and context embeddings, published as CSV files and read back."""
    from feedlens.session import work_dir
    from feedlens.sources.embedding_files import publish_embeddings, read_embeddings

    folder = work_dir(spark, "embeddings")
    publish_embeddings(model_vectors(spark, root), folder)
    return read_embeddings(spark, folder)


def dataset_funnel(spark: SparkSession, root: str, languages: Sequence[str] = LANGUAGES,
                   minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Rows, users and posts left after every step from the play log to the is_like datasets, per language."""
    from feedlens.plans.funnel import dataset_funnel as funnel

    return funnel(_src(spark, root), base_of_languages(spark, root, languages), WINDOWS, languages, minima=minima)


def location_lookups(spark: SparkSession, root: str, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """City and state buckets of every language, from where the users of its training rows live.

    Both lookup tables of each language are written too, in the form that ``user_location_buckets`` takes:
    ``lookups/city/language=<language>`` and ``lookups/state/language=<language>`` in the stage folder.
    """
    rows = ds.labelled_rows(base_of_languages(spark, root, languages), by=["language"]).where(F.col("split") == "train")
    found = materialize(ctx.location_lookups(rows, _src(spark, root).users, ds.SupportMinima().context, ["language"]), "lookups")
    for level, place in (("city", ["city", "state", "country"]), ("state", ["state", "country"])):
        found.where(F.col("level") == level).select("language", *place, "location_bucket").write.mode("overwrite") \
            .partitionBy("language").parquet(os.path.join(stage_root(spark, root), "lookups", level))
    return found


def model_gain_report(spark: SparkSession, root: str) -> DataFrame:
    """Every trained model against plain popularity and, for images, its twin without context."""
    from feedlens.plans.evaluation import model_gain_report as report

    parts = []
    for content_type in ("video", "image"):
        models = {label: model for (kind, label), model in MODEL_OF.items() if kind == content_type}
        labels = F.array(*[F.struct(F.lit(m).alias("model"), F.when(F.col(lb), 1).otherwise(0).alias("y")) for lb, m in models.items()])
        parts.append(base_for(spark, root, content_type).where(F.col("split") == "train").select("post_id", F.inline(labels))
                     .groupBy("model", "post_id").agg(F.sum("y").alias("n_pos")))
    models = list(MODEL_OF.values())
    return report(_trainer_scores(spark, root), parts[0].unionByName(parts[1]), models, [m for m in models if m.startswith("image")])


def blend_weight_search(spark: SparkSession, root: str) -> DataFrame:
    """How well every setting of the video blend ranks each user's test videos, for each objective."""
    from feedlens.operators.ranking import VIDEO_OBJECTIVES
    from feedlens.plans.weight_search import blend_weight_search as search

    test = video_base_table(spark, root).where(F.col("split") == "test").withColumnRenamed("price_bucket", "context")
    return search(test, model_vectors(spark, root), VIDEO_OBJECTIVES, FEED_LABELS)


# Post minimum (rows, positives) for tables far smaller than production:
# 1% of the production minimum of 5,000 rows and 100 positives.
SCALED_POST_MINIMUM = (50, 5)


def trained_model_report(spark: SparkSession, root: str,
                         post_minimum: tuple[int, int] = SCALED_POST_MINIMUM) -> DataFrame:
    """Train an FFM on the video is_like / price dataset and report its own predictions.

    The dataset keeps posts with at least ``post_minimum`` rows and
    positives (users and contexts keep the production minima), so the
    whole chain (filter, vocabulary, encoding, distributed training with
    validation, prediction keyed by (user, post), exact metrics) runs on
    tables much smaller than production. One row: the offline report
    columns (user-level means over users with a positive and a negative),
    the validation AUC of the trained model and the number of passes.
    """
    from feedlens.plans.datasets import build_datasets
    from feedlens.plans.evaluation import offline_report as report
    from feedlens.plans.experiments import train_on

    rows = labelled(spark, root, "video", "is_like", "price_bucket")
    folder = os.path.join(stage_root(spark, root), "scaled", "video", LANGUAGE, "is_like",
                          "price_bucket", f"{post_minimum[0]}_{post_minimum[1]}")
    data = build_datasets(rows, "price_bucket", ds.SupportMinima(post=post_minimum),
                          os.path.join(folder, "datasets"))
    model = train_on(data, os.path.join(folder, "model"))
    scored = model.scored.select("user_id", "post_id", "score", "predicted_score")
    row = report(scored, "is_like", LANGUAGE, "price", "video", min_pos=1, min_rows=1)
    return row.select("*", F.lit(model.validation_auc).cast("double").alias("validation_auc"),
                      F.lit(model.passes.count()).cast("int").alias("passes"))
