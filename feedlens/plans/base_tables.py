"""Base interaction tables: one row per (user, post) with labels and contexts.

Each base table is built per split (train, test) from that split's event
window; both splits use the training window's post catalogue. With a
``stage_dir`` every stage is written once and reused by later jobs, and a job
stopped halfway resumes from the stages already committed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import SplitWindows
from feedlens.operators import interactions as ia
from feedlens.operators.context import action_time_bucket, user_contexts
from feedlens.operators.joins import is_small, small_side
from feedlens.sources.stages import materialize_stage
from feedlens.sources.tables import Sources

SPLITS = ("train", "test")
VIDEO_LABELS = ("is_vp_succ", "is_vp_succ2", "is_vp_skip", "is_like", "is_share", "is_fav")
IMAGE_LABELS = ("is_like", "is_share", "is_fav", "is_lpo")
VIDEO_CONTEXTS = ("price_bucket", "location_bucket", "action_time_bucket")
IMAGE_CONTEXTS = ("referrer",)


def _stage(df: DataFrame, stage_dir: str | None, name: str, overwrite: bool) -> DataFrame:
    if stage_dir is None:
        return df
    return materialize_stage(df, os.path.join(stage_dir, name), overwrite)


def _range(windows: SplitWindows) -> str:
    """Short name of a date range, so that stages of different ranges never mix."""
    return hashlib.sha1(repr(windows).encode("utf-8")).hexdigest()[:10]


def catalog(src: Sources, windows: SplitWindows, language: str, content_type: str,
            stage_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """The training-window post catalogue, staged when a folder is given."""
    cat = ia.post_catalog(src.posts, windows.train, language, content_type)
    return _stage(cat, stage_dir, f"{content_type}/{language}/{_range(windows)}/catalog", overwrite)


def video_base_split(src: Sources, windows: SplitWindows, split: str, cat: DataFrame,
                     contexts: DataFrame, few_posts: bool = False) -> DataFrame:
    """Video base rows of one split.

    With ``few_posts`` the catalogue, and what is known of its posts, goes to the logs instead of the logs to it.
    """
    window = windows.window(split)
    if few_posts:
        cat = F.broadcast(cat)
    cleaned = ia.clean_plays(ia.scan_event_window(src.plays, window))
    durations = ia.modal_duration(cleaned, cat)
    if few_posts:
        durations = F.broadcast(durations)
    labels = ia.play_labels(ia.play_outcomes(cleaned, durations), cat)
    engaged = ia.engagement_flags(ia.scan_event_window(src.engagements, window), cat) \
        .drop("referrer")
    # Equality on tag_id means a post with a NULL tag keeps its plays but
    # never receives engagement flags.
    keys = ia.catalog_keys(cat)
    base = labels.join(engaged, [*keys, "user_id", "post_id", "tag_id"], "left") \
        .join(contexts, "user_id", "left")
    return base.select(
        F.lit(split).alias("split"), *keys, "user_id", "post_id", "tag_id",
        "is_vp_succ", "is_vp_succ2", "is_vp_skip", "is_like", "is_share", "is_fav",
        "location_bucket",
        action_time_bucket(F.col("first_ts")).alias("action_time_bucket"),
        F.coalesce("price_bucket", F.lit("-1")).alias("price_bucket"))


def video_base_table(src: Sources, windows: SplitWindows = SplitWindows(),
                     language: str = "Hindi", stage_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Video interaction table of both splits: labels, engagement and three contexts."""
    cat = catalog(src, windows, language, "video", stage_dir, overwrite)
    contexts = user_contexts(src.users, src.phone_prices, src.city_buckets, src.state_buckets)
    few_posts = is_small(cat)
    parts = []
    for split in SPLITS:
        base = video_base_split(src, windows, split, cat, contexts, few_posts)
        parts.append(_stage(base, stage_dir, f"video/{language}/{_range(windows)}/base_{split}", overwrite))
    return parts[0].unionByName(parts[1])


def video_base_tables(src: Sources, windows: SplitWindows, languages: Sequence[str],
                      stage_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """The video interaction tables of several languages in one, with ``language``.

    The logs are read once for all languages; each language has its own catalogue.
    """
    names = sorted(set(languages))
    folder = f"video/{len(names)}-languages/{hashlib.sha1(repr(names).encode()).hexdigest()[:10]}/{_range(windows)}"
    cat = _stage(ia.post_catalogs(src.posts, windows.train, names), stage_dir, f"{folder}/catalog", overwrite)
    contexts = user_contexts(src.users, src.phone_prices, src.city_buckets, src.state_buckets)
    few_posts = is_small(cat)
    parts = [_stage(video_base_split(src, windows, split, cat, contexts, few_posts), stage_dir, f"{folder}/base_{split}", overwrite)
             for split in SPLITS]
    return parts[0].unionByName(parts[1])


def image_base_split(src: Sources, windows: SplitWindows, split: str, cat: DataFrame,
                     language: str) -> DataFrame:
    """Image base rows of one split: the full outer union of views, engagements, popups.

    The three sides are one row per (user, post) each, so the outer union is
    one grouped aggregate over their concatenation, a single shuffle instead
    of two full outer joins. The referrer comes from the view, else the
    engagement, else the popup.
    """
    window = windows.window(split)
    views = ia.dedupe_views(ia.scan_event_window(src.post_views, window), cat, language)
    engaged = ia.engagement_flags(ia.scan_event_window(src.engagements, window), cat)
    popups = ia.popup_flags(ia.scan_event_window(src.popup_opens, window), cat)
    null_bool = F.lit(None).cast("boolean")

    def side(df: DataFrame, priority: int, like, share, fav, lpo) -> DataFrame:
        return df.select("user_id", "post_id", "tag_id",
                         F.struct(F.lit(priority).alias("p"), F.col("referrer").alias("r"))
                         .alias("_ref"),
                         like.alias("is_like"), share.alias("is_share"), fav.alias("is_fav"),
                         lpo.alias("is_lpo"), F.lit(priority).alias("_side"))

    stacked = side(views, 1, null_bool, null_bool, null_bool, null_bool) \
        .unionByName(side(engaged, 2, F.col("is_like"), F.col("is_share"), F.col("is_fav"),
                          null_bool)) \
        .unionByName(side(popups, 3, null_bool, null_bool, null_bool, F.col("is_lpo")))
    # A flag is taken only from its own side; the side marker keeps a NULL flag
    # of a present engagement row distinct from an absent side.
    grouped = stacked.groupBy("user_id", "post_id", "tag_id").agg(
        F.min("_ref").alias("_ref"),
        F.max(F.when(F.col("_side") == 2, F.col("is_like"))).alias("is_like"),
        F.max(F.when(F.col("_side") == 2, F.col("is_share"))).alias("is_share"),
        F.max(F.when(F.col("_side") == 2, F.col("is_fav"))).alias("is_fav"),
        F.max(F.when(F.col("_side") == 3, F.col("is_lpo"))).alias("is_lpo"),
    )
    return grouped.select(F.lit(split).alias("split"), "user_id", "post_id", "tag_id",
                          F.col("_ref.r").alias("referrer"),
                          "is_like", "is_share", "is_fav", "is_lpo")


def image_base_table(src: Sources, windows: SplitWindows = SplitWindows(),
                     language: str = "Hindi", stage_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Image interaction table of both splits with the referrer context."""
    cat = small_side(catalog(src, windows, language, "image", stage_dir, overwrite))
    parts = []
    for split in SPLITS:
        base = image_base_split(src, windows, split, cat, language)
        parts.append(_stage(base, stage_dir, f"image/{language}/{_range(windows)}/base_{split}", overwrite))
    return parts[0].unionByName(parts[1])
