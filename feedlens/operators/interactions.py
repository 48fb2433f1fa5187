"""From raw logs to per-(user, post) interaction signals.

Logs meet tables of posts in joins that split hot posts, and every pick of "the most frequent" or "the first" value is
an aggregate over an ordering key, so Spark combines partial results on the
map side and a hot post or heavy user never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import mode_key, referrer_class, watch_threshold
from feedlens.functions.time import SplitWindows, TimeWindow
from feedlens.operators.joins import join_hot_key

ENGAGEMENT_NAMES = {"is_like": "Post Like", "is_share": "Post Shared-V2", "is_fav": "Favourites"}
MAX_PERCENTAGE = 100.0
MAX_COUNTER = 100_000
MIN_DURATION = 5.0
SKIP_SECONDS = 5.0


def scan_event_window(events: DataFrame, window: TimeWindow, ts: str = "ts",
                      **equals: object) -> DataFrame:
    """Rows with ``window.start <= ts <= window.end`` and optional column equalities.

    Equalities are exact: case and spaces count, and NULL never matches.
    """
    cond = window.contains(F.col(ts))
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return events.where(cond)


def temporal_split(events: DataFrame, windows: SplitWindows, ts: str = "ts") -> DataFrame:
    """Tag rows 'train' or 'test'; a row on the split moment appears in both."""
    cols = events.columns
    train = scan_event_window(events, windows.train, ts).select(F.lit("train").alias("split"), *cols)
    test = scan_event_window(events, windows.test, ts).select(F.lit("test").alias("split"), *cols)
    return train.unionByName(test)


def in_range() -> Column:
    """Whether a play has percentage in [0, 100] and duration and repeat count in [0, 100000], NULLs passing."""
    pct, dur, rep = F.col("percentage"), F.col("duration"), F.col("repeat_count")
    return ((pct.isNull() | pct.between(0, MAX_PERCENTAGE))
            & (dur.isNull() | dur.between(0, MAX_COUNTER))
            & (rep.isNull() | rep.between(0, MAX_COUNTER)))


def clean_plays(plays: DataFrame) -> DataFrame:
    """Drop out-of-range plays and fill missing counters.

    NULL percentage and repeat count become 0; duration stays NULL. Ids become
    decimal strings.
    """
    pct, dur, rep = F.col("percentage"), F.col("duration"), F.col("repeat_count")
    return plays.where(in_range()).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("post_id").cast("string").alias("post_id"),
        "ts",
        dur.alias("duration"),
        F.coalesce(pct, F.lit(0.0)).alias("percentage"),
        F.coalesce(rep, F.lit(0)).cast("long").alias("repeat_count"),
    )


def _modal_value(df: DataFrame, key: str, value: str, keep_counts: bool = False,
                 keys: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Most frequent ``value`` per ``key`` (and ``by``); NULL counts as a value.

    Ties go to the smallest non-NULL value. Two partial aggregates: counts per
    (key, value), then the minimum ordering key per key. With ``keys``, only keys
    of that table stay; they are looked up for the counts, not for the rows, so
    a hot key is small by then.
    """
    counts = df.groupBy(*by, key, value).agg(F.count(F.lit(1)).alias("_n"))
    if keys is not None:
        counts = counts.join(keys.select(key), key, "left_semi")
    aggs = [F.min(mode_key(F.col("_n"), F.col(value))).alias("_best")]
    if keep_counts:
        aggs.append(F.sum("_n").alias("n_rows"))
    best = counts.groupBy(*by, key).agg(*aggs)
    out = [*by, key, F.col("_best.value").alias(value)]
    if keep_counts:
        out.append(F.col("n_rows").cast("long").alias("n_rows"))
    return best.select(*out)


def post_catalog(posts: DataFrame, window: TimeWindow, language: str = "Hindi",
                 content_type: str = "video") -> DataFrame:
    """One row per post of a language and content type, with its most frequent tag."""
    rows = scan_event_window(posts, window, language=language, compose_type=content_type)
    return _modal_value(rows.select("post_id", "tag_id"), "post_id", "tag_id")


def post_catalogs(posts: DataFrame, window: TimeWindow, languages: Sequence[str],
                  content_type: str = "video") -> DataFrame:
    """The catalogues of several languages in one table, told apart by ``language``.

    A post logged in two languages is in both catalogues, with its tag in each.
    """
    rows = scan_event_window(posts, window, compose_type=content_type).where(F.col("language").isin(*languages))
    return _modal_value(rows.select("language", "post_id", "tag_id"), "post_id", "tag_id", by=("language",))


def catalog_keys(catalog: DataFrame) -> list[str]:
    """Columns that tell the catalogues of one table apart: none, or the language."""
    return [c for c in ("language",) if c in catalog.columns]


def approx_modal_tag(posts: DataFrame, window: TimeWindow, language: str = "Hindi",
                     content_type: str = "video") -> DataFrame:
    """The post catalogue with its row count and a most-frequent tag.

    An approximate top count is the usual way to keep this cheap on very hot
    posts. On Spark the exact count is just as cheap: the first aggregate is
    combined on the map side, so a hot post contributes one row per
    (partition, tag) to the shuffle. Exact counts meet any error bound.
    """
    rows = scan_event_window(posts, window, language=language, compose_type=content_type)
    return _modal_value(rows.select("post_id", "tag_id"), "post_id", "tag_id", keep_counts=True)


def modal_duration(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Most frequent reported duration per catalogue post over cleaned plays.

    ``kept`` marks posts whose modal duration is at least 5 seconds.
    """
    modal = _modal_value(cleaned.select("post_id", "duration"), "post_id", "duration", keys=catalog)
    kept = F.col("duration").isNotNull() & (F.col("duration") >= F.lit(MIN_DURATION))
    return modal.withColumn("kept", F.coalesce(kept, F.lit(False)))


def play_outcomes(cleaned: DataFrame, durations: DataFrame) -> DataFrame:
    """Per cleaned play of a kept post: watched seconds, replay, qualifying watch, skip."""
    kept = durations.where("kept").select("post_id", F.col("duration").alias("_d"))
    plays = join_hot_key(cleaned.drop("duration"), kept, "post_id", "user_id")
    d, r, p = F.col("_d"), F.col("repeat_count"), F.col("percentage")
    watched = d * (r + p / F.lit(100.0))
    replay = (r > 1) | ((r > 0) & (d * (p / F.lit(100.0)) > F.lit(1.0)))
    qualifies = F.coalesce(watched > watch_threshold(d), F.lit(False))
    return plays.select(
        "user_id", "post_id", "ts", d.alias("duration"),
        watched.alias("watched_seconds"), replay.alias("replay"),
        qualifies.alias("qualifies"), (watched < F.lit(SKIP_SECONDS)).alias("skip"),
    )


def play_labels(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (user, post): first play time and the success, single-success and skip labels.

    ``is_vp_succ2`` needs exactly one qualifying play; two give false.
    """
    pairs = outcomes.groupBy("user_id", "post_id").agg(
        F.min("ts").alias("first_ts"),
        F.bool_or("replay").alias("is_vp_succ"),
        (F.sum(F.col("qualifies").cast("long")) == 1).alias("is_vp_succ2"),
        F.bool_or("skip").alias("is_vp_skip"),
    )
    return join_hot_key(pairs, catalog, "post_id", "user_id").select(
        *catalog_keys(catalog), "user_id", "post_id", "tag_id", "first_ts", "is_vp_succ", "is_vp_succ2", "is_vp_skip")


def _first_referrer(ts: str = "ts", raw: str = "referrer"):
    """Aggregate: raw referrer of the earliest row with one, ties by smaller text."""
    return F.min(F.when(F.col(raw).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(raw).alias("r"))))


def engagement_flags(engagements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (user, post): liked, shared, saved flags and the first referrer's class.

    A flag is NULL when every engagement name of the pair is NULL.
    """
    rows = join_hot_key(engagements, catalog, "post_id", "user_id")
    aggs = [F.bool_or(F.col("name") == F.lit(name)).alias(flag)
            for flag, name in ENGAGEMENT_NAMES.items()]
    pairs = rows.groupBy(*catalog_keys(catalog), "user_id", "post_id", "tag_id").agg(
        *aggs, _first_referrer().alias("_first"))
    return pairs.select(*catalog_keys(catalog), "user_id", "post_id", "tag_id", *ENGAGEMENT_NAMES,
                        referrer_class(F.col("_first.r")).alias("referrer"))


def dedupe_views(views: DataFrame, catalog: DataFrame, language: str = "Hindi") -> DataFrame:
    """One row per (user, post) viewed in the language, with the first view's referrer class."""
    rows = views.where((F.col("lang") == F.lit(language)) & F.col("referrer").isNotNull())
    pairs = join_hot_key(rows, catalog, "post_id", "user_id").groupBy("user_id", "post_id", "tag_id").agg(
        _first_referrer().alias("_first"))
    return pairs.select("user_id", "post_id", "tag_id",
                        referrer_class(F.col("_first.r")).alias("referrer"))


def popup_flags(popups: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (user, post) whose likers popup opened, with the first referrer's class."""
    rows = popups.select(F.col("distinct_id").cast("string").alias("user_id"),
                         F.col("post_id").cast("string").alias("post_id"), "ts", "referrer")
    pairs = join_hot_key(rows, catalog, "post_id", "user_id").groupBy("user_id", "post_id", "tag_id").agg(
        _first_referrer().alias("_first"))
    return pairs.select("user_id", "post_id", "tag_id",
                        referrer_class(F.col("_first.r")).alias("referrer"),
                        F.lit(True).alias("is_lpo"))


def referrer_classes(*logs: DataFrame) -> DataFrame:
    """Class of every distinct raw referrer across the given logs, NULL included once."""
    raw = None
    for log in logs:
        part = log.select(F.col("referrer").alias("raw_referrer"))
        raw = part if raw is None else raw.unionByName(part)
    distinct = raw.distinct()
    return distinct.select("raw_referrer", referrer_class(F.col("raw_referrer")).alias("referrer_class"))
