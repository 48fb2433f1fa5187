"""Labelled rows to filtered, indexed and encoded training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import as_label
from feedlens.functions.hashing import DEFAULT_SEED, seeded_md5, unit_fraction
from feedlens.operators.joins import small_side
from feedlens.operators.ordering import rank_within
from feedlens.sources.stages import materialize

# Vocabulary name of each context column.
CONTEXT_FEATURE = {
    "price_bucket": "priceBucket",
    "location_bucket": "locationBucket",
    "action_time_bucket": "actionTimeBucket",
    "referrer": "referrer",
}
POST_PREFIX = "1_post_"
USER_PREFIX = "2_user_"
CONTEXT_PREFIX = "3_"
ENTITY_COLUMN = {"post": "post_id", "user": "user_id", "context": "context"}


@dataclass(frozen=True)
class SupportMinima:
    """Minimum rows and positives an entity needs to stay in the training data; None skips its step."""

    post: tuple[int, int] | None = (5000, 100)
    user: tuple[int, int] | None = (10, 2)
    context: tuple[int, int] | None = (10, 2)


def labelled_rows(base: DataFrame, label: str = "is_like", context: str = "price_bucket", by: Sequence[str] = ()) -> DataFrame:
    """Project a base table onto one 0/1 label and one context column, keeping the columns ``by``."""
    return base.select(*by, "split", "user_id", "post_id", "tag_id",
                       F.col(context).alias("context"), as_label(F.col(label)).alias("score"))


def entity_support(labelled: DataFrame, entity: str, min_rows: int, min_pos: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows and positives per value of one entity (and ``by``), flagged when both minima are met."""
    column = ENTITY_COLUMN[entity]
    counts = labelled.groupBy(*by, F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("score").cast("long").alias("n_pos"))
    kept = F.col("value").isNotNull() & (F.col("n_rows") >= min_rows) & (F.col("n_pos") >= min_pos)
    return counts.select(*by, F.lit(entity).alias("entity"), "value", "n_rows", "n_pos",
                         kept.alias("kept"))


def _kept_values(labelled: DataFrame, entity: str, minima: tuple[int, int], by: Sequence[str] = ()) -> DataFrame:
    column = ENTITY_COLUMN[entity]
    return entity_support(labelled, entity, *minima, by).where("kept") \
        .select(*by, F.col("value").alias(column))


def support_filter(labelled: DataFrame, minima: SupportMinima = SupportMinima(), by: Sequence[str] = ()) -> DataFrame:
    """Drop rare posts, then rare users, then rare contexts, in one ordered pass.

    Posts are counted over all rows, users over rows of kept posts, contexts
    over rows of kept posts and users. It is not a fixed point. A step whose
    minima are None is skipped. Datasets told
    apart by the columns ``by`` are filtered each on its own.
    """
    rows = labelled.select(*by, "user_id", "post_id", "tag_id", "context", "score")
    for entity in ("post", "user", "context"):
        least = getattr(minima, entity)
        if least is not None:
            kept = _kept_values(rows, entity, least, by)
            if entity == "post":
                # few posts have the support they need: counted once, they go to the rows, not all rows to them
                kept = small_side(materialize(kept, "kept-posts"))
            rows = rows.join(kept, [*by, ENTITY_COLUMN[entity]], "left_semi")
    return rows.select(*by, "user_id", "post_id", "tag_id", "context", "score")


def restrict_to_train(test: DataFrame, train: DataFrame, use_context: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Keep test rows whose post, user and context each occur in the training rows.

    Each is tested on its own; a NULL context never matches.
    """
    rows = test.select(*by, "user_id", "post_id", "tag_id", "context", "score")
    for column in ("post_id", "user_id") + (("context",) if use_context else ()):
        known = train.select(*by, column).distinct()
        rows = rows.join(known if column == "user_id" else small_side(known), [*by, column], "left_semi")
    return rows.select(*by, "user_id", "post_id", "tag_id", "context", "score")


def context_prefix(context: str) -> str:
    return f"{CONTEXT_PREFIX}{CONTEXT_FEATURE[context]}_"


def _prefix(context: str | Column) -> Column:
    return F.lit(context_prefix(context)) if isinstance(context, str) else context


def feature_names(train: DataFrame, context: str | Column | None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct prefixed post, user and (optional) context feature names.

    ``context`` names the context column that the rows came from, or is the prefix of each row's context.
    """
    names = [F.concat(F.lit(POST_PREFIX), F.col("post_id")),
             F.concat(F.lit(USER_PREFIX), F.col("user_id"))]
    if context is not None:
        names.append(F.concat(_prefix(context), F.col("context")))
    exploded = train.select(*by, F.explode(F.array(*names)).alias("feature_name"))
    return exploded.where(F.col("feature_name").isNotNull()).distinct()


def build_vocabulary(train: DataFrame, context: str | Column | None = "price_bucket", by: Sequence[str] = ()) -> DataFrame:
    """Dense 1-based index of every feature name in binary string order, for each dataset on its own."""
    return rank_within(feature_names(train, context, by), by, ["feature_name"], "mapping").select(*by, "feature_name", "mapping")


def decode_vocabulary(vocab: DataFrame, kind: str | None = None,
                      pattern: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Split feature names into kind and raw value, read from the prefix only."""
    name = F.col("feature_name")
    ctx_kind = F.regexp_extract(name, r"^3_([^_]+)_", 1)
    kind_col = (F.when(name.startswith(POST_PREFIX), F.lit("post"))
                .when(name.startswith(USER_PREFIX), F.lit("user"))
                .when(ctx_kind != "", ctx_kind))
    prefix_len = (F.when(name.startswith(POST_PREFIX), F.lit(len(POST_PREFIX)))
                  .when(name.startswith(USER_PREFIX), F.lit(len(USER_PREFIX)))
                  .otherwise(F.length(ctx_kind) + 3))
    out = vocab.withColumn("_prefix_len", prefix_len).select(
        *by, "mapping", kind_col.alias("kind"),
        F.expr("substring(feature_name, _prefix_len + 1)").alias("value"))
    if kind is not None:
        out = out.where(F.col("kind") == F.lit(kind))
    if pattern is not None:
        out = out.where(F.col("value").rlike(pattern))
    return out


def encode_features(rows: DataFrame, vocab: DataFrame, context: str | Column | None, by: Sequence[str] = (),
                    carry: Sequence[str] = ()) -> DataFrame:
    """Replace user, post and context by vocabulary indices; unknown or NULL parts drop the row.

    ``carry`` names further columns to keep.
    """
    keyed = rows.withColumn("_user_name", F.concat(F.lit(USER_PREFIX), F.col("user_id"))) \
        .withColumn("_post_name", F.concat(F.lit(POST_PREFIX), F.col("post_id")))
    v = vocab.select(*by, "feature_name", "mapping")
    keyed = keyed.join(v.withColumnRenamed("feature_name", "_user_name")
                       .withColumnRenamed("mapping", "user_mapping"), [*by, "_user_name"])
    keyed = keyed.join(v.withColumnRenamed("feature_name", "_post_name")
                       .withColumnRenamed("mapping", "post_mapping"), [*by, "_post_name"])
    if context is not None:
        # Few context values, each on a large share of the rows: broadcast
        # the (checked) context slice instead of shuffling rows by it.
        contexts = small_side(v.where(F.col("feature_name").startswith(CONTEXT_PREFIX)))
        keyed = keyed.withColumn("_ctx_name", F.concat(_prefix(context), F.col("context"))) \
            .join(contexts.withColumnRenamed("feature_name", "_ctx_name")
                  .withColumnRenamed("mapping", "context_mapping"), [*by, "_ctx_name"])
    else:
        keyed = keyed.withColumn("context_mapping", F.lit(None).cast("long"))
    cols = [c for c in ("split",) if c in rows.columns]
    return keyed.select(*by, *cols, "user_id", "post_id", *carry, "score", "user_mapping", "post_mapping",
                        "context_mapping")


def ffm_line(score: str = "score", user: str = "user_mapping", post: str = "post_mapping",
             context: str | None = "context_mapping"):
    """Trainer text line: ``'<score> 0:<u>:1 1:<p>:1 2:<c>:1 '`` with a trailing space."""
    if context is None:
        return F.format_string("%d 0:%d:1 1:%d:1 ", F.col(score), F.col(user), F.col(post))
    return F.when(
        F.col(context).isNull(),
        F.format_string("%d 0:%d:1 1:%d:1 ", F.col(score), F.col(user), F.col(post)),
    ).otherwise(F.format_string("%d 0:%d:1 1:%d:1 2:%d:1 ", F.col(score), F.col(user),
                                F.col(post), F.col(context)))


def random_split(labelled: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded, order-independent 80/20 split on a hash of (user, post)."""
    h = unit_fraction(seeded_md5(seed, F.col("user_id"), F.col("post_id")))
    return labelled.select("user_id", "post_id", "context", "score",
                           F.when(h < F.lit(test_size), "test").otherwise("train").alias("part"))


def top_posts(labelled: DataFrame, n: int = 5) -> DataFrame:
    """The n posts with the most positives, ties by post id; a top-k report."""
    per_post = labelled.groupBy("post_id").agg(F.sum("score").cast("long").alias("n_pos"),
                                               F.count(F.lit(1)).alias("n_rows"))
    top = per_post.orderBy(F.col("n_pos").desc(), F.col("post_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_pos").desc(), F.col("post_id"))))
    return ranked.select("rank", "post_id", "n_pos", "n_rows")
