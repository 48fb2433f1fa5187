"""Exact ranking-quality metrics over scored rows, overall and per group.

Scored rows carry a 0/1 ``score`` (the label), a ``predicted_score`` and the
keys ``user_id`` and ``post_id``. Every metric takes grouping columns, so one
job computes the per-bucket or per-referrer variants without loops.

Per-user NDCG@k and AP@k only need each user's best k rows. They are taken
with a ranking window filtered to rank <= k, which Spark turns into a
partial top-k before the shuffle (a window group limit), so even a user
holding a large share of all rows sends at most k rows per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.hashing import DEFAULT_SEED, seeded_md5
from feedlens.operators.ordering import global_rank, grouped_auc

SCORE = "predicted_score"
LABEL = "score"


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact tie-aware AUC with row and positive counts, overall or per group."""
    out = grouped_auc(scored, by, SCORE, LABEL)
    if not by:
        out = out.select("auc", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                         F.coalesce("n_pos", F.lit(0)).alias("n_pos"))
    return out


def user_totals(scored: DataFrame, user: str = "user_id", by: Sequence[str] = ()) -> DataFrame:
    """Rows and positives per user (and group)."""
    return scored.groupBy(*by, user).agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.sum(F.col(LABEL).cast("long")).alias("n_pos"))


def eligible_users(scored: DataFrame, min_pos: int = 10, min_rows: int = 20,
                   user: str = "user_id", by: Sequence[str] = ()) -> DataFrame:
    """Users with enough rows and positives and at least one negative."""
    totals = user_totals(scored, user, by)
    keep = (F.col("n_rows") >= min_rows) & (F.col("n_pos") >= min_pos) & (F.col("n_pos") < F.col("n_rows"))
    return totals.where(keep)


def sample_entities(keys: DataFrame, key: str = "user_id", n: int | None = 20_000,
                    seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """A repeatable sample of up to ``n`` distinct keys, optionally per group.

    Keys are ordered by the hex MD5 of ``'<seed>:' + key`` (ties by key) and
    the first ``n`` kept, with ``sample_rank`` 1..n. ``n=None`` keeps all.

    Within groups the n smallest digests are found without sorting a whole
    group: a histogram of the first four hex digits per group (65,536 buckets
    at most) locates the bucket where the running count reaches n, and only
    keys up to that bucket, about n plus one bucket's share, are ranked.
    """
    digest = seeded_md5(seed, F.col(key))
    distinct = keys.select(*by, key).distinct().withColumn("_h", digest)
    order = [F.col("_h"), F.col(key)]
    if n is None:
        w = Window.partitionBy(*by).orderBy(*order) if by else None
        if w is None:
            ranked = global_rank(distinct, order, "sample_rank")
        else:
            ranked = distinct.withColumn("sample_rank", F.row_number().over(w))
        return ranked.select(*by, key, F.col("sample_rank").cast("int").alias("sample_rank"))
    if not by:
        # A top-n report: at most n rows reach the final single ordering.
        top = distinct.orderBy(*order).limit(n)
        ranked = top.withColumn("sample_rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.select(key, F.col("sample_rank").cast("int").alias("sample_rank"))
    bucketed = distinct.withColumn("_b", F.substring("_h", 1, 4))
    hist = bucketed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = hist.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    needed = before.where(F.col("_before") < n).select(*[F.col(c).alias(f"_of_{c}") for c in (*by, "_b")])
    # null groups are groups too
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*by, "_b")]
    candidates = bucketed.join(needed, same, "left_semi")
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = candidates.withColumn("sample_rank", F.row_number().over(w)) \
        .where(F.col("sample_rank") <= n)
    return ranked.select(*by, key, F.col("sample_rank").cast("int").alias("sample_rank"))


def _discount_prefix(k: int):
    """Literal array D with D[j] = sum_{i=1..j} 1/log2(i+1), j = 0..k."""
    values, acc = [0.0], 0.0
    for i in range(1, k + 1):
        acc += 1.0 / math.log2(i + 1)
        values.append(acc)
    return F.array(*[F.lit(v) for v in values])


def ndcg_at_k(scored: DataFrame, ks: Sequence[int] = (5, 10), user: str = "user_id",
              by: Sequence[str] = ()) -> DataFrame:
    """Linear-gain NDCG@k per user, tied predictions averaged.

    The gain at rank i is the mean label of all the user's rows tied with
    row i, tied rows beyond k included. IDCG uses the labels sorted
    descending; NDCG is 0 when IDCG is 0.
    """
    kmax = max(ks)
    keys = [*by, user]
    ties = scored.groupBy(*keys, SCORE).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(LABEL).cast("long")).alias("_p"))
    order = Window.partitionBy(*keys).orderBy(F.col(SCORE).desc())
    top = ties.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= kmax)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    top = top.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
    totals = user_totals(scored, user, by)
    aggs = []
    for k in ks:
        disc = _discount_prefix(k)
        end = F.least(F.col("_start") + F.col("_n") - 1, F.lit(k))
        gain = F.col("_p") / F.col("_n")
        part = F.when(F.col("_start") <= k,
                      gain * (F.element_at(disc, (end + 1).cast("int"))
                              - F.element_at(disc, F.col("_start").cast("int")))).otherwise(0.0)
        aggs.append(F.sum(part).alias(f"_dcg_{k}"))
    dcg = top.groupBy(*keys).agg(*aggs)
    joined = totals.join(dcg, keys, "left")
    cols = []
    for k in ks:
        disc = _discount_prefix(k)
        idcg = F.element_at(disc, (F.least(F.col("n_pos"), F.lit(k)) + 1).cast("int"))
        cols.append(F.when(idcg > 0, F.coalesce(F.col(f"_dcg_{k}"), F.lit(0.0)) / idcg)
                    .otherwise(F.lit(0.0)).alias(f"ndcg_{k}"))
    return joined.select(*keys, *cols)


def ndcg_of_labels(tied: DataFrame, labels: Sequence[str], k: int = 10, user: str = "user_id",
                   by: Sequence[str] = ()) -> DataFrame:
    """NDCG@k per user of several labels that share one ranking, tied predictions averaged.

    A row of ``tied`` stands for ``n`` rows with one prediction, and its label columns
    count their positives; several rows may share a prediction. A label is NULL
    for users without both a positive and a negative row.
    """
    keys = [*by, user]
    best_first = Window.partitionBy(*keys).orderBy(F.col(SCORE).desc())
    # Ties of the k best rows are kept whole; tasks drop all others before the shuffle.
    top = tied.withColumn("_r", F.rank().over(best_first)).where(F.col("_r") <= k) \
        .groupBy(*keys, SCORE).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in labels])
    end = F.sum("n").over(best_first.rowsBetween(Window.unboundedPreceding, 0))
    top = top.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("n"))
    discounts = _discount_prefix(k)

    def up_to(rank):
        return F.element_at(discounts, (F.least(rank, F.lit(k)) + 1).cast("int"))

    share = (up_to(F.col("_end")) - up_to(F.col("_start"))) / F.col("n")
    dcg = top.groupBy(*keys).agg(*[F.sum(F.col(c) * share).alias(f"_dcg_{c}") for c in labels])
    totals = tied.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in labels])
    return totals.join(dcg, keys).select(*keys, *[
        F.when((F.col(c) > 0) & (F.col(c) < F.col("n")), F.col(f"_dcg_{c}") / up_to(F.col(c))).alias(c) for c in labels])


def ndcg_whole_list(scored: DataFrame, user: str = "user_id", by: Sequence[str] = ()) -> DataFrame:
    """Linear-gain NDCG over each user's whole list, tied predictions averaged.

    Rows without a finite prediction are left out. NDCG is 0 when no row of
    the list has a positive label. Returns the keys, ``n_rows`` and ``ndcg``.

    Rows are numbered in one global order that is cut into ranges, so several tasks share the
    list of a heavy user. The first P positions of a list with P positives also give its ideal.
    """
    keys = [*by, user]
    finite = F.col(SCORE).isNotNull() & ~F.isnan(SCORE) & (F.abs(SCORE) < float("inf"))
    # The digest spreads rows with one prediction over ranges.
    rows = scored.where(finite).select(*keys, LABEL, SCORE, F.xxhash64(*scored.columns).alias("_digest"))
    ranked = global_rank(rows, [*keys, F.col(SCORE).desc(), "_digest"], "_g")
    lists = ranked.groupBy(*keys).agg((F.min("_g") - 1).alias("_before"), F.count(F.lit(1)).alias("n_rows"),
                                      F.sum(LABEL).alias("_pos"))
    position = F.col("_g") - F.col("_before")
    discount = 1 / F.log2(position + 1)
    ties = ranked.join(lists, keys).groupBy(*keys, "n_rows", SCORE).agg(
        (F.avg(LABEL) * F.sum(discount)).alias("_dcg"), F.sum(F.when(position <= F.col("_pos"), discount)).alias("_idcg"))
    sums = ties.groupBy(*keys, "n_rows").agg(F.sum("_dcg").alias("_dcg"), F.sum("_idcg").alias("_idcg"))
    return sums.select(*keys, "n_rows", F.coalesce(F.col("_dcg") / F.col("_idcg"), F.lit(0.0)).alias("ndcg"))


def average_precision_at_k(scored: DataFrame, ks: Sequence[int] = (5, 10), user: str = "user_id",
                           by: Sequence[str] = ()) -> DataFrame:
    """AP@k per user, ranks by prediction descending then post id; ties not averaged.

    ``AP@k = sum_{i<=k} y_i hits_i / i / min(P, k)``, 0 when the user has no positive.
    """
    kmax = max(ks)
    keys = [*by, user]
    order = Window.partitionBy(*keys).orderBy(F.col(SCORE).desc(), F.col("post_id"))
    top = scored.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= kmax)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    y = F.col(LABEL).cast("long")
    top = top.withColumn("_hits", F.sum(y).over(running)) \
        .withColumn("_term", y * F.col("_hits") / F.col("_r"))
    sums = top.groupBy(*keys).agg(*[F.sum(F.when(F.col("_r") <= k, F.col("_term")))
                                    .alias(f"_s_{k}") for k in ks])
    totals = user_totals(scored, user, by)
    joined = totals.join(sums, keys, "left")
    cols = [F.when(F.col("n_pos") > 0,
                   F.coalesce(F.col(f"_s_{k}"), F.lit(0.0)) / F.least(F.col("n_pos"), F.lit(k)))
            .otherwise(F.lit(0.0)).alias(f"ap_{k}") for k in ks]
    return joined.select(*keys, *cols)


def user_metrics(scored: DataFrame, user: str = "user_id", by: Sequence[str] = ()) -> DataFrame:
    """Per user: AUC, NDCG@5, NDCG@10, AP@5 and AP@10."""
    keys = [*by, user]
    auc = grouped_auc(scored, keys, SCORE, LABEL).select(*keys, "auc")
    ndcg = ndcg_at_k(scored, (5, 10), user, by)
    ap = average_precision_at_k(scored, (5, 10), user, by)
    return auc.join(ndcg, keys).join(ap, keys)


def user_metric_means(scored: DataFrame, min_pos: int = 10, min_rows: int = 20,
                      n: int | None = 20_000, seed: int = DEFAULT_SEED, user: str = "user_id",
                      by: Sequence[str] = ()) -> DataFrame:
    """Plain means over sampled eligible users of user AUC, NDCG@5/10, AP@5/10.

    Only rows of sampled users are ranked, so the per-user work is bounded by
    the sample.
    """
    eligible = eligible_users(scored, min_pos, min_rows, user, by)
    sample = sample_entities(eligible, user, n, seed, by)
    rows = scored.join(sample.select(*by, user), [*by, user], "left_semi")
    per_user = user_metrics(rows, user, by)
    means = per_user.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("auc").alias("user_auc"),
        F.avg("ndcg_5").alias("ndcg_5"), F.avg("ndcg_10").alias("ndcg_10"),
        F.avg("ap_5").alias("map_5"), F.avg("ap_10").alias("map_10"))
    if not by:
        # A global aggregate over no users still returns its one row.
        return means.select(F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
                            "user_auc", "ndcg_5", "ndcg_10", "map_5", "map_10")
    return means.withColumn("n_users", F.col("n_users").cast("long"))


def user_ranked_list(scored: DataFrame, users: DataFrame | None = None,
                     user: str = "user_id") -> DataFrame:
    """Each user's rows by prediction descending, ties by post id, with rank 1..n.

    Ranks come from one global order over (user, prediction, post), split
    into ranges, so a heavy user is numbered across several tasks; the rank
    within the user subtracts the position of the user's first row.
    """
    rows = scored if users is None else scored.join(users.select(user), user, "left_semi")
    rows = rows.select(user, "post_id", LABEL, SCORE)
    ranked = global_rank(rows, [F.col(user), F.col(SCORE).desc(), F.col("post_id")], "_g")
    first = ranked.groupBy(user).agg(F.min("_g").alias("_g0"))
    return ranked.join(first, user).select(
        user, (F.col("_g") - F.col("_g0") + 1).cast("int").alias("rank"), "post_id", LABEL, SCORE)
