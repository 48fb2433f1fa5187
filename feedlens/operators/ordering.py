"""Global orderings without funnelling a table through one task.

A window with no partition key sorts the whole table in a single task. The
helpers here range-partition the rows instead, number or sum them within each
range, and add the totals of all earlier ranges, which form a table with one
row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.joins import small_side
from feedlens.sources.stages import materialize


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be unique per row. The range assignment is written to the
    shared folder once, because range bounds come from a sample and a second
    evaluation could draw different ones.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_part", "_local", "_offset")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """``global_rank`` that starts anew in each group, of which one may hold most rows.

    The groups (datasets, models) are few. ``total_col`` adds the number of rows in the group.
    """
    ranked = global_rank(df, [*by, *order], rank_col)
    if not by:
        return ranked if total_col is None else ranked.withColumn(total_col, F.lit(ranked.count()))
    groups = ranked.groupBy(*by).agg((F.min(rank_col) - 1).alias("_before"), F.count(F.lit(1)).alias(total_col or "_total"))
    return ranked.join(small_side(groups), list(by)).withColumn(rank_col, F.col(rank_col) - F.col("_before")).drop("_before", "_total")


def ntile_from_rank(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based rank, as SQL ``ntile`` assigns it.

    With U rows the first ``U mod buckets`` buckets hold one row more.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    in_big = F.floor((rank - 1) / (q + 1)) + 1
    in_small = r + F.floor((rank - big - 1) / q) + 1
    return F.when(rank <= big, in_big).otherwise(in_small).cast("int")


def grouped_auc(scored: DataFrame, group_cols: Sequence[str] = (), score: str = "predicted_score",
                label: str = "score", partitions: int | None = None) -> DataFrame:
    """Exact tie-aware AUC per group: ``sum_s P_s (B_s + N_s / 2) / (P N)``.

    Rows are first reduced to one per (group, score). Those are
    range-partitioned on (group, score), so one group may span several tasks
    and a heavy group is split rather than sorted in one task. Within each
    range a running sum gives the negatives below each score; across ranges
    a window over the small per-(range, group) totals adds the negatives of
    earlier ranges. The plan is a single chain, evaluated once.
    Returns group columns, ``auc`` (NULL with one class), ``n_rows``, ``n_pos``.
    """
    groups = list(group_cols)
    y = F.col(label).cast("long")
    by_score = scored.groupBy(*groups, score).agg(
        F.sum(y).alias("_p"), F.sum(F.lit(1) - y).alias("_n"))
    n = _partitions(scored, partitions)
    ranged = by_score.repartitionByRange(n, *groups, score) \
        .withColumn("_part", F.spark_partition_id())
    below = Window.partitionBy("_part", *groups).orderBy(score) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    # Twice the numerator, exact: products of counts outgrow 64 bits at a few billion rows.
    def times(a: str, b: str):
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(19,0)")

    twice = times("_p", "_below") + times("_p", "_below") + times("_p", "_n")
    per_part = local.groupBy("_part", *groups).agg(
        F.sum(twice).alias("_twice"), F.sum("_p").alias("_pp"), F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*groups).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1) if groups else \
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_neg_before",
                                   F.coalesce(F.sum("_pn").over(earlier), F.lit(0)))
    total = per_part.groupBy(*groups).agg(
        F.sum(F.col("_twice") + times("_pp", "_neg_before") + times("_pp", "_neg_before")).alias("_num2"),
        F.sum("_pp").alias("n_pos"), F.sum("_pn").alias("_neg"))
    p, q = F.col("n_pos"), F.col("_neg")
    auc = F.when((p > 0) & (q > 0),
                 F.col("_num2").cast("double") / (F.lit(2.0) * p.cast("double") * q.cast("double")))
    return total.select(*groups, auc.alias("auc"), (p + q).cast("long").alias("n_rows"),
                        p.cast("long").alias("n_pos"))
