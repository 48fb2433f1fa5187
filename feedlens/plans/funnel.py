"""Where training data is lost on the way from the play log to the datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import SplitWindows
from feedlens.operators import dataset as ds
from feedlens.operators import interactions as ia
from feedlens.operators.joins import join_hot_key
from feedlens.sources.stages import materialize
from feedlens.sources.tables import Sources

STAGES = ("catalogue", "clean", "duration", "pairs", "posts", "users", "contexts", "test_pairs", "test_known")
SKIP_ALL = ds.SupportMinima(post=None, user=None, context=None)


def play_steps(src: Sources, windows: SplitWindows, languages: Sequence[str]) -> DataFrame:
    """Plays of each (language, user, post) that reach the catalogue, cleaning and duration steps."""
    plays = ia.scan_event_window(src.plays, windows.train)
    catalogs = ia.post_catalogs(src.posts, windows.train, languages)
    timed = ia.modal_duration(ia.clean_plays(plays), catalogs.select("post_id").distinct()).where("kept")
    posts = catalogs.select("language", "post_id").join(timed.select("post_id", "kept"), "post_id", "left")
    pairs = plays.groupBy(F.col("user_id").cast("string").alias("user_id"), F.col("post_id").cast("string").alias("post_id")) \
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if(ia.in_range()).alias("_clean"))
    reached = [F.col("_all"), F.col("_clean"), F.when(F.col("kept"), F.col("_clean"))]
    steps = F.array(*[F.struct(F.lit(name).alias("stage"), n.alias("n")) for name, n in zip(STAGES, reached)])
    return join_hot_key(pairs, posts, "post_id", "user_id") \
        .select("language", "user_id", "post_id", F.explode(steps).alias("_step")) \
        .select("language", "_step.stage", "user_id", "post_id", "_step.n").where(F.col("n") > 0)


def dataset_steps(rows: DataFrame, minima: ds.SupportMinima) -> DataFrame:
    """Labelled rows of each language that reach the steps of the support filter and of the test set."""
    kept = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    tables = {"pairs": kept}
    for stage, entity in (("posts", "post"), ("users", "user"), ("contexts", "context")):
        only = replace(SKIP_ALL, **{entity: getattr(minima, entity)})
        kept = tables[stage] = materialize(ds.support_filter(kept, only, ["language"]), f"kept-{stage}")
    tables |= {"test_pairs": test, "test_known": ds.restrict_to_train(test, kept, by=["language"])}
    parts = [t.select("language", F.lit(stage).alias("stage"), "user_id", "post_id", F.lit(1).cast("long").alias("n"))
             for stage, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dataset_funnel(src: Sources, base: DataFrame, windows: SplitWindows, languages: Sequence[str], label: str = "is_like",
                   context: str = "price_bucket", minima: ds.SupportMinima = ds.SupportMinima()) -> DataFrame:
    """Rows, users and posts left after each step, for every language; 0 where nothing is left.

    ``base`` is the video interaction table of the languages.
    """
    names = sorted(set(languages))
    rows = ds.labelled_rows(base, label, context, ["language"])
    counts = play_steps(src, windows, names).unionByName(dataset_steps(rows, minima)).groupBy("language", "stage").agg(
        F.sum("n").alias("n_rows"), F.count_distinct("user_id").alias("n_users"), F.count_distinct("post_id").alias("n_posts"))
    steps = base.sparkSession.createDataFrame(
        [(language, i, stage) for language in names for i, stage in enumerate(STAGES, 1)], "language string, step int, stage string")
    return steps.join(counts, ["language", "stage"], "left").fillna(0, ["n_rows", "n_users", "n_posts"]) \
        .select("language", "step", "stage", "n_rows", "n_users", "n_posts")
