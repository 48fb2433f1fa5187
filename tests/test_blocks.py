"""Scoring in blocks: several parts to a task, and early cuts of what the blocks found."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.operators.blocks import stream_past_blocks
from feedlens.plans.evaluation import pair_predictions, pairing_counts


def test_few_tasks_take_all_parts(spark):
    held = spark.range(20).withColumnRenamed("id", "post")
    streamed = spark.range(10).withColumnRenamed("id", "request")

    def score(batch, posts):
        for request in batch["request"]:
            yield pd.DataFrame({"request": request, "post": posts})

    schema = StructType([StructField("request", LongType()), StructField("post", LongType())])
    pairs = stream_past_blocks(held, "post", 3, streamed, "request", 2, lambda b: list(b["post"]), score, schema, max_tasks=2)
    assert pairs.rdd.getNumPartitions() <= 2
    assert sorted(map(tuple, pairs.collect())) == [(r, p) for r in range(10) for p in range(20)]


def test_listed_keys_go_to_their_block_only(spark):
    held = spark.range(40).select(F.col("id").cast("string").alias("post"))
    seen = [[str(i) for i in range(0, 60, 3)], [], None, ["7", None, "7"]]
    streamed = spark.createDataFrame(list(enumerate(seen)), "request long, seen array<string>")

    def score(batch, posts):
        for request, listed in zip(batch["request"], batch["seen"]):
            listed = [] if listed is None else list(listed)
            yield pd.DataFrame({"request": [request], "held": [len(set(listed) & posts)], "listed": [len(listed)]})

    schema = StructType([StructField(c, LongType()) for c in ("request", "held", "listed")])
    rows = stream_past_blocks(held, "post", 5, streamed, "request", 2, lambda b: set(b["post"]), score, schema, keys="seen")
    totals = rows.groupBy("request").agg(F.count("*"), F.sum("held"), F.sum("listed")).orderBy("request").collect()
    blocks = totals[0][1]
    assert blocks > 4 and [r[2] for r in totals] == [14, 0, 0, 1]
    assert totals[0][3] <= 20 and totals[3][3] <= 3  # no id reached two blocks


def test_pairing_counts_rows_of_both_sides(spark):
    columns = "model string, user_id string, post_id string, score int, predicted_score double"
    a = spark.createDataFrame([("m", "u", "p", 1, 0.5), ("m", "u", "q", 0, 0.5), ("n", "u", "p", 0, 0.1)], columns)
    b = spark.createDataFrame([("m", "u", "p", 1, 0.4), ("m", "v", "p", 1, 0.4), ("m", "w", "p", 1, 0.4)], columns)
    paired = pair_predictions(a, b, ("model", "user_id", "post_id"))
    assert sorted(map(tuple, pairing_counts(a, b, paired).collect())) == [("m", 2, 3, 1), ("n", 1, 0, 0)]
