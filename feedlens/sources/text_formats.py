"""Trainer text formats: example lines, score files and model text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_ffm_text(spark: SparkSession, path: str) -> DataFrame:
    """Example lines to (split, score, user_mapping, post_mapping, context_mapping).

    ``split`` comes from the ``split=<name>`` folder of each file. Two-field
    lines have a NULL context mapping.
    """
    lines = spark.read.text(path)

    def field(n: int):
        idx = F.regexp_extract(F.col("value"), rf"(?:^| ){n}:(\d+):", 1)
        return F.when(idx != "", idx.cast("long"))

    cols = [F.regexp_extract("value", r"^(-?\d+)(?: |$)", 1).cast("int").alias("score"),
            field(0).alias("user_mapping"), field(1).alias("post_mapping"),
            field(2).alias("context_mapping")]
    if "split" in lines.columns:
        cols.insert(0, F.col("split").cast("string").alias("split"))
    return lines.select(*cols)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """A one-number-per-line score file to (line_no, predicted_score).

    ``line_no`` is the 1-based line position in the whole input (files in
    path order), however the files are split for reading: each split's rows
    are numbered locally and shifted by the line counts of all earlier
    splits, a table with one row per split.
    """
    rows = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = rows.groupBy("_file", "_block").agg(F.min("_id").alias("_id0"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(F.broadcast(blocks.select("_file", "_block", "_id0", "_offset")),
                         ["_file", "_block"])
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_id0") + 1).cast("long").alias("line_no"),
        F.trim(F.col("value")).cast("double").alias("predicted_score"))


def model_text_lines(params: DataFrame, global_bias: float | None = None) -> DataFrame:
    """Trainer model text as (key, values): ``bias``, ``i_<n>`` and ``v_<n>_<f>`` lines.

    ``params`` has (mapping, w, v0, v1, v2); mapping 0, when present, carries
    the global bias in ``w``. A column ``model`` is kept, so that several models can be written at once.
    """
    model = [c for c in ("model",) if c in params.columns]
    features = params.where(F.col("mapping") != 0)
    weights = features.select(*model, F.concat(F.lit("i_"), F.col("mapping").cast("string")).alias("key"),
                              F.array(F.col("w").cast("double")).alias("values"))
    vectors = features.select(*model, "mapping", F.posexplode(F.array("v0", "v1", "v2")).alias("f", "v")) \
        .select(*model, F.concat(F.lit("v_"), F.col("mapping").cast("string"), F.lit("_"),
                         F.col("f").cast("string")).alias("key"),
                F.col("v").cast("array<double>").alias("values"))
    if global_bias is None:
        bias = params.where(F.col("mapping") == 0).select(
            *model,
            F.lit("bias").alias("key"), F.array(F.col("w").cast("double")).alias("values"))
    else:
        bias = params.limit(1).select(F.lit("bias").alias("key"),
                                      F.array(F.lit(float(global_bias))).alias("values"))
    return bias.unionByName(weights).unionByName(vectors)


def write_model_text(lines: DataFrame, path: str) -> None:
    """Write ``key: n n n`` lines (numbers in Java double notation), in one folder for each model if it is named."""
    model = [c for c in ("model",) if c in lines.columns]
    text = lines.select(*model, F.concat(F.col("key"), F.lit(": "),
                                 F.array_join(F.transform("values", lambda x: x.cast("string")), " "))
                        .alias("value"))
    text.write.mode("overwrite").partitionBy(*model).text(path)


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """Model text to (mapping, w, v0, v1, v2); the global bias is mapping 0."""
    lines = spark.read.text(path)
    key = F.trim(F.regexp_extract("value", r"^([^:]+):", 1))
    numbers = F.transform(F.split(F.trim(F.regexp_extract("value", r":(.*)$", 1)), r"\s+"),
                          lambda x: x.cast("double"))
    parsed = lines.select(key.alias("key"), numbers.alias("values"))
    parts = parsed.select(
        F.when(F.col("key") == "bias", F.lit(0))
        .otherwise(F.regexp_extract("key", r"^[iv]_(\d+)", 1).cast("long")).alias("mapping"),
        F.when(F.col("key").startswith("v_"),
               F.regexp_extract("key", r"^v_\d+_(\d+)$", 1).cast("int")).alias("field"),
        "key", "values")
    grouped = parts.groupBy("mapping").agg(
        F.first(F.when(F.col("key").startswith("i_") | (F.col("key") == "bias"),
                       F.col("values")[0]), ignorenulls=True).alias("w"),
        *[F.first(F.when(F.col("field") == f, F.col("values")), ignorenulls=True).alias(f"v{f}")
          for f in range(3)])
    return grouped.select(F.col("mapping").cast("long").alias("mapping"), "w", "v0", "v1", "v2")
