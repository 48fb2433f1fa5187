"""Training and test datasets for one language, label and context.

The chain is: labelled rows of the base table, support filter on the
training split, restriction of the test split to training features,
vocabulary, encoding and trainer text files. With a stage folder each step
is written once; a rerun (or a resumed job) reads the committed steps back.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import dataset as ds
from feedlens.sources.stages import is_complete, materialize_stage


class Datasets:
    """Everything one (content type, label, context) run produces before training.

    Each step is built, and staged when a folder is given, only when first
    used: a job that needs the restricted test rows does not build the
    vocabulary, the encoding or the text files.

    - ``train``: filtered training rows (user_id, post_id, tag_id, context, score)
    - ``test``: restricted test rows, same columns
    - ``vocabulary``: (feature_name, mapping)
    - ``encoded``: (split, user_id, post_id, score, *_mapping, line)
    - ``text_dir``: trainer text files, one sub-folder per split
    """

    def __init__(self, labelled: DataFrame, context: str | None, minima: ds.SupportMinima,
                 stage_dir: str | None, overwrite: bool):
        self.labelled = labelled
        self.context = context
        self.minima = minima if context is not None else \
            ds.SupportMinima(minima.post, minima.user, None)
        self.stage_dir = stage_dir
        self.overwrite = overwrite
        self._cache: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            spark = self.labelled.sparkSession
            path = None if self.stage_dir is None else os.path.join(self.stage_dir, name)
            if path is None or self.overwrite or not is_complete(spark, path):
                self._cache[name] = _stage(build(), self.stage_dir, name, self.overwrite)
            else:
                self._cache[name] = spark.read.parquet(path)
        return self._cache[name]

    @property
    def train(self) -> DataFrame:
        rows = self.labelled.where(F.col("split") == "train")
        return self._stage("train_filtered", lambda: ds.support_filter(rows, self.minima))

    @property
    def test(self) -> DataFrame:
        rows = self.labelled.where(F.col("split") == "test")
        return self._stage("test_restricted", lambda: ds.restrict_to_train(
            rows, self.train, self.context is not None))

    @property
    def vocabulary(self) -> DataFrame:
        return self._stage("vocabulary", lambda: ds.build_vocabulary(self.train, self.context))

    @property
    def encoded(self) -> DataFrame:
        def build():
            enc_train = ds.encode_features(self.train.withColumn("split", F.lit("train")),
                                           self.vocabulary, self.context)
            enc_test = ds.encode_features(self.test.withColumn("split", F.lit("test")),
                                          self.vocabulary, self.context)
            line = ds.ffm_line(context="context_mapping" if self.context is not None else None)
            return enc_train.unionByName(enc_test).withColumn("line", line)
        return self._stage("encoded", build)

    @property
    def text_dir(self) -> str | None:
        if self.stage_dir is None:
            return None
        path = os.path.join(self.stage_dir, "text")
        if self.overwrite or not is_complete(self.encoded.sparkSession, path):
            write_text_lines(self.encoded, path)
        return path


def _stage(df: DataFrame, stage_dir: str | None, name: str, overwrite: bool) -> DataFrame:
    if stage_dir is None:
        return df
    return materialize_stage(df, os.path.join(stage_dir, name), overwrite)


def build_datasets(labelled: DataFrame, context: str | None,
                   minima: ds.SupportMinima = ds.SupportMinima(),
                   stage_dir: str | None = None, overwrite: bool = False) -> Datasets:
    """Filter, restrict, index and encode labelled rows of both splits, step by step on use.

    ``context=None`` builds two-field data (no context feature).
    """
    return Datasets(labelled, context, minima, stage_dir, overwrite)


def write_text_lines(encoded: DataFrame, path: str) -> None:
    """Headerless trainer text, one folder per split (``split=train``, ``split=test``)."""
    encoded.select("split", "line").write.mode("overwrite").partitionBy("split").text(path)
