"""Whole experiments: datasets, FFM training, prediction and scored test rows.

``ModelSets`` takes a base table and a choice of labels and contexts, and carries all their models, of every
language in the table, through each step together: one filter, one vocabulary job and one training run,
told apart by the column ``model``. Every step is a written table, so a stopped run resumes behind its
last finished step.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import as_label
from feedlens.operators import dataset as ds
from feedlens.operators.metrics import roc_auc
from feedlens.operators.training import BIAS_FIELD, FfmConfig, predict_models, train_models
from feedlens.plans.datasets import Datasets
from feedlens.sources.stages import is_complete, materialize_stage
from feedlens.sources.text_formats import model_text_lines, write_model_text

PASS_LOG = "model string, epoch int, train_loss double, validation_auc double"
NO_CONTEXT = "none"


def train_written(train: DataFrame, test: DataFrame, folder: str, cfg: FfmConfig = FfmConfig(),
                  overwrite: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train a model for each value of ``model`` and write it: (parameters, log of passes, scored test rows).

    The parameters are written as a table and as the trainer's text. What is there already is kept, and
    what a stopped run left out is completed.
    """
    spark = train.sparkSession
    passes, model, text = (os.path.join(folder, name) for name in ("passes", "model", "model_text"))
    if overwrite or not is_complete(spark, model):
        params, history = train_models(train, test, cfg)
        log = [(h["model"], h["epoch"], h["train_loss"], h["validation_auc"]) for h in history]
        materialize_stage(spark.createDataFrame(log, PASS_LOG), passes, overwrite=True)
        materialize_stage(params, model, overwrite=True)
    params = spark.read.parquet(model)
    if overwrite or not is_complete(spark, text):
        write_model_text(model_text_lines(params), text)
    scored = materialize_stage(predict_models(test, params, cfg.k), os.path.join(folder, "scored"), overwrite)
    return params, spark.read.parquet(passes), scored


def name_part(place: int) -> Column:
    """Language (1), label (2) or context (3) in the name of a model."""
    return F.split_part("model", F.lit("/"), F.lit(place))


class ModelSets:
    """Datasets, models and scored test rows of several languages, labels and contexts.

    ``base`` is an interaction table with a ``language`` column. With ``twin_of`` each label gets a further
    model, ``none``: it is trained on the rows of that context, but without the context. Tables:

    - ``labelled``: (model, split, user_id, post_id, tag_id, context, score)
    - ``supported``: training rows of posts with enough support
    - ``train``, ``test``: what the support filter leaves, and the test rows that it knows
    - ``vocabulary``: (model, feature_name, mapping), numbered for each model on its own
    - ``encoded``: the rows of both splits with their feature numbers
    - ``params``, ``passes``, ``scored``: see ``train_written``
    """

    def __init__(self, base: DataFrame, languages: Sequence[str], labels: Sequence[str], contexts: Sequence[str],
                 folder: str, minima: ds.SupportMinima = ds.SupportMinima(), cfg: FfmConfig = FfmConfig(),
                 twin_of: str | None = None):
        self.spark, self.folder, self.minima, self.cfg, self.twin_of = base.sparkSession, folder, minima, cfg, twin_of
        named = [*contexts, NO_CONTEXT] if twin_of else contexts
        self.names = ["/".join(parts) for parts in product(languages, labels, named)]
        rows = F.array(*[F.struct(F.concat_ws("/", "language", F.lit(label), F.lit(context)).alias("model"),
                                  F.col(context).cast("string").alias("context"), as_label(F.col(label)).alias("score"))
                         for label, context in product(labels, contexts)])
        self.labelled = base.where(F.col("language").isin(*languages)) \
            .select("split", "user_id", "post_id", "tag_id", F.explode(rows).alias("_row")) \
            .select("_row.model", "split", "user_id", "post_id", "tag_id", "_row.context", "_row.score")
        prefixes = F.create_map(*[F.lit(x) for c in contexts for x in (c, ds.context_prefix(c))])
        self._prefix = F.element_at(prefixes, name_part(3))
        self._tables: dict[str, DataFrame] = {}

    def _written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = materialize_stage(build(), os.path.join(self.folder, name), partition_by=["model"])
        return self._tables[name]

    def _split(self, split: str) -> DataFrame:
        return self.labelled.where(F.col("split") == split)

    @property
    def supported(self) -> DataFrame:
        posts_only = replace(self.minima, user=None, context=None)
        return self._written("supported", lambda: ds.support_filter(self._split("train"), posts_only, ["model"]))

    @property
    def train(self) -> DataFrame:
        # users and contexts are counted over the rows of these posts, so the base table is not read again for them
        others = replace(self.minima, post=None)
        return self._written("train", lambda: ds.support_filter(self.supported, others, ["model"]))

    @property
    def test(self) -> DataFrame:
        return self._written("test", lambda: ds.restrict_to_train(self._split("test"), self.train, by=["model"]))

    @property
    def vocabulary(self) -> DataFrame:
        return self._written("vocabulary", lambda: ds.build_vocabulary(self.train, self._prefix, ["model"]))

    @property
    def encoded(self) -> DataFrame:
        def build() -> DataFrame:
            rows = self.train.withColumn("split", F.lit("train")).unionByName(self.test.withColumn("split", F.lit("test")))
            encoded = ds.encode_features(rows, self.vocabulary, self._prefix, ["model"], ["context"])
            if self.twin_of is None:
                return encoded
            twins = encoded.where(name_part(3) == self.twin_of).withColumns({
                "model": F.concat_ws("/", name_part(1), name_part(2), F.lit(NO_CONTEXT)),
                "context_mapping": F.lit(None).cast("long")})
            return encoded.unionByName(twins)
        return self._written("encoded", build)

    def _trained(self, table: int) -> DataFrame:
        if "trained" not in self._tables:
            train, test = (self.encoded.where(F.col("split") == split).drop("split") for split in ("train", "test"))
            self._tables["trained"] = train_written(train, test, self.folder, self.cfg)
        return self._tables["trained"][table]

    @property
    def params(self) -> DataFrame:
        return self._trained(0)

    @property
    def passes(self) -> DataFrame:
        return self._trained(1)

    @property
    def scored(self) -> DataFrame:
        return self._trained(2)

    def per_model(self, *parts: DataFrame) -> DataFrame:
        """One row for each model of the run, with language, label and context, and the columns of ``parts`` by ``model``."""
        out = self.spark.createDataFrame([(n, *n.split("/")) for n in self.names],
                                         "model string, language string, label string, context string")
        for part in parts:
            out = out.join(part, "model", "left")
        return out


def embeddings(sets: ModelSets) -> DataFrame:
    """Trained parameters as embeddings of raw users, posts and context values, the form that ranking takes.

    Columns as in a parsed model export: model, kind, entity_id, bias, to_user, to_post, to_context.
    """
    names = ds.decode_vocabulary(sets.vocabulary, by=["model"])
    kind = F.when(F.col("kind").isin("post", "user"), F.col("kind")).otherwise("context")
    vectors = [F.col("v0").alias("to_user"), F.col("v1").alias("to_post"), F.col("v2").alias("to_context")]
    named = sets.params.join(names, ["model", "mapping"]).select(
        "model", kind.alias("kind"), F.col("value").alias("entity_id"), F.col("w").alias("bias"), *vectors)
    biases = sets.params.where(F.col("field") == BIAS_FIELD).select(
        "model", F.lit("global").alias("kind"), F.lit(None).cast("string").alias("entity_id"), F.col("w").alias("bias"), *vectors)
    return materialize_stage(named.unionByName(biases), os.path.join(sets.folder, "embeddings"), partition_by=["model", "kind"])


@dataclass
class TrainedModel:
    params: DataFrame       # (mapping, w, v0, v1, v2); mapping 0 is the global bias
    passes: DataFrame       # (epoch, train_loss, validation_auc)
    scored: DataFrame       # encoded test rows with predicted_score
    validation_auc: float | None


def train_on(data: Datasets, folder: str, cfg: FfmConfig = FfmConfig(), overwrite: bool = False) -> TrainedModel:
    """Train a single model on ``data``'s training rows, validate it on its test rows and write it."""
    _ = data.text_dir
    rows = data.encoded.withColumn("model", F.lit("model"))
    params, passes, scored = train_written(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                                           folder, cfg, overwrite)
    return TrainedModel(params.drop("model", "field"), passes.drop("model"), scored.drop("model"), roc_auc(scored).first()["auc"])


def model_with_names(data: Datasets, model: TrainedModel, label: str) -> DataFrame:
    """Trained parameters with their feature names and the run's validation AUC."""
    named = model.params.join(data.vocabulary, "mapping")
    return named.select(F.lit(label).alias("label"), "mapping", "feature_name", "w", "v0", "v1", "v2",
                        F.lit(model.validation_auc).cast("double").alias("validation_auc"))
