"""The training-corpus pipeline: raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that its predecessor
kept, and is written as Parquet before the next one reads it. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontamination, near_duplicates, quality, tokenization, toxicity
from feedlens.llm.tables import read_table
from feedlens.sources.stages import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of good quality, as the folder's labels mark it; without labels, all."""
    return quality.keep_good_texts(docs, read_table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep harmless documents, as the folder's labels mark them."""
    return toxicity.keep_harmless_texts(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any passage of the folder's benchmark."""
    return decontamination.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, token_ids and digests of the ids and the decoded text."""
    return tokenization.document_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
