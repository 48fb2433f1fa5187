"""Rows chosen in one scan are found again in another, however Spark splits the files."""

import numpy as np
import pytest

import corpus_pipeline
from feedlens.llm import decontamination, near_duplicates, sharding

SPLIT = "spark.sql.files.maxPartitionBytes"
PASSAGE = "one two three four five six seven eight nine ten"


@pytest.fixture
def documents(spark, tmp_path):
    # made up: 300 different texts, 60 copies of others and 40 with a benchmark passage
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(5000, 40).astype(str)) for _ in range(300)]
    texts += texts[:60] + [f"{i} {PASSAGE} {i * 7}" for i in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "d"))
    yield spark.read.parquet(str(tmp_path / "d"))
    spark.conf.unset(SPLIT)


def read_in_pieces(spark, result):
    """Rows of a result that was planned with whole files and is read in splits of a few kilobytes."""
    spark.conf.set(SPLIT, 8192)
    return result.collect()


def test_filters_keep_the_right_rows(spark, documents):
    kept = near_duplicates.keep_one_of_each_group(documents.filter("doc_id < 360"))
    assert sorted(r["doc_id"] for r in read_in_pieces(spark, kept)) == list(range(300))
    spark.conf.unset(SPLIT)
    # an item without an id counts as well
    benchmark = spark.createDataFrame([(None, PASSAGE)], "item_id long, text string")
    clean = decontamination.keep_uncontaminated(documents, benchmark)
    assert sorted(r["doc_id"] for r in read_in_pieces(spark, clean)) == list(range(360))
    assert clean.columns == documents.columns


def test_shards_do_not_depend_on_splits(spark, documents):
    orders = []
    for size in (1 << 27, 8192):
        spark.conf.set(SPLIT, size)
        orders.append(sorted(map(tuple, sharding.shuffled_shards(documents, 5, bucket_bytes=20_000).collect())))
    assert orders[0] == orders[1]


def test_pipeline_keeps_clean_documents_and_returns_their_tokens(spark, sf_dir):
    rows = corpus_pipeline.run(spark, sf_dir).collect()
    ids = [r["doc_id"] for r in rows]
    assert 0 < len(set(ids)) == len(ids) < spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)
