"""Round trips of the interchange formats, each in a fresh folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.plans.datasets import write_text_lines
from feedlens.operators.dataset import ffm_line
from feedlens.sources.delimited import append_report, export_delimited, read_delimited, read_report
from feedlens.sources.text_formats import (model_text_lines, read_ffm_text, read_model_text,
                                           read_scores, write_model_text)


def fresh():
    return tempfile.mkdtemp(prefix="feedlens-fmt-")


def test_delimited_round_trip_with_awkward_text(spark):
    rows = [("2_user_1", 1), ('a,b "quoted"', 2), ("line\nbreak", 3), ("कागढ़", 4), (None, 5), ("", 6)]
    df = spark.createDataFrame(rows, "feature_name string, mapping long")
    for single in (True, False):
        path = os.path.join(fresh(), "out")
        export_delimited(df.repartition(3), path, single_file=single)
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        if single:
            assert len(files) == 1
            with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
                assert fh.read().count("feature_name,mapping") == 1
        back, rejects = read_delimited(spark, path, df.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
        assert rejects.count() == 0


def test_rejects_do_not_reach_the_result(spark):
    path = os.path.join(fresh(), "buckets.tsv")
    with open(path, "w") as fh:
        fh.write("userId\tuser_bucket\nu1\t3\nu2\tnot-a-number\nu3\t10\n")
    schema = "user_id string, bucket int"
    from pyspark.sql.types import _parse_datatype_string
    good, rejects = read_delimited(spark, path, _parse_datatype_string(schema), sep="\t")
    assert sorted(map(tuple, good.collect())) == [("u1", 3), ("u3", 10)]
    assert [r["line"] for r in rejects.collect()] == ["u2\tnot-a-number"]


def test_ffm_text_round_trip(spark):
    enc = spark.createDataFrame(
        [("train", 1, 3, 2, 4), ("train", 0, 5, 1, 4), ("test", 1, 3, 1, None)],
        "split string, score int, user_mapping long, post_mapping long, context_mapping long")
    enc = enc.withColumn("line", ffm_line())
    assert enc.first()["line"] == "1 0:3:1 1:2:1 2:4:1 "
    path = os.path.join(fresh(), "text")
    write_text_lines(enc, path)
    back = read_ffm_text(spark, path)
    cols = ["split", "score", "user_mapping", "post_mapping", "context_mapping"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, enc.select(*cols).collect()), key=repr)


def test_model_text_round_trip(spark):
    params = spark.createDataFrame(
        [(0, 0.25, None, None, None),
         (1, -1.5e-7, [0.0, 1.0], [2.5, -3.0], [1e-9, 4.0]),
         (2, 3.0, [0.125, 0.5], [0.0, 0.0], [7.0, -0.75])],
        "mapping long, w double, v0 array<double>, v1 array<double>, v2 array<double>")
    path = os.path.join(fresh(), "model")
    write_model_text(model_text_lines(params), path)
    back = {r["mapping"]: r for r in read_model_text(spark, path).collect()}
    for r in params.collect():
        got = back[r["mapping"]]
        assert got["w"] == r["w"]
        for f in ("v0", "v1", "v2"):
            assert got[f] == r[f]


def test_read_scores_keeps_line_order_across_splits(spark):
    path = os.path.join(fresh(), "scores.txt")
    values = [i / 7.0 for i in range(3000)]
    with open(path, "w") as fh:
        for i, v in enumerate(values):
            fh.write(("%.17e" % v if i % 3 == 0 else repr(v)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_scores(spark, path)
        assert df.rdd.getNumPartitions() > 1
        got = [r["predicted_score"] for r in df.orderBy("line_no").collect()]
        assert [r["line_no"] for r in df.orderBy("line_no").collect()] == list(range(1, 3001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == values


def test_append_report(spark):
    schema = "label string, language string, overall_auc double"
    first = spark.createDataFrame([("is_like", "Hindi", 0.9)], schema)
    second = spark.createDataFrame([("is_vp_succ2", "Hindi", None)], schema)
    path = os.path.join(fresh(), "report")
    append_report(first, path, new_file=True)
    append_report(second, path, new_file=False)
    assert sorted(map(tuple, read_report(spark, path, first.schema).collect()), key=repr) == \
        sorted([("is_like", "Hindi", 0.9), ("is_vp_succ2", "Hindi", None)], key=repr)
    append_report(second, path, new_file=True)
    assert read_report(spark, path, first.schema).count() == 1


def test_embedding_csv_round_trip(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from feedlens.sources.delimited import read_embedding_csv, write_embedding_csv

    df = spark.createDataFrame([("007", [0.5, -1.25e-3], 0.1), ("x", [1.0, 2.0], None)],
                               "post_id string, post_user array<float>, bias double")
    path = os.path.join(fresh(), "emb")
    write_embedding_csv(df, path, ["post_user"])
    schema = StructType([StructField("post_id", StringType()), StructField("post_user", StringType()),
                         StructField("bias", df.schema["bias"].dataType)])
    back, rejects = read_embedding_csv(spark, path, schema, ["post_user"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
