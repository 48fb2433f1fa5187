"""Edge cases of the column expressions and interaction operators on made-up rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import (action_time_bucket, price_bucket, referrer_class,
                                            rounded_mean_price, watch_threshold)
from feedlens.functions.time import TimeWindow
from feedlens.operators import interactions as ia

UTC = timezone.utc


def one(spark, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}")


@pytest.mark.parametrize("raw,cls", [
    ("TrendingFeed", "trendingfeed"), ("TrendingFeed_Suggested", "trendingfeed_suggested"),
    ("Trending_VideoFeed", "videofeed"), ("VideoFeed_suggested_v2", "videofeed_suggested"),
    ("Bucket_17", "bucket"), ("ProfilePost", "profilepost"), ("FreshTagFeed", "tagfeed"),
    ("TrendingTagFeed", "tagfeed"), ("VideoTagFeed", "tagfeed"), ("TagFeed", "tagfeed"),
    ("Trending_Feed", "others"), ("Search", "others"), (" TrendingFeed", "others"),
    (None, "others"), ("TRENDINGFEED", "trendingfeed")])
def test_referrer_class(spark, raw, cls):
    assert one(spark, raw, "string").select(referrer_class(F.col("x"))).first()[0] == cls


@pytest.mark.parametrize("p1,p2,avg,bucket", [
    (7648, 7649, 7649, "1"), (7648, 7648, 7648, "0"), (None, 9499, 9499, "2"),
    (14294, 14296, 14295, "4"), (None, None, None, "-1"), (11245, None, 11245, "3")])
def test_price_rounding_and_bucket(spark, p1, p2, avg, bucket):
    df = spark.createDataFrame([(p1, p2)], "a long, b long")
    row = df.select(rounded_mean_price(F.col("a"), F.col("b")).alias("m")) \
        .select("m", price_bucket(F.col("m")).alias("b")).first()
    assert (row["m"], row["b"]) == (avg, bucket)


@pytest.mark.parametrize("ts,bucket", [
    (datetime(2024, 4, 6, 18, 29, 59, tzinfo=UTC), "7_7"),
    (datetime(2024, 4, 6, 18, 30, 0, tzinfo=UTC), "0_1"),
    (datetime(2024, 4, 7, 0, 30, 0, tzinfo=UTC), "1_1")])
def test_action_time_bucket(spark, ts, bucket):
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = one(spark, ts, "timestamp").select(action_time_bucket(F.col("x"))).first()[0]
        assert got == bucket
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_threshold_gap_between_bands(spark):
    df = spark.createDataFrame([(19.5,), (19.0,), (64.0,), (4.0,)], "d double")
    got = [r[0] for r in df.select(watch_threshold(F.col("d"))).collect()]
    assert got[0] is None and got[3] is None
    assert got[1] == pytest.approx((14 * 3.7189182474712084) / 15 + 10.95394866571609)
    assert got[2] == 50.0


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id string, ts timestamp, tag_id string, language string, compose_type string")


def test_modal_tag_ties_and_null(spark):
    t = datetime(2024, 4, 10, tzinfo=UTC)
    rows = [("1", t, None, "Hindi", "video"), ("1", t, None, "Hindi", "video"), ("1", t, "b", "Hindi", "video"),
            ("1", t, "a", "Hindi", "video"), ("2", t, None, "Hindi", "video"), ("2", t, "z", "Hindi", "video"),
            ("3", t, "x", "Hindi", "Video"), (" 4", t, "q", "Hindi", "video")]
    window = TimeWindow(datetime(2024, 3, 29, tzinfo=UTC), datetime(2024, 4, 28, tzinfo=UTC))
    got = {r["post_id"]: r["tag_id"] for r in ia.post_catalog(_posts(spark, rows), window).collect()}
    assert got == {"1": None, "2": "z", " 4": "q"}


def test_single_success_needs_exactly_one_qualifying_play(spark):
    t = datetime(2024, 4, 10, tzinfo=UTC)
    cat = spark.createDataFrame([("7", "tag")], "post_id string, tag_id string")
    plays = spark.createDataFrame(
        [("u1", "7", t, 10.0, 50.0, 1), ("u2", "7", t, 10.0, 50.0, 1), ("u2", "7", t, 10.0, 50.0, 1)],
        "user_id string, post_id string, ts timestamp, duration double, percentage double, repeat_count long")
    durations = ia.modal_duration(plays, cat)
    labels = {r["user_id"]: r for r in ia.play_labels(ia.play_outcomes(plays, durations), cat).collect()}
    assert labels["u1"]["is_vp_succ"] and labels["u1"]["is_vp_succ2"] and not labels["u1"]["is_vp_skip"]
    assert labels["u2"]["is_vp_succ"] and not labels["u2"]["is_vp_succ2"]


def test_engagement_flags_null_names_and_first_referrer(spark):
    t1, t2 = datetime(2024, 4, 10, tzinfo=UTC), datetime(2024, 4, 11, tzinfo=UTC)
    cat = spark.createDataFrame([("7", "tag")], "post_id string, tag_id string")
    eng = spark.createDataFrame(
        [("u1", "7", t2, "TrendingFeed", "Post Like"), ("u1", "7", t1, None, "post like"),
         ("u1", "7", t1, "Search", "Comment"), ("u1", "7", t1, "Bucket_1", "Comment"),
         ("u2", "7", t1, None, None)],
        "user_id string, post_id string, ts timestamp, referrer string, name string")
    got = {r["user_id"]: r for r in ia.engagement_flags(eng, cat).collect()}
    assert got["u1"]["is_like"] is True and got["u1"]["is_share"] is False
    assert got["u1"]["referrer"] == "bucket"
    assert got["u2"]["is_like"] is None and got["u2"]["referrer"] == "others"
