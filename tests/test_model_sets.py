"""Several models trained in one run, on real interactions with minima low enough to keep rows."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.dataset import SupportMinima, support_filter
from feedlens.operators.training import FfmConfig
from feedlens.plans import jobs
from feedlens.plans.experiments import ModelSets, embeddings
from feedlens.plans.model_reports import activity_report, context_report, language_report, trained_feed
from feedlens.session import work_dir

MINIMA = SupportMinima(post=(10, 1), user=(4, 1), context=(4, 1))
QUICK = FfmConfig(epochs=2)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def kept_by_hand(rows):
    """Training rows that pass the minima, one entity after the other."""
    for column, least in ((1, MINIMA.post), (0, MINIMA.user), (2, MINIMA.context)):
        counts = {}
        for r in rows:
            n = counts.setdefault(r[column], [0, 0])
            n[0] += 1
            n[1] += r[3]
        rows = [r for r in rows if r[column] is not None and counts[r[column]][0] >= least[0] and counts[r[column]][1] >= least[1]]
    return rows


@pytest.fixture(scope="module")
def languages(spark, sf_dir):
    base = jobs.bt.video_base_tables(jobs._src(spark, sf_dir), jobs.WINDOWS, ["Hindi", "Tamil"], work_dir(spark, "base"))
    return ModelSets(base, ["Hindi", "Tamil"], ["is_like", "is_vp_succ2"], ["price_bucket"], work_dir(spark, "sets"), MINIMA, QUICK)


def test_a_language_is_the_same_alone_and_among_others(spark, sf_dir, languages):
    alone = jobs.video_base_table(spark, sf_dir)
    together = languages.labelled.where("model = 'Hindi/is_like/price_bucket'")
    assert rows_of(together.select("split", "user_id", "post_id", "context", "score")) == rows_of(
        jobs.ds.labelled_rows(alone).select("split", "user_id", "post_id", "context", "score"))


def test_datasets_match_a_plain_version(languages):
    features = {}
    for name in languages.names:
        rows = languages.labelled.where(F.col("model") == name)
        columns = ["user_id", "post_id", "context", "score"]
        train = kept_by_hand([tuple(r) for r in rows.where("split = 'train'").select(*columns).collect()])
        assert rows_of(languages.train.where(F.col("model") == name).select(*columns)) == sorted(train)
        known = [{r[i] for r in train} for i in range(3)]
        test = [tuple(r) for r in rows.where("split = 'test'").select(*columns).collect()]
        test = sorted(r for r in test if all(r[i] in known[i] for i in range(3)))
        assert rows_of(languages.test.where(F.col("model") == name).select(*columns)) == test
        names = [f"2_user_{x}" for x in known[0]] + [f"1_post_{x}" for x in known[1]] + [f"3_priceBucket_{x}" for x in known[2]]
        numbers = {n: i + 1 for i, n in enumerate(sorted(names))}
        assert dict(languages.vocabulary.where(F.col("model") == name).select("feature_name", "mapping").collect()) == numbers
        encoded = sorted((numbers[f"2_user_{u}"], numbers[f"1_post_{p}"], numbers[f"3_priceBucket_{c}"], s) for u, p, c, s in train)
        assert rows_of(languages.encoded.where((F.col("model") == name) & (F.col("split") == "train")).select(
            "user_mapping", "post_mapping", "context_mapping", "score")) == encoded
        features[name] = len(train), len(test), len(names)
    assert sum(n > 0 for n, _, _ in features.values()) >= 2
    report = {f"{r['language']}/{r['label']}/price_bucket": r for r in language_report(languages).collect()}
    assert {n: (r["train_rows"], r["test_rows"], r["n_features"]) for n, r in report.items()} == features
    assert all(r["test_auc"] is None or 0 <= r["test_auc"] <= 1 for r in report.values())


def test_users_and_contexts_are_counted_without_the_base_table(spark, languages):
    later = ModelSets.__new__(ModelSets)
    later.__dict__.update(languages.__dict__, labelled=None, folder=work_dir(spark, "sets"), _tables={"supported": languages.supported})
    assert rows_of(later.train) == rows_of(languages.train) != []


def test_the_support_of_posts_is_counted_once(languages):
    rows = languages.labelled.where("split = 'train'")
    kept = support_filter(rows, SupportMinima(MINIMA.post, None, None), ["model"])
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < kept.count() < rows.count()


@pytest.fixture(scope="module")
def contexts(spark, sf_dir):
    base = jobs.video_base_table(spark, sf_dir).withColumn("language", F.lit("Hindi"))
    return ModelSets(base, ["Hindi"], ["is_like"], jobs.bt.VIDEO_CONTEXTS, work_dir(spark, "sets"), MINIMA, QUICK, "price_bucket")


def test_contexts_are_compared_on_the_same_rows(contexts):
    rows = {r["context"]: r for r in context_report(contexts).collect()}
    assert set(rows) == {"price", "location", "actionTime", "none"}
    assert len({(r["test_rows"], r["test_positives"]) for r in rows.values()}) == 1 and rows["none"]["test_rows"] > 0
    train = contexts.train.where("model = 'Hindi/is_like/price_bucket'")
    users, posts, values = train.agg(*[F.count_distinct(c) for c in ("user_id", "post_id", "context")]).first()
    assert (rows["price"]["n_features"], rows["none"]["n_features"]) == (users + posts + values, users + posts)
    assert rows["price"]["train_rows"] == rows["none"]["train_rows"] == train.count()


def test_activity_buckets_add_up(contexts):
    rows = activity_report(contexts).where("context = 'price'").collect()
    assert sorted(r["bucket"] for r in rows) == list(range(11))
    for column in ("n_users", "n_rows", "n_pos"):
        whole = next(r[column] for r in rows if r["bucket"] == 0)
        assert whole > 0 and whole == sum(r[column] for r in rows if r["bucket"] > 0)


def test_requests_are_ranked_with_trained_models(spark, contexts):
    vectors = embeddings(contexts).where("model = 'Hindi/is_like/price_bucket'")
    user, context = (vectors.where(F.col("kind") == kind).first()["entity_id"] for kind in ("user", "context"))
    posts = {r["entity_id"] for r in vectors.where("kind = 'post'").collect()}
    seen = sorted(posts)[0]
    # made up: a request of a known user, and one of a user without a model
    requests = spark.createDataFrame(
        [(i, u, context, [seen], "add", True, 1.0, 0.0) for i, u in ((1, user), (2, "nobody"))],
        "request_id long, user_id string, context string, seen_posts array<string>, op string, normalize boolean, m_like double, c_like double")
    price = ModelSets.__new__(ModelSets)
    price.__dict__.update(contexts.__dict__, names=["Hindi/is_like/price_bucket"])
    rows = trained_feed(price, requests, {"like": "is_like"}).collect()
    assert {(r["request_id"], r["post_id"]) for r in rows} == {(1, p) for p in posts - {seen}}
    assert all(0 < r["like_score"] < 1 for r in rows)


def test_a_stopped_run_is_completed(contexts):
    before = contexts.passes.count()
    marker = os.path.join(contexts.folder.removeprefix("file:"), "model_text", "_SUCCESS")
    os.remove(marker)
    again = ModelSets.__new__(ModelSets)
    again.__dict__.update(contexts.__dict__, _tables={})
    assert again.passes.count() == before > 0
    assert os.path.exists(marker)
