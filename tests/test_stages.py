"""Stage tables: reuse committed stages, rebuild unfinished ones, overwrite on request."""

import os
import tempfile

from feedlens.sources.stages import is_complete, materialize_stage


def test_committed_stage_is_reused_and_unfinished_rebuilt(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="feedlens-stage-"), "base_train")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(9,)], "x int")
    assert sorted(r.x for r in materialize_stage(first, folder).collect()) == [1, 2]
    assert is_complete(spark, folder)
    # A committed stage is read back, not rebuilt.
    assert sorted(r.x for r in materialize_stage(second, folder).collect()) == [1, 2]
    # A stage stopped before its commit marker is rebuilt.
    os.remove(os.path.join(folder, "_SUCCESS"))
    assert sorted(r.x for r in materialize_stage(second, folder).collect()) == [9]
    # Overwrite rebuilds a committed stage.
    assert sorted(r.x for r in materialize_stage(first, folder, overwrite=True).collect()) == [1, 2]


def _range_folder(stage):
    """The folder of the only date range that has been staged."""
    (name,) = os.listdir(os.path.join(stage, "video", "Hindi"))
    return os.path.join(stage, "video", "Hindi", name)


def test_date_ranges_in_one_folder_stay_apart(spark, sf_dir):
    import datetime as dt

    from feedlens.functions.time import SplitWindows
    from feedlens.plans.base_tables import video_base_table
    from feedlens.sources.tables import Sources

    stage = tempfile.mkdtemp(prefix="feedlens-ranges-")
    source = Sources(spark, sf_dir)
    late = video_base_table(source, stage_dir=stage).count()
    earlier = SplitWindows(end=SplitWindows().end - dt.timedelta(days=11))
    alone = video_base_table(source, earlier).count()
    assert video_base_table(source, earlier, stage_dir=stage).count() == alone != late


def test_base_tables_resume_from_a_stable_folder(spark, sf_dir):
    from feedlens.functions.time import SplitWindows
    from feedlens.plans.base_tables import video_base_table
    from feedlens.sources.tables import Sources

    stage = tempfile.mkdtemp(prefix="feedlens-resume-")
    src = Sources(spark, sf_dir)
    full = video_base_table(src, SplitWindows(), "Hindi", stage).count()
    test_stage = os.path.join(_range_folder(stage), "base_test")
    os.remove(os.path.join(test_stage, "_SUCCESS"))
    train_files = sorted(os.listdir(os.path.join(_range_folder(stage), "base_train")))
    assert video_base_table(src, SplitWindows(), "Hindi", stage).count() == full
    assert is_complete(spark, test_stage)
    assert sorted(os.listdir(os.path.join(_range_folder(stage), "base_train"))) == train_files


def test_changed_tables_are_not_served_from_old_stages(spark, sf_dir, tmp_path):
    from feedlens.plans import jobs

    vectors = spark.read.parquet(os.path.join(sf_dir, "ffm_vectors.parquet"))
    path = str(tmp_path / "ffm_vectors.parquet")
    vectors.where("model = 'video_like'").write.parquet(path)
    first = jobs.stage_root(spark, str(tmp_path))
    assert {r["model"] for r in jobs.model_vectors(spark, str(tmp_path)).select("model").distinct().collect()} == {"video_like"}
    assert jobs.stage_root(spark, str(tmp_path)) == first
    vectors.where("model = 'video_fav'").write.mode("overwrite").parquet(path)
    assert {r["model"] for r in jobs.model_vectors(spark, str(tmp_path)).select("model").distinct().collect()} == {"video_fav"}
