from sluice.session import new_run_dir, work_dir


def test_work_dir_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = work_dir(spark)
    assert folder
    if configured:
        assert folder == configured.rstrip("/")


def test_run_dirs_are_fresh_and_under_the_work_dir(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(work_dir(spark) + "/job-")
