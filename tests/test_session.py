"""Shared folders come from the session's settings; every job run gets a fresh one."""

from tallyard.session import checkpoint_dir, local_path, work_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert local_path(checkpoint_dir(spark)).startswith(local_path(configured))


def test_work_folders_are_fresh_and_under_the_work_area(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    base = spark.conf.get("spark.tallyard.workDir")
    assert a.startswith(base) and b.startswith(base)
