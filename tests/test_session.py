from batchlens.session import checkpoint_root, scratch_path


def test_checkpoint_root_uses_the_session_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == configured


def test_scratch_paths_are_new_each_time(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark).rstrip("/"))
