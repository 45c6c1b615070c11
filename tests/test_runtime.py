from types import SimpleNamespace

import pytest

from footfall import runtime


def session_without_checkpoint_folder(
    master: str, recorded_dirs: list
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session_without_checkpoint_folder(master, []))


def test_scratch_dir_uses_configured_checkpoint_dir():
    recorded_dirs = []
    spark = session_without_checkpoint_folder("yarn", recorded_dirs)
    spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.new_scratch_dir(spark, "x").startswith("hdfs:///shared/footfall-x-")
    assert recorded_dirs == ["hdfs:///shared"]


def test_local_session_falls_back_to_temp_checkpoint_dir():
    recorded_dirs = []
    assert [
        runtime.get_checkpoint_dir(
            session_without_checkpoint_folder("local[2]", recorded_dirs)
        )
    ] == recorded_dirs


def test_settings_are_restored_after_exception(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(KeyError), runtime.settings(
        spark, dict.fromkeys(conf_keys, "3")
    ):
        raise KeyError
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
