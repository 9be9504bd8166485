from pathlib import Path
from types import SimpleNamespace

import pytest

from vulncast.session import (
    run_concurrently,
    with_isolated_session,
    bind_to_session,
    new_run_folder,
    get_shared_folder,
)
from vulncast.sources.filesystem import Folder


def test_run_folders_are_unique_and_under_checkpoint_dir(spark, configure, tmp_path):
    get_shared_folder(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert get_shared_folder(spark) == f"file:{tmp_path}"
    assert first != second and first.startswith(f"file:{tmp_path}/")


def test_isolated_session_config_does_not_leak(spark):
    conf_key = "spark.sql.shuffle.partitions"
    df = with_isolated_session(spark.range(5), {conf_key: 3})
    assert (df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key)) == ("3", "8")
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    rebound_df = bind_to_session(df, spark)
    assert rebound_df.sparkSession is spark and rebound_df.count() == 5


def test_scratch_folder_cleanup_preserves_other_folders(spark):
    with Folder.scratch(spark, "job") as outer:
        with pytest.raises(ZeroDivisionError), Folder.scratch(spark, "job") as inner:
            for folder in (inner, outer):
                folder.touch("a file")
            raise ZeroDivisionError
        assert (
            not Path(inner.path.removeprefix("file:")).exists() and inner.names() == []
        )
        assert outer.names() == ["a file"]


def test_cluster_requires_checkpoint_dir():
    # Stub a session running on a cluster.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [3, 1, 2], lambda size: spark.range(size).count()
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [1, 0], lambda size: 1 / size)
