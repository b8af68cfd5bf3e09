"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starmart.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(f"{root}/starmart/job/") and a != b
    assert spark.sparkContext.getCheckpointDir()


def test_checkpoint_cuts_lineage(spark):
    checkpoint_root(spark)
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10


def test_scale_settings_grow_with_input():
    from starmart.session import PARTITION_BYTES, scale_conf

    small = scale_conf(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_conf(100 * 1024**4, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 2 * 100 * 1024**4 // PARTITION_BYTES
    assert huge["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
