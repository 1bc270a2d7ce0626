from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from orderlake.session import (
    get_checkpoint_dir,
    run_concurrently,
    configure_session,
    materialize,
    new_scratch_dir,
)


def make_stub_session(master, conf):
    """Return a stub session whose SparkContext has no checkpoint directory set."""
    return SimpleNamespace(
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
        conf=conf,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "part")
    second_dir = new_scratch_dir(spark, "part")
    assert first_dir != second_dir
    assert spark.conf.get("spark.checkpoint.dir") in first_dir


def test_configure_session_sets_time_zone_to_utc(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    assert configure_session(spark).conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
