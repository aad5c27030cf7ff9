"""Tests for Spark session configuration and the shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from tests.support import assert_matches_reference_sql, settings
from wakeline import session
from wakeline.plans.loads import ingest_positions


def make_mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert session.shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert session.shared_folder(make_mock_session("local[2]"))
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(make_mock_session("yarn"))


def test_shuffle_partitions_grow_with_input_unless_set_explicitly(spark):
    def tune_and_get_partitions(input_bytes):
        session.tune_shuffle_partitions(isolated_session, input_bytes)
        return isolated_session.conf.get(session.INITIAL_PARTITIONS_SETTING, None)

    isolated_session = spark.newSession()
    input_sizes = 1 << 20, 1 << 33, 1 << 40, 1 << 33, 1 << 50
    assert [tune_and_get_partitions(size) for size in input_sizes] == [
        None,
        "64",
        "8192",
        "8192",
        "100000",
    ]
    isolated_session.conf.set(session.INITIAL_PARTITIONS_SETTING, 50)
    assert tune_and_get_partitions(1 << 40) == "50"


def test_results_do_not_depend_on_session_time_zone(spark, tiny_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Oslo"}):
        assert_matches_reference_sql(
            ingest_positions(spark, tiny_dir), tiny_dir, "ingest_positions"
        )
