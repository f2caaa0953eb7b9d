"""Tests for staging directory selection and Spark configuration handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from careworth.plans.scoring.master import value_master
from careworth.session import (
    get_conf_bytes,
    run_concurrently,
    settings_applied,
    get_shared_dir,
)
from tests.nine_hospitals import TABLES
from tests.tables import write_tables


def test_staging_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_scored_table_does_not_depend_on_sources_or_persisted_rdds(spark, tmp_path):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    master_df = value_master(spark, write_tables(tmp_path, **TABLES))
    write_tables(tmp_path)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count
    assert len(master_df.collect()) == 9


def make_session_without_checkpoint_dir(master):
    dir_history = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1],
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_local_session_falls_back_to_temp_dir():
    assert Path(
        get_shared_dir(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoint_dir(master))


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("700b", 700), ("2k", 2048), ("1MB", 2**20)]
)
def test_byte_size_settings_are_parsed_and_restored(spark, text, size):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    with settings_applied(spark, {conf_key: text}):
        assert get_conf_bytes(spark, conf_key) == size
    assert get_conf_bytes(spark, conf_key) == 10 * 2**20


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
