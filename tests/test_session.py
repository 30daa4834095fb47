"""Tests for the session helpers with externally created Spark sessions."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from phraseloom import session

STATIC = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def make_fake_cluster_session(settings):
    """Return a stub of a SparkSession running on YARN with the given settings."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        session.shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_fake_cluster_session({}))


def test_default_settings_preserve_user_config(spark):
    new_session = spark.newSession()
    new_session.conf.set(STATIC, "-1")
    new_session.conf.unset(ADAPTIVE)
    assert session.apply_default_settings(new_session).conf.get(STATIC) == "-1"
    assert new_session.conf.get(ADAPTIVE, None) is None
    new_session.conf.unset(STATIC)
    assert (
        session.apply_default_settings(new_session).conf.get(ADAPTIVE)
        == session.SETTINGS[ADAPTIVE]
    )


def test_stored_tables_support_pushdown_and_are_deleted_on_scope_exit(spark, capsys):
    unscoped_df = session.stored(spark.range(3))
    with session.scratch_scope():
        scoped_df = session.stored(spark.range(3).selectExpr("id", "'wide' AS body"))
        scoped_df.where("id = 1").select("id").explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint>" in plan and "EqualTo(id,1)" in plan
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (unscoped_df, scoped_df)
    ]
    assert exists == [True, False]


@pytest.mark.parametrize("is_event_lost", [False, True])
def test_metrics_are_computed_even_if_observation_event_is_lost(
    spark, monkeypatch, is_event_lost
):
    if is_event_lost:
        monkeypatch.setattr(session, "OBSERVATION_SECONDS", 0.1)
        monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    observed_df, metrics = session.observe_metrics(
        spark.range(5), count("*"), F.sum("id")
    )
    assert (observed_df.count(), metrics) == (5, [5, 10])


def test_small_table_is_not_written_as_one_file_per_shuffle_partition(spark):
    def count_output_files(df):
        return len(
            session.stored(df.groupBy(F.hash("id").alias("key")).count()).inputFiles()
        )

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "30")
    assert count_output_files(new_session.range(1000)) == 30
    assert (
        session.avoiding_small_files(count_output_files)(new_session.range(1000))
        == spark.sparkContext.defaultParallelism
    )
