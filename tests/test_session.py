"""Tests for session defaults, the shared folder and concurrent actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from lakemart.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    shared_folder,
    work_folder,
)


def test_defaults_do_not_override_caller_config(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Sao_Paulo"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_shared_folder_does_not_fall_back_to_local_temp_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_work_folders_are_unique_and_under_shared_folder(spark):
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or shared_folder(spark)
    assert work_folder(spark, "a").startswith(shared_path)
    assert work_folder(spark, "a") != work_folder(spark, "a")


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
