"""Tests for scratch storage locations and handling of the caller's SparkSession."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hazeline.schemas import DOUBLE, LONG, TEXT, TIME, schema
from hazeline.session import (
    CHECKPOINT_SETTING,
    default_settings,
    literal_rows,
    create_scratch_folder,
    get_checkpoint_folder,
    workspace,
)
from hazeline.sources.jdbc import Database
from tests.support import at, collect_rows


@pytest.fixture(params=["yarn", "local-cluster[2,1,1024]"])
def bare_cluster(request) -> Mock:
    """Return a mock cluster session with no checkpoint directory configured."""
    session = Mock()
    session.sparkContext.master = request.param
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert create_scratch_folder(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_workspace_cleans_up_staged_tables_on_failure(spark):
    checkpoint_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    with pytest.raises(ZeroDivisionError), workspace(spark, "passing") as stage:
        assert stage(spark.range(3)).count() == 3 and list(
            checkpoint_folder.glob("passing-*")
        )
        raise ZeroDivisionError
    assert not list(checkpoint_folder.glob("passing-*"))


def test_cluster_requires_configured_checkpoint_folder(bare_cluster):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(bare_cluster)


def test_embedded_database_is_rejected_on_cluster(bare_cluster):
    with pytest.raises(RuntimeError, match="can't serve the executors"):
        Database.embedded(bare_cluster)


def test_default_settings_preserve_explicit_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with default_settings(spark, {configured_key: 1, unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1m",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_literal_rows_round_trip_without_precision_loss(spark):
    rows = [
        (2**63 - 1, 0.1 + 0.2, 'a "b"\n\U0001f32b', at(0.0000001)),
        (None, None, "", None),
    ]
    assert (
        collect_rows(
            literal_rows(
                spark, rows, schema(whole=LONG, real=DOUBLE, text=TEXT, time=TIME)
            )
        )
        == rows
    )
