"""Shared fixtures: one local Spark session, the test data folder and a fresh
warehouse folder per test module."""

from __future__ import annotations

import os

import pytest

from gridlayers.session import WAREHOUSE_CONF, checkpoint_root, create_session, set_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session("local[4]", app_name="gridlayers-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(session) is None:
        set_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set(WAREHOUSE_CONF, str(tmp_path_factory.mktemp("warehouse")))
    yield session


@pytest.fixture()
def warehouse(spark, tmp_path):
    """A fresh warehouse root for one test."""
    root = str(tmp_path / "wh")
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")
