"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA = Path(os.environ["TEST_DATA_DIR"])
SF001 = str(DATA / "sf0.001")
SF01 = str(DATA / "sf0.01")
SF1 = str(DATA / "sf0.1")
ODD = str(DATA / "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(ckpt))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
