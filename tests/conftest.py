"""Shared fixtures: one local Spark session and the raw test tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

AS_OF = "2025-01-01"


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("salesstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalise(value):
    if isinstance(value, (_dt.datetime, _dt.date)):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(records) -> list[tuple]:
    """Rows as comparable tuples, sorted, so two results compare as multisets."""
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=repr)
