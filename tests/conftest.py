import os
from pathlib import Path
from uuid import uuid4

import pytest

from tallystar.session import build_session
from tests.tables import write_tables

SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark():
    """Return a local session that retries each failed task once, to mimic task retries on a cluster."""
    session = build_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session without auto broadcast joins or partition coalescing, so tiny tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that Spark can open but Python workers cannot."""
    mount_table = f"lake{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that writes the given rows as Parquet tables in a new folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)
