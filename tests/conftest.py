import os

import pytest
from pyspark.sql import SparkSession

from ledgerlens.ml.models import load_model
from ledgerlens.operators import joins, lookup
from ledgerlens.session import SETTINGS, setting
from ledgerlens.sources.tables import get_table_path
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset with edge-case rows added."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def champion(spark, small_dir):
    return load_model(spark, get_table_path(small_dir, "saved_models"))


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Treat every lookup table as too large to inline or broadcast."""
    monkeypatch.setattr(lookup, "INLINE_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
