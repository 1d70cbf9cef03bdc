import os

import pytest

from ledgerlens.llm import frames
from ledgerlens.session import setting


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the query plans used for a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
