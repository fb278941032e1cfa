import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import build_session
    session = build_session(
        "shelfwise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
              "spark.driver.memory": "4g"})
    yield session
    session.stop()
