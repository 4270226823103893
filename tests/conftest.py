import os
from pathlib import Path

import pytest

from hearthcast.session import build_session
from tests.odd_rows import write_edge_case_dataset
from tests.support import make_synthetic_history


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(Path(data_dir), edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def history(spark):
    return make_synthetic_history(spark)
