import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from sewercast.session import build_session

    session = build_session(
        "local[4]", app_name="sewercast-tests", shuffle_partitions=4,
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ansi.enabled": "true",
            "spark.sewercast.output.dir": str(tmp_path_factory.mktemp("output")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = _data_root() / "odd"
    if not path.exists():
        path = _data_root().parent / "odd"
    if not path.exists():
        pytest.skip("no odd table copy next to the test data")
    return str(path)
