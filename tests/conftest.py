import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders (and ``odd``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from streamtally.session import build_session

    scratch = tempfile.mkdtemp(prefix="streamtally-test-")
    session = build_session(
        "local[4]",
        "streamtally-tests",
        shuffle_partitions=8,
        **{
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark):
    from streamtally.session import shared_dir

    return shared_dir(spark)


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def small_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return str(data_root() / "sf0.01")
