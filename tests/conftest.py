import math
import os

import pytest

from holdfast.learning import settings
from holdfast.session import build_session
from tests import odd_tables
from tests.support import lower_size_thresholds, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="give ensembles all their trees, which takes very long",
    )


def tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tuned for a test suite that runs many thousands of tiny Spark jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.broadcast.blockSize": "128k",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", **options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Directory of test tables with about 1,000 customers."""
    return tables("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Directory of test tables with about 10,000 customers."""
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(monkeypatch):
    lower_size_thresholds(monkeypatch)


@pytest.fixture
def few_trees(request, monkeypatch):
    """Use 5% of the trees and a higher learning rate to speed up jobs that fit dozens of models.

    Quality thresholds are unchanged. For a larger forest, pass the fraction of trees as the fixture parameter.
    """
    if request.config.getoption("--full-size"):
        return
    build_forest = settings.RandomForestParams.classifier
    build_gbt = settings.GradientBoostingParams.classifier

    def build_small_forest(self, rows):
        return build_forest(self, rows).setNumTrees(
            math.ceil(self.trees * getattr(request, "param", 0.05))
        )

    def build_small_gbt(self, rows):
        return (
            build_gbt(self, rows)
            .setMaxIter(math.ceil(self.trees / 20))
            .setStepSize(min(8 * self.learning_rate, 0.4))
        )

    monkeypatch.setattr(settings.RandomForestParams, "classifier", build_small_forest)
    monkeypatch.setattr(settings.GradientBoostingParams, "classifier", build_small_gbt)
