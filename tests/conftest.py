import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import sample_data_dir, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    """Return a folder of raw tables, parametrized over realistic, edge-case and empty datasets."""
    if request.param == "sample":
        return sample_data_dir("sf0.001")
    return write_data(
        tmp_path_factory.mktemp(request.param),
        make_edge_case_tables() if request.param == "awkward" else {},
    )
