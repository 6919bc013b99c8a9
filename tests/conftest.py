import os
from contextlib import chdir

import pytest

from cytoweave.plans.run import Run
from cytoweave.session import build_session
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole analyses run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark from a temp directory so that workers cannot import the package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tables(request):
    return Tables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables"))
    )


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, str(tmp_path / "outputs"), "trial")
