import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import make_edge_case_tables, write_tables
from tilltrip.catalog import JOBS
from tilltrip.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a half-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def job_results(spark, request):
    """Map each ``(job, tables)`` pair in the selected tests to a future of its Arrow result.

    Jobs on small tables spend most of their time waiting, so they run concurrently.
    """

    def run_job(job, data_dir):
        return JOBS[job](spark.newSession(), data_dir).toArrow()

    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in dict.fromkeys(
            (case["job"], case["tables"]) for case in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_results, job, tables):
    """Return the output of ``job`` on the data directory from the fixture named by ``tables``."""
    return job_results[job, tables].result()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
