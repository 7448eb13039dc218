import contextlib
import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.builders import generate_edge_case_tables, write_tables
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        # The suite runs thousands of short queries, which don't benefit from the optimising JIT or concurrent GC.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Start Spark outside the repository so Python workers cannot import the package, as on a real cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark(shared_session, request) -> SparkSession:
    return _create_test_session(request.node, shared_session)


@pytest.fixture(scope="module", autouse=True)
def running_side_by_side(request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run a module's ``side_by_side`` tests concurrently, since one job on small tables leaves most cores idle."""

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if name == "spark":
            return _create_test_session(test, request.getfixturevalue("shared_session"))
        if name == "tmp_path":
            return tmp_path_factory.mktemp(test.originalname[:30])
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(os.cpu_count())
    futures = {}
    for test in request.session.items:
        if test.module is request.module and test.get_closest_marker("side_by_side"):
            arguments = {
                name: resolve_argument(test, name)
                for name in inspect.signature(test.obj).parameters
            }
            futures[test.nodeid] = pool.submit(test.obj, **arguments)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test that was already submitted to the thread pool instead of running it again."""
    future = pyfuncitem.funcargs["running_side_by_side"].get(pyfuncitem.nodeid)
    if future is None:
        return None
    future.result()
    return True


def _create_test_session(test: pytest.Item, base_session: SparkSession) -> SparkSession:
    """Create an isolated session configured from the test's ``settings`` markers."""
    session = base_session.newSession()
    for marker in test.iter_markers("settings"):
        for key, value in marker.args[0].items():
            session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return input directories for the provided data at three scale factors, edge-case tables and empty tables."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        "tiny": f"{data_root}/sf0.001",
        "sample": f"{data_root}/sf0.01",
        "large": f"{data_root}/sf0.1",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
