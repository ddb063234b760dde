import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ingotrisk import build_session
from tests import awkward

SESSION_FIXTURES = {"spark", "sample_dir", "awkward_dir", "empty_dir"}
STARTUP_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Limit JIT compilation: tests run thousands of tiny plans that cost more to compile than to run.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use an unusual time zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of sample tables", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables covering edge cases and malformed rows."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def head_start(request, tmp_path_factory):
    """Run Spark tests concurrently in a thread pool, since small plans leave most cores idle.

    Applies to tests whose only fixtures are the session, the input tables and ``tmp_path``.
    Results and exceptions are still reported per test, in the normal order.
    """

    def resolve_argument(name: str, params: dict):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "data_dir":
            return request.getfixturevalue(params[name])
        return params[name] if name in params else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(5)
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        arg_names = set(inspect.signature(item.function).parameters)
        if (
            "sample_dir" in {*arg_names, params.get("data_dir")}
            and "TEST_DATA_DIR" not in os.environ
        ):
            continue
        if "spark" in arg_names and arg_names <= {
            *params,
            *SESSION_FIXTURES,
            "tmp_path",
        }:
            kwargs = {name: resolve_argument(name, params) for name in arg_names}
            item.stash[STARTUP_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[STARTUP_FUTURE_KEY].result()
    return True
