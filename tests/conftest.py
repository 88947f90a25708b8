"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.compare import Case
from tests.odd_tables import write_edge_case_tables

_PROVIDED_FIXTURES = {
    "spark",
    "configure",
    "tmp_path",
    "small_dir",
    "medium_dir",
    "odd_dir",
}
_STARTUP_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        # Thousands of tiny jobs run faster with a small young generation, small pages and the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -Xmaxjitcodesize512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, tmp_path_factory) -> Iterator[dict[Case, Future]]:
    """Run the selected tests' Spark work concurrently in separate sessions, since small jobs mostly wait.

    This submits the query for each `result` fixture, and each Spark test that only needs `_PROVIDED_FIXTURES`.
    """
    pool, query_futures = ThreadPoolExecutor(6), {}

    def run_query(session: SparkSession, case: Case, data_dir: str) -> pa.Table:
        for name, value in case.settings:
            session.conf.set(name, str(value))
        return case.query(session, data_dir).toArrow()

    def resolve_fixture(name: str, session: SparkSession):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        overrides = {
            "spark": session,
            "configure": lambda option, value: session.conf.set(option, str(value)),
        }
        return overrides[name] if name in overrides else request.getfixturevalue(name)

    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        required_fixtures = set(inspect.signature(item.function).parameters) - set(
            params
        )
        if "result" in params:
            case, session = (
                params["result"],
                request.getfixturevalue("spark").newSession(),
            )
            query_futures[case] = pool.submit(
                run_query, session, case, request.getfixturevalue(case.tables)
            )
        elif "spark" in required_fixtures and required_fixtures <= _PROVIDED_FIXTURES:
            session = request.getfixturevalue("spark").newSession()
            fixture_values = {
                name: resolve_fixture(name, session) for name in required_fixtures
            }
            item.stash[_STARTUP_FUTURE_KEY] = pool.submit(
                item.function, **params, **fixture_values
            )
    yield query_futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the outcome of a test that was submitted at startup instead of running it again."""
    if _STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_STARTUP_FUTURE_KEY].result()
    return True


@pytest.fixture
def result(request, started_queries) -> pa.Table:
    return started_queries[request.param].result()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Set session options for one test, such as a block size that makes small groups count as large."""
    changed_keys = set()

    def set_option(name: str, value: object) -> None:
        changed_keys.add(name)
        spark.conf.set(name, str(value))

    yield set_option
    for name in changed_keys:
        spark.conf.unset(name)
