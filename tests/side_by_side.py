"""Pytest plugin that runs Spark tests concurrently in a shared SparkSession.

Query planning dominates the runtime of jobs on tiny tables, so running several at once takes little longer than one.
Tests that use fixtures other than those below, or are marked ``alone``, run serially before the concurrent tests.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SHARED_FIXTURES = {"spark", "awkward_dir", "sample_dir", "job_log"}
_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.function).parameters) - set(_get_parameters(test))


def _can_run_concurrently(test: pytest.Function) -> bool:
    return {"spark"} <= _get_fixture_names(test) <= {
        *_SHARED_FIXTURES,
        "tmp_path",
    } and not test.get_closest_marker("alone")


@pytest.fixture(scope="session")
def thread_pool(spark):
    """Provide a thread pool that shuts down before the SparkSession stops."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def start_sharing_tests(request, tmp_path_factory):
    """Submit all concurrent tests to the thread pool when pytest reaches the first one."""

    def resolve_fixture(name: str):
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    if _can_run_concurrently(request.node) and _OUTCOME_KEY not in request.node.stash:
        for test in filter(_can_run_concurrently, request.session.items):
            kwargs = {
                name: resolve_fixture(name) for name in _get_fixture_names(test)
            } | _get_parameters(test)
            test.stash[_OUTCOME_KEY] = resolve_fixture("thread_pool").submit(
                test.function, **kwargs
            )


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    items.sort(key=_can_run_concurrently)


def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "alone: the test changes or inspects the whole Spark session"
    )
