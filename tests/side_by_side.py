"""A pytest plugin that runs a module's tests marked ``side_by_side`` concurrently.

On small data, query planning dominates a job's runtime, so serial execution leaves cores idle. Marked
tests may use parameters, ``tmp_path`` and module- or session-scoped fixtures, and must not mutate
shared state. Each test is still reported individually.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MARKER = "side_by_side"
MAX_WORKERS = 6
FUTURE_KEY = pytest.StashKey[Future]()


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers",
        f"{MARKER}: may run at the same time as the other tests of its module",
    )


@pytest.fixture(scope="module", autouse=True)
def start_marked_tests(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    def resolve_argument(item: pytest.Function, name: str) -> object:
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(MAX_WORKERS)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker(MARKER):
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_KEY].result()
    return True
