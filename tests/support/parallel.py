"""Run parametrized test cases concurrently. Small Spark jobs spend most of their time idle, so this saves minutes."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the requesting fixture.

    Yields the futures, keyed by test name.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    try:
        yield {
            case.name: executor.submit(check, **case.callspec.params) for case in cases
        }
    finally:
        executor.shutdown(cancel_futures=True)
