"""Run the Spark jobs of parametrized tests concurrently, since a single small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def precompute_test_results(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` with the parameters of each selected test using the fixture; yield futures keyed by test name."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {item.name: pool.submit(func, **item.callspec.params) for item in test_items}
    pool.shutdown(cancel_futures=True)
