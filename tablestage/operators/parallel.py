"""Running independent Spark jobs at the same time from one driver.

Storing several unrelated tables (an ingest of many catalog entries, a
format migration) is a set of independent jobs. Submitting them from a few
driver threads lets Spark's scheduler interleave their tasks, so a small
table does not wait for a large one and the cluster stays busy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: Sequence[Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
