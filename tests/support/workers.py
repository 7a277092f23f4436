"""Run test modules in parallel in forked processes, since one session's small jobs leave most cores idle.

``TEST_WORKERS`` sets the number of processes, each of which starts a Spark session. With 1, pytest runs as usual.
"""

import multiprocessing
import os
import sys
from concurrent.futures import ProcessPoolExecutor, as_completed
from itertools import groupby, pairwise

import pytest
from _pytest.runner import runtestprotocol

# Populated before forking, so a worker only needs the module's index.
_modules: list[list[pytest.Item]] = []


def _run_module(number: int) -> list[dict]:
    session = _modules[number][0].session
    config = _modules[number][0].config
    # Passing the session as the last test's nextitem tears down all but the session-scoped fixtures.
    item_pairs = pairwise([*_modules[number], session])
    reports = (
        report
        for item, next_item in item_pairs
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    )
    return [
        config.hook.pytest_report_to_serializable(config=config, report=report)
        for report in reports
    ]


def run_in_parallel(session: pytest.Session) -> bool | None:
    """Run and report all tests, or return ``None`` to fall back to pytest's default test loop."""
    config = session.config
    max_workers = int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    use_default_loop = (
        session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
        or sys.platform != "linux"
    )
    if use_default_loop or min(max_workers, len(modules)) < 2:
        return None
    _modules[:] = sorted(modules, key=lambda items: -items[0].path.stat().st_size)
    with ProcessPoolExecutor(
        min(max_workers, len(modules)), multiprocessing.get_context("fork")
    ) as pool:
        for future in as_completed(
            [pool.submit(_run_module, index) for index in range(len(modules))]
        ):
            for serialized_report in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=serialized_report
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True
