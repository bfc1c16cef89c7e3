"""Run test modules in parallel processes. Their Spark jobs are tiny, so each process uses only one core."""

import multiprocessing
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, as_completed

from _pytest.runner import runtestprotocol

groups = defaultdict(list)


def run_group(name):
    """Run a test group and return its serialized reports. The worker reuses session fixtures across groups."""
    items = groups[name]
    session = items[0].session
    config = items[0].config
    return [
        config.hook.pytest_report_to_serializable(config=config, report=report)
        for item, next_item in zip(items, [*items[1:], session])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]


def run_tests_in_parallel(session, num_workers):
    """Run tests grouped by module and data folder. Return None to defer to pytest if parallelism would not help."""
    config = session.config
    for item in session.items:
        groups[
            item.path,
            item.callspec.params.get("folder") if hasattr(item, "callspec") else None,
        ].append(item)
    if (
        min(num_workers, len(groups)) < 2
        or session.testsfailed
        or config.option.collectonly
    ):
        return None

    config._tmp_path_factory.getbasetemp()
    with ProcessPoolExecutor(num_workers, multiprocessing.get_context("fork")) as pool:
        names_by_size = sorted(groups, key=lambda name: -len(groups[name]))
        for future in as_completed(
            [pool.submit(run_group, name) for name in names_by_size]
        ):
            for data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True
