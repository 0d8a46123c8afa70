"""Run test files in parallel worker processes, since a single Spark session on tiny tables leaves most cores idle."""

import multiprocessing
import os
from itertools import chain, groupby, pairwise, takewhile
from multiprocessing.connection import wait
from operator import attrgetter


def run_in_workers(session):
    """Run the tests in parallel if there are multiple files and ``TEST_WORKERS`` allows it; otherwise return None to defer to pytest."""
    items_by_file = [
        list(items) for _, items in groupby(session.items, attrgetter("path"))
    ]
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))),
        len(items_by_file),
    )
    config = session.config
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None
    # The workers share one base temp directory, so it must exist before they start.
    config._tmp_path_factory.getbasetemp()
    context = multiprocessing.get_context("fork")
    file_queue = context.SimpleQueue()
    stop_event = context.Event()
    workers = {}
    for file_index in [*reversed(range(len(items_by_file))), *[None] * num_workers]:
        file_queue.put(file_index)
    for _ in range(num_workers):
        receiver, sender = context.Pipe(duplex=False)
        items = takewhile(
            lambda _: not stop_event.is_set(),
            (
                item
                for index in iter(file_queue.get, None)
                for item in items_by_file[index]
            ),
        )
        workers[receiver] = context.Process(
            target=Worker(config, sender).run, args=[items]
        )
        workers[receiver].start()
        sender.close()
    while workers:
        for receiver in wait(list(workers)):
            try:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=receiver.recv()
                )
                config.hook.pytest_runtest_logreport(report=report)
            except EOFError:
                workers[receiver].join()
                if workers.pop(receiver).exitcode:
                    session.shouldfail = "a test process died"
        if session.shouldfail:
            stop_event.set()
    if session.shouldfail:
        raise session.Failed(session.shouldfail)
    return True


class Worker:
    """Runs tests and sends their reports to the main process, which prints them."""

    def __init__(self, config, sender):
        self._config, self._sender = config, sender

    def run(self, items):
        self._config.pluginmanager.register(self)
        self._config.get_terminal_writer()._file = open(os.devnull, "w")
        for item, next_item in pairwise(chain(items, [None])):
            self._config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)

    def pytest_runtest_logreport(self, report):
        self._sender.send(
            self._config.hook.pytest_report_to_serializable(
                config=self._config, report=report
            )
        )
