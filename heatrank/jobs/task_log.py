"""A persistent log of completed tasks that lets an interrupted job resume.

This is not a scheduler: tasks run only when triggered by the caller or an external scheduler.
"""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from heatrank.operators.relational import first_per_key
from heatrank.sinks.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

MAX_CONCURRENT_TASKS = 4

# A task's latest entry gives its state. A null row count means its output is being overwritten.
# Each entry has its own partition so that independent tasks can write to the log concurrently.
TASK_LOG = Table(
    "task_log",
    "task string, settings string, run int, row_count bigint, entry bigint",
    "entry",
)


@dataclass(frozen=True)
class Task:
    """An idempotent step whose ``action`` overwrites its stored output and returns it.

    A task is finished if it last ran with these ``settings`` and after all of its dependencies.
    """

    name: str
    action: Callable[[], DataFrame]
    needs: tuple[str, ...] = ()
    settings: str = ""


class TaskRun:
    """A single run of a task DAG. Tasks must be listed in topological order."""

    def __init__(self, warehouse: Warehouse, tasks: Sequence[Task]):
        self.warehouse = warehouse
        self.tasks = {task.name: task for task in tasks}
        warehouse.create_if_absent(TASK_LOG)
        latest_by_task = {
            entry.task: entry for entry in self._latest_entries().collect()
        }
        self.number = 1 + max(
            (entry.run for entry in latest_by_task.values()), default=0
        )
        self._last_entry = max(
            (entry.entry for entry in latest_by_task.values()), default=0
        )
        self._has_output = {
            name
            for name, entry in latest_by_task.items()
            if entry.row_count is not None
        }
        self._finished_at = {
            name: latest_by_task[name].entry
            for name in self._has_output & set(self.tasks)
            if latest_by_task[name].settings == self.tasks[name].settings
        }
        self._lock = threading.Lock()

    @property
    def finished(self) -> set[str]:
        """The names of the tasks whose stored output is up to date."""
        end_times = dict(self._finished_at)
        up_to_date = set()
        for name, task in self.tasks.items():
            if name in end_times and all(
                dep in up_to_date and end_times[dep] < end_times[name]
                for dep in task.needs
            ):
                up_to_date.add(name)
        return up_to_date

    def run(self, name: str) -> None:
        """Run one task, invalidating its downstream tasks until they are rerun."""
        if name not in self.tasks:
            raise ValueError(f"there is no task {name!r}, only {', '.join(self.tasks)}")
        task = self.tasks[name]
        if unmet_deps := [dep for dep in task.needs if dep not in self.finished]:
            raise ValueError(f"{name} has to wait for {', '.join(unmet_deps)}")
        if name in self._has_output:
            self._finished_at.pop(name, None)
            self._record(task, None)
        row_count = task.action().count()
        self._finished_at[name] = self._record(task, row_count)
        self._has_output.add(name)
        logger.info("run %d finished %s with %d rows", self.number, name, row_count)

    def run_all(self) -> None:
        """Run every task, including those already finished."""
        self._run_except(set())

    def resume(self) -> None:
        """Run every unfinished task."""
        self._run_except(self.finished)

    def report(self) -> DataFrame:
        """Return each finished task with the run that completed it and its output row count."""
        finished = (
            self._latest_entries().filter(col("task").isin(self.finished)).sort("entry")
        )
        return finished.select("task", col("run").alias("finished_in_run"), "row_count")

    def _run_except(self, skipped: set[str]) -> None:
        """Run all tasks not in ``skipped``.

        Independent tasks run concurrently, since one year's gzip files rarely saturate a cluster.
        """
        futures: dict[str, Future] = {}

        def run_when_ready(task: Task) -> None:
            for dep in set(task.needs) - skipped:
                futures[dep].result()
            self.run(task.name)

        with_session = inheritable_thread_target(self.warehouse.spark)
        with ThreadPoolExecutor(MAX_CONCURRENT_TASKS) as pool:
            for name, task in self.tasks.items():
                if name not in skipped:
                    futures[name] = pool.submit(with_session(run_when_ready), task)
        for future in futures.values():
            future.result()

    def _latest_entries(self) -> DataFrame:
        return first_per_key(self.warehouse.read(TASK_LOG), ["task"], [desc("entry")])

    def _record(self, task: Task, row_count: int | None) -> int:
        with self._lock:
            entry_id = self._last_entry = max(self._last_entry + 1, time.time_ns())
        values = task.name, task.settings, self.number, row_count, entry_id
        entry = self.warehouse.spark.range(0, 1, 1, 1).select(*map(lit, values))
        self.warehouse.replace_partition(
            TASK_LOG, entry.toDF(*TASK_LOG.columns()), entry_id
        )
        return entry_id
