"""Concurrent execution of load steps, with a run journal for resuming after a failure."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cache
from threading import Lock
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slotwise.sinks.snapshots import SnapshotTable
from slotwise.storage import list_dir, join_path, write_text

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"

_RUN_LEVEL_STEP = "run"


class RunJournal:
    """Track the status of a run's steps, with one small JSON file per attempt.

    The step and status are encoded in the file name, so resuming only needs a directory listing and is unaffected by
    partially written files. Use ``spark.read.json(folder)`` to query the journals of all runs as a table.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self.spark = spark
        self.run_id = run_id
        self.folder = join_path(folder, f"run_id={quote(run_id, safe='')}")

    def is_done(self, step: str) -> bool:
        """Return whether any attempt at the step has succeeded."""
        return any(
            file_name.startswith(f"{step}.{DONE}.")
            for file_name in list_dir(self.spark, self.folder)
        )

    def record(self, step: str, status: str, error: str | None = None) -> None:
        """Write a journal entry with the status of one attempt."""
        entry = {
            "step": step,
            "status": status,
            "error": error,
            "ended_at": datetime.now(timezone.utc).isoformat(),
        }
        write_text(
            self.spark,
            join_path(self.folder, f"{step}.{status}.{uuid.uuid4().hex}.json"),
            json.dumps(entry),
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot a DataFrame once per run. Retries read the same snapshot, even if the input has changed."""
        snapshot_table = SnapshotTable(self.spark, join_path(self.folder, f"_{name}"))
        return (
            snapshot_table.read()
            if snapshot_table.current()
            else snapshot_table.publish(df)
        )

    def is_complete(self) -> bool:
        """Return whether the whole run has been marked as done."""
        return self.is_done(_RUN_LEVEL_STEP)

    def record_completion(self) -> None:
        """Mark the whole run as done, unless it is already marked."""
        if not self.is_complete():
            self.record(_RUN_LEVEL_STEP, DONE)


def compute_once(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize a DataFrame across steps. The first caller computes it while others block; on error, the next retries."""
    lock, cached_compute = Lock(), cache(compute)

    def get_or_compute() -> DataFrame:
        with lock:
            return cached_compute()

    return get_or_compute


def run_steps(
    journal: RunJournal, steps: Mapping[str, Callable[[], object]]
) -> dict[str, str]:
    """Run steps concurrently, skipping those marked as done in the journal. A failed step does not stop the others.

    Waits for all steps, then returns ``done``, ``failed`` or ``skipped`` for each. Steps must be idempotent.
    """

    def run_step(name: str) -> str:
        if journal.is_done(name):
            return SKIPPED
        try:
            steps[name]()
        except Exception as error:
            log.exception("step %s of run %s failed", name, journal.run_id)
            journal.record(name, FAILED, f"{type(error).__name__}: {error}")
            return FAILED
        journal.record(name, DONE)
        return DONE

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(journal.spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}
