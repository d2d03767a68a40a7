"""Track the started and finished steps of a run so that it can resume after a failure."""

import logging
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import datetime

from tillhouse.functions.times import utc_now
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import tidy_scratch
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunLog:
    """Step status stored as marker files in the warehouse's ``_runs`` folder, keyed by run timestamp."""

    def __init__(self, warehouse: Warehouse, run_at: datetime) -> None:
        self._files = Files(warehouse.spark)
        self._folder = f"{warehouse.location}/_runs/{run_at:%Y%m%dT%H%M%S.%f}"

    def started(self, step: str) -> bool:
        return self._files.exists(f"{self._folder}/{step}.started")

    def finished(self, step: str) -> bool:
        return self._files.exists(f"{self._folder}/{step}.finished")

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already finished. ``action`` must be idempotent.

        If it returns a dataclass, such as a load's row counts, that is saved in the marker file.
        """
        if self.finished(step):
            log.info("%s: finished earlier", step)
            return
        if not self.started(step):
            self._mark(step, "started")
        with tidy_scratch():
            outcome = action()
        self._mark(step, "finished", str(outcome) if is_dataclass(outcome) else None)

    def _mark(self, step: str, event: str, outcome: str | None = None) -> None:
        log.info("%s: %s", step, event)
        record = {"step": step, "event": event, "at": utc_now(), "outcome": outcome}
        self._files.create_json(f"{self._folder}/{step}.{event}", record)
