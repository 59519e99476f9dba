"""The counters of the latest run of each job in this process."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Observation

_latest: dict[str, Mapping[str, int] | Observation] = {}


def publish(job: str, counters: Mapping[str, int] | Observation) -> None:
    """Keep a run's counters, or the observation that will hold them; known ones are logged too."""
    _latest[job] = counters
    if not isinstance(counters, Observation):
        logging.getLogger(__name__).info("%s: %s", job, dict(counters))


def latest(job: str) -> dict[str, int]:
    """The counters of the job's latest run; waits for the first action over rows that are still to be read."""
    counters = _latest[job]
    return {name: int(count) for name, count in (counters.get if isinstance(counters, Observation) else counters).items()}
