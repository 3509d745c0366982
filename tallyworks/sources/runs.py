"""Checkpointing for resumable multi-step runs."""

import hashlib
from collections.abc import Callable

from tallyworks.sources.storage import Location

FINISHED_MARKER = "finished"


def get_run_checkpoint_dir(runs_dir: Location, *parameters: object) -> Location:
    """Return a run's checkpoint directory, reusing the last run's if it is unfinished and had the same parameters."""
    fingerprint = hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]
    run_ids = runs_dir.names()
    if (
        run_ids
        and run_ids[-1].endswith(fingerprint)
        and not (runs_dir / run_ids[-1] / FINISHED_MARKER).exists()
    ):
        return runs_dir / run_ids[-1]
    run_dir = runs_dir / f"{len(run_ids):08d}-{fingerprint}"
    (run_dir / "parameters").write_text(" ".join(map(str, parameters)))
    return run_dir


def run_step_once(marker: Location, step: Callable[[], object]) -> None:
    """Run ``step`` and write its completion ``marker``. Skip the step if the marker already exists."""
    if not marker.exists():
        step()
        marker.write_text()
