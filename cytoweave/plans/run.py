"""Output paths and phase logging for a pipeline run."""

import json
import re
import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cytoweave.plans.parameters import Parameters
from cytoweave.sources import files
from cytoweave.sources.outputs import Draft, Output, open_output
from cytoweave.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Run:
    """Context for a pipeline run. Stages write their outputs to `<output_dir>/<name>_<kind>`.

    `on_write` is called after each table is written. `inputs` identifies the stage's input data and is
    recorded with the output, so that a later run can decide whether to rerun the stage.
    """

    spark: SparkSession
    output_dir: str
    name: str
    on_write: Callable[[str, str], None] | None = None
    inputs: dict[str, Any] | None = None

    def __post_init__(self):
        if not str(self.output_dir or ""):
            raise ValueError("an output folder is required")
        if not re.fullmatch(r"[^\W_][\w.+-]*", self.name or ""):
            raise ValueError(
                f"name must be a plain file name that starts with a letter or digit; got {self.name!r}"
            )

    def path(self, kind: str) -> str:
        return files.join(self.output_dir, f"{self.name}_{kind}")

    def draft(self, kind: str) -> Draft:
        return Draft(self.spark, self.path(kind), on_write=self.on_write)

    def open(self, kind: str) -> Output:
        return open_output(self.spark, self.path(kind))

    def recipe(self, parameters: Parameters) -> dict[str, Any]:
        return {"inputs": self.inputs, "parameters": asdict(parameters)}


class PhaseLog:
    """Log of the phase start and end events for one stage attempt, written as they occur.

    Each event is a separate JSON file in `<name>_phases`, so the log works on file systems without
    append support and can be read as a streaming file source.
    """

    def __init__(self, run: Run):
        self._run = run
        self._run_id = secrets.randbits(63)
        self._sequence = count(1)

    @contextmanager
    def phase(self, name: str) -> Iterator[dict[str, Any]]:
        """Log start and end events, even on failure. Metrics added to the yielded dict are logged with the end event."""
        metrics = {}
        self._write(name, "start", {})
        try:
            yield metrics
        finally:
            self._write(name, "end", metrics)

    def _write(self, phase: str, event_type: str, metrics: dict[str, Any]) -> None:
        event = {
            "run_id": self._run_id,
            "seq": next(self._sequence),
            "phase": phase,
            "mark": event_type,
            "ts": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f"),
            "attrs": json.dumps(metrics) if metrics else None,
        }
        file_name = f"{event['run_id']}-{event['seq']:03d}.json"
        files.create_text(
            self._run.spark, self._run.path("phases"), file_name, json.dumps(event)
        )


def read_phase_log(run: Run) -> DataFrame:
    """Read the events of all attempts under this run's name, using the phase_events schema plus `seq`."""
    return run.spark.read.schema(f"{SCHEMAS['phase_events']}, seq int").json(
        run.path("phases")
    )
