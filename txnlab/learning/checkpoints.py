"""Save and restore training checkpoints so that interrupted runs can resume."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnlab.operators.batching import CHECKPOINT_EVERY
from txnlab.schemas import to_ddl
from txnlab.sources import filesystem

AUTO = "auto"
DEFAULT_MAX_CHECKPOINTS = 5

LOG_COLUMNS = {
    "step": "bigint",
    "epoch": "int",
    "attempt": "int",
    "n_seen": "bigint",
    "rate_factor": "double",
    "loss": "double",
}


class CheckpointManager:
    """Manage a run's checkpoints and training log. ``every`` is the checkpoint interval in steps.

    Checkpoints rotate through ``keep`` slots, overwriting the oldest. The most recent ones are
    retained across any number of restarts, and an interrupted write corrupts at most one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: int = CHECKPOINT_EVERY,
        keep: int = DEFAULT_MAX_CHECKPOINTS,
    ):
        if min(every, keep) < 1:
            raise ValueError(
                "the checkpoint interval and the number kept must be at least 1"
            )
        self.folder = folder
        self.every = every
        self._spark = spark
        slot_paths = (f"{folder}/slot-{i}.json" for i in range(1, keep + 1))
        self._step_in = {
            path: (filesystem.read_json(spark, path) or {}).get("step", 0)
            for path in slot_paths
        }

    def begin_attempt(self, run_id: str) -> int:
        """Increment and return the attempt number.

        Raises ``ValueError`` if the folder belongs to a different run.
        """
        path = f"{self.folder}/_run.json"
        run_metadata = filesystem.read_json(self._spark, path) or {
            "run": run_id,
            "attempts": 0,
        }
        if run_metadata["run"] != run_id:
            raise ValueError(
                f"{self.folder} is from a run with other data, settings or start model; "
                "give this run a checkpoint folder of its own"
            )
        attempt = run_metadata["attempts"] + 1
        filesystem.write_json(self._spark, path, {"run": run_id, "attempts": attempt})
        return attempt

    def steps(self) -> list[int]:
        """The steps that have a finished checkpoint, in rising order."""
        return sorted(filter(None, self._step_in.values()))

    def path(self, step: int) -> str:
        """Return the path of the checkpoint saved after ``step``."""
        for slot_path, saved_step in self._step_in.items():
            if saved_step == step:
                return slot_path
        raise FileNotFoundError(
            f"there is no finished checkpoint of step {step} in {self.folder}"
        )

    def save(self, step: int, state: dict[str, Any]) -> None:
        """Save the training state after ``step``."""
        oldest_path = min(self._step_in, key=self._step_in.get)
        slot_path = self.path(step) if step in self.steps() else oldest_path
        filesystem.write_json(self._spark, slot_path, state | {"step": step})
        self._step_in[slot_path] = step

    def restore(self, resume_from: str) -> dict[str, Any] | None:
        """Load the checkpoint identified by ``resume_from``, a step number or a path.

        ``AUTO`` loads the latest complete checkpoint, or returns ``None`` if there is none.
        """
        if resume_from == AUTO:
            paths = map(self.path, reversed(self.steps()))
            return next(
                filter(
                    None,
                    (
                        filesystem.read_json(self._spark, slot_path)
                        for slot_path in paths
                    ),
                ),
                None,
            )
        path = self.path(int(resume_from)) if resume_from.isdecimal() else resume_from
        state = filesystem.read_json(self._spark, path)
        if state is None:
            raise FileNotFoundError(f"there is no finished checkpoint at {path}")
        return state

    def log(self, entry: dict[str, Any]) -> None:
        """Write a log entry. Rerunning a step overwrites its previous entry."""
        filesystem.write_json(
            self._spark, f"{self.folder}/_log/steps/{entry['step']}.json", entry
        )

    def read_log(self) -> DataFrame:
        """Read the training log across all attempts."""
        log_df = self._spark.read.schema(to_ddl(LOG_COLUMNS)).json(
            f"{self.folder}/_log/steps"
        )
        return log_df.dropna()
