"""Replay a stored table through a streaming job, ordered and batched by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.functions.times import Duration, to_millis
from tideline.sources.files import Files
from tideline.sources.loads import LOAD_COLUMN, ReadPosition, find_pending_loads
from tideline.streaming.job import StreamJob

_INBOX, _PLANS = "inbox", "plans"


class Replay:
    """A file stream with one micro-batch per ``period`` of ``arrival_time``, so watermarks advance as they did live.

    ``rows`` must also have ``seq``, and is partitioned in one pass without a shuffle. Using ``maxFilesPerTrigger``
    would require each load to be a single file, written by one task. Reopening the same ``folder`` stages the rows
    that have arrived since the last run; those in the period where that run ended form a separate batch.
    """

    def __init__(self, rows: DataFrame, folder: str, period: Duration = "1 hour"):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._files = Files(self._spark, folder)
        plan_files = self._files.names(_PLANS)
        self._plan = {"position": ReadPosition(), "next_batch": 0, "loads": {}}
        if plan_files:
            self._plan = self._files.read_json(f"{_PLANS}/{plan_files[-1]}")
        self._stage_new_rows(rows, period)

    @property
    def stream(self) -> DataFrame:
        """The streaming DataFrame to use as the job's input."""
        self._files.make_folder(_INBOX)
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._files.path(_INBOX))

    def continues(self, batch_id: int) -> bool:
        """Return whether a batch continues the same period as the previous batch."""
        return self._plan["loads"][str(batch_id)]["continues"]

    def play(self, job: StreamJob) -> DataFrame:
        """Replay the remaining loads, one at a time, through a job built on :attr:`stream` and return its result.

        Each batch delivers the next load as its last step, and the first load is delivered while the job is stopped.
        The source is not listing files at those points, so it never sees a partial load, even on file systems
        without atomic directory renames.
        """
        replay_job = job.after_each_batch(lambda batch_id: self._deliver(batch_id + 1))
        self._deliver(0)
        while True:
            with replay_job.running("0 seconds") as query:
                query.processAllAvailable()
            if not (pending_batch_ids := self._waiting()):
                return job.result()
            self._deliver(min(pending_batch_ids))

    def _stage_new_rows(self, rows: DataFrame, period: Duration) -> None:
        position = ReadPosition(*self._plan["position"])
        first_batch_id = self._plan["next_batch"]
        if not (pending_loads := find_pending_loads(rows, position, period)):
            return
        staging_dir = self._files.new_folder("loads")
        numbered_df = rows.filter(position.is_ahead()).withColumn(
            LOAD_COLUMN, position.load_number(period)
        )
        numbered_df.write.partitionBy(LOAD_COLUMN).parquet(staging_dir.path)

        # Keep the last delivered load in the plan, because its batch may need to be retried.
        min_retained_id = min(self._waiting(), default=first_batch_id) - 1
        loads = {
            batch_key: load
            for batch_key, load in self._plan["loads"].items()
            if int(batch_key) >= min_retained_id
        }
        for batch_id, load_number in enumerate(pending_loads, first_batch_id):
            is_continuation = (
                position.arrival is not None
                and load_number == position.arrival // to_millis(period)
            )
            loads[str(batch_id)] = {
                "folder": f"{staging_dir.name}/{LOAD_COLUMN}={load_number}",
                "continues": is_continuation,
            }
        self._plan = {
            "position": pending_loads[max(pending_loads)],
            "next_batch": first_batch_id + len(pending_loads),
            "loads": loads,
        }
        self._files.write_json(f"{_PLANS}/{first_batch_id:012d}.json", self._plan)

    def _waiting(self) -> list[int]:
        return [
            int(batch_key)
            for batch_key, load in self._plan["loads"].items()
            if self._files.exists(load["folder"])
        ]

    def _deliver(self, batch_id: int) -> None:
        load = self._plan["loads"].get(str(batch_id))
        if load and self._files.exists(load["folder"]):
            self._files.rename(load["folder"], f"{_INBOX}/{batch_id}")
