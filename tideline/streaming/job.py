"""A ready-to-start streaming query, bundled with a reader for its output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideline.functions.times import Duration, interval_text
from tideline.session import apply_defaults, get_streaming_defaults
from tideline.sources.files import Files
from tideline.sources.scratch import scratch_scope
from tideline.sources.tables import AppendTable, KeyedTable

_log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


class UpdatingInputError(ValueError):
    """Raised when a job that requires append-only input is given an updating stream."""


@contextmanager
def _default_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs, so that a query copies them at startup."""
    applied_keys = apply_defaults(spark, get_streaming_defaults(spark))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class BatchSink:
    """The sink used by ``for_each_batch``. Callbacks in ``then`` receive each batch ID after the batch is written."""

    output: AppendTable | KeyedTable
    process: Callable[[DataFrame, int], None]
    reuse: bool
    then: Sequence[Callable[[int], None]] = ()
    storing: Lock = field(default_factory=Lock, compare=False, repr=False)

    def __call__(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store_alone)

    def _store_alone(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write under a lock. Stopping a query does not interrupt Python, so a restart must wait for the in-flight batch."""
        with self.storing:
            self._store(batch_df, batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.has(batch_id):
            # Upstream stateful operators only commit their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            try:
                with scratch_scope():
                    self.process(
                        batch_df.persist() if self.reuse else batch_df, batch_id
                    )
            finally:
                batch_df.unpersist()
        for callback in self.then:
            callback(batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A stream, its sink and its job ``folder``. A restarted job resumes from the checkpoint in that folder."""

    stream: DataFrame
    folder: str
    sink: Callable[[DataFrame], DataStreamWriter]
    result: Callable[[], DataFrame]
    mode: str = "append"
    followers: Sequence[StreamJob] = ()

    def __post_init__(self):
        if not self.stream.isStreaming:
            raise ValueError(
                "expected a stream; for stored rows use the functions in tideline.operators"
            )

    def appended(self) -> DataFrame:
        """Return this job's appended rows as a stream, for downstream jobs attached with :meth:`feeding`."""
        return self._appended_table().outbox()

    def feeding(self, *downstream_jobs: StreamJob) -> StreamJob:
        """Chain this job to downstream jobs that read :meth:`appended`. The chain's result is that of the last job.

        Each job has its own checkpoint. A batch completes only after all downstream jobs have processed it, so batches
        propagate whole, one at a time, and no job runs ahead. Downstream jobs must be attached from the first batch.
        """
        table = self._appended_table()
        for job in downstream_jobs:
            if table.commits.versions and not Files(
                self.stream.sparkSession, job.folder
            ).exists("checkpoint"):
                raise ValueError(
                    f"{job.folder} has missed batches of {self.folder}; let it read that job's output"
                )
        table.use_outbox()
        return replace(
            self, followers=downstream_jobs, result=downstream_jobs[-1].result
        )

    def after_each_batch(self, callback: Callable[[int], None]) -> StreamJob:
        """Return a copy that runs ``callback(batch_id)`` after each batch is written, before any existing callbacks."""
        if not isinstance(self.sink, BatchSink):
            raise ValueError(
                "only a job that is built with for_each_batch can be replayed or followed"
            )
        return replace(self, sink=replace(self.sink, then=[callback, *self.sink.then]))

    @contextmanager
    def running(self, interval: Duration | None = None) -> Iterator[StreamingQuery]:
        """:meth:`start` this job and its downstream jobs, and stop them all when the context exits."""
        downstream = _DownstreamQueries(self.followers)

        def flush_outbox(batch_id: int) -> None:
            with downstream.paused():
                self._appended_table().release(batch_id)

        with ExitStack() as stack:
            stack.callback(downstream.stop)
            downstream.start()
            downstream.catch_up()
            standalone_job = (
                replace(self.after_each_batch(flush_outbox), followers=())
                if self.followers
                else self
            )
            query = standalone_job.start(interval)
            stack.callback(query.stop)
            yield query

    def start(self, interval: Duration | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` until stopped. Without an interval, process the available input and stop."""
        if self.followers:
            raise ValueError(
                "a job with followers is several queries; use run() or running()"
            )
        writer = (
            self.sink(self.stream)
            .outputMode(self.mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval_text(interval))
        try:
            with _default_streaming_conf(self.stream.sparkSession):
                return writer.start()
        except AnalysisException as error:
            if self.mode == "append" and (error.getCondition() or "").startswith(
                "STREAMING_OUTPUT_MODE"
            ):
                raise UpdatingInputError(
                    "this job needs append-only input, but its input rows can be revised"
                ) from error
            raise

    def run(self, interval: Duration | None = None) -> None:
        """:meth:`start` the job and log progress until it terminates. Without an ``interval`` it catches up and stops."""
        with self.running(interval) as query:
            while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                self._report(query)
            self._report(query)

    def drain(self) -> DataFrame:
        """Process all available input and return the result so far."""
        self.run()
        return self.result()

    def _appended_table(self) -> AppendTable:
        if not (
            isinstance(self.sink, BatchSink)
            and isinstance(self.sink.output, AppendTable)
        ):
            raise ValueError(
                "only a job that appends with for_each_batch can be followed"
            )
        return self.sink.output

    def _report(self, query: StreamingQuery) -> None:
        if _log.isEnabledFor(logging.INFO) and (progress := query.lastProgress):
            _log.info(
                "%s: batch %d, %d rows, %d ms",
                self.folder,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
            )


class _DownstreamQueries:
    """Manages the queries of the jobs that read an upstream job's outbox."""

    def __init__(self, jobs: Sequence[StreamJob]):
        self._jobs = jobs
        self._queries: list[StreamingQuery] = []
        self._started = ExitStack()
        self._changing = Lock()

    def start(self) -> None:
        self._queries = [
            self._started.enter_context(job.running("0 seconds")) for job in self._jobs
        ]

    def stop(self) -> None:
        with self._changing:
            self._started.close()

    def catch_up(self) -> None:
        for query in self._queries:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    "a follower was stopped; the batch stays in the outbox until the next start"
                )

    @contextmanager
    def paused(self) -> Iterator[None]:
        """Catch up, then pause within the context: a query fails if a folder is removed while it lists input files."""
        with self._changing:
            self.catch_up()
            self._started.close()
            yield
            self.start()
