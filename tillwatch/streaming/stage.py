"""Lifecycle shared by all streaming stages: start, catch up, stop and resume."""

import math
from abc import ABC, abstractmethod
from itertools import pairwise
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.runtime.workspace import saved_and_counted, temporary_steps
from tillwatch.schemas import LONG, build_schema
from tillwatch.sources.commits import Commits
from tillwatch.sources.logs import AppendLog

DEFAULT_WAIT_SECONDS = 3.0


class Stage(ABC):
    """Base class for stages that process a stream in micro-batches.

    Progress is committed to ``checkpoint`` only after a batch succeeds. A failed or interrupted batch is
    replayed with the same label, which logs and tables use as an idempotency key to skip completed writes.
    Spark cannot prune the columns of a batch, so ``stream`` should select only the required columns.

    With ``batch_rows``, each batch is split into chunks of roughly that many rows, processed in
    ``sequence_col`` order. Unlike limiting the number of files per trigger, this never reorders rows.
    """

    def __init__(
        self,
        stream: DataFrame,
        checkpoint: str,
        batch_rows: int | None = None,
        sequence_col: str = "message_id",
    ):
        self._stream = stream
        self._checkpoint = checkpoint
        self._batch_rows = batch_rows
        self._numbered_by = sequence_col
        self._between_batches = Event()
        self._between_batches.set()
        self.query: StreamingQuery | None = None

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one batch. Implementations must be idempotent for a given ``label``."""

    def start(self, wait_seconds: float = DEFAULT_WAIT_SECONDS) -> StreamingQuery:
        """Start the query in the background with a trigger interval of ``wait_seconds``."""
        self.query = self._run(
            processingTime=f"{round(wait_seconds * 1000)} milliseconds"
        )
        return self.query

    def catch_up(self) -> None:
        """Process all available data, then return."""
        self._run(availableNow=True).awaitTermination()

    def halt(self) -> None:
        """Stop the background query after the current batch finishes, leaving pending data for the next run."""
        if self.query is not None:
            self._between_batches.wait()
            self.query.stop()
            self.query = None

    def stop(self) -> None:
        """Stop the background query and process any pending data."""
        self.halt()
        self.catch_up()

    def _run(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._stream.writeStream.foreachBatch(self._process_labelled)
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _process_labelled(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the query ID stored in the checkpoint keeps labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self._between_batches.clear()
        try:
            with temporary_steps():
                process = (
                    self._process_in_portions if self._batch_rows else self.process
                )
                process(batch, f"{query_id}-{batch_id:012d}")
        finally:
            self._between_batches.set()

    def _process_in_portions(self, batch: DataFrame, label: str) -> None:
        """Process a batch in chunks, logging their bounds first and committing each chunk so a retry can resume."""
        saved_batch, row_count = saved_and_counted(batch)
        seq_num = F.col(self._numbered_by)
        num_chunks = math.ceil(row_count / self._batch_rows)
        bounds_log = AppendLog(
            batch.sparkSession,
            f"{self._checkpoint}/portion_ends",
            build_schema(end=LONG),
        )
        chunk_commits = Commits(
            batch.sparkSession, f"{self._checkpoint}/finished_portions"
        )
        if num_chunks <= 1 and not bounds_log.has(label):
            return self.process(saved_batch, label)
        probabilities = [(i + 1) / num_chunks for i in range(num_chunks)]
        quantiles = F.percentile_approx(
            F.zeroifnull(seq_num), probabilities, 100 * num_chunks
        )
        bounds_log.append(
            saved_batch.select(F.explode(F.array_distinct(quantiles)).alias("end")),
            label,
        )
        for prev_end, end in pairwise(
            [None, *sorted(row.end for row in bounds_log.read(label).collect())]
        ):
            if not chunk_commits.has(chunk_label := f"{label}-to-{end}"):
                in_chunk = (
                    seq_num.isNull() | (seq_num <= end)
                    if prev_end is None
                    else seq_num.between(prev_end + 1, end)
                )
                with temporary_steps():
                    self.process(saved_batch.where(in_chunk), chunk_label)
                chunk_commits.add_empty(chunk_label)
