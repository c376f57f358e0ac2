"""Shared runtime for streaming jobs: file ingestion, quarantining of invalid rows and idempotent batch writes."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    MILLISECOND,
    SECOND,
    timestamp_literal,
)
from clickweir.operators.frames import union_all_by_name
from clickweir.session import scratch_scope, configure_session
from clickweir.sources.files import Location
from clickweir.sources.lines import (
    PARQUET,
    get_feed_column,
    stream_files,
    with_line_order,
    with_seq,
)
from clickweir.sources.logs import Log
from clickweir.sources.tables import MergeSpec, Output

FOLLOW, CATCH_UP, FINISH = "follow", "catch_up", "finish"
MODES = (FOLLOW, CATCH_UP, FINISH)
REJECTS_TABLE = "rejects"
# ``reason`` values for a valid row that the job filters out, and for a row that arrived too late.
UNWANTED, LATE = "unwanted", "late"
# The initial watermark, and the event time of the end-of-input marker row.
BEFORE_TIME, END_OF_TIME = 2 * CALENDAR_START, 2 * CALENDAR_END
OFFSET_LOG_VERSION = "v1"


class RejectedInputError(ValueError):
    """Raised when a strict run encounters an invalid or late row."""


def flag_invalid_rows(
    events: DataFrame, *required_columns: str, only: Column | None = None
) -> DataFrame:
    """Set ``reason`` on rows with a null in ``required_columns``, and flag other rows failing ``only`` as ``UNWANTED``.

    No rows are dropped yet: each still counts as a line of its feed and advances the watermark if it has a timestamp.
    """
    reasons = [
        F.when(F.col(name).isNull(), f"missing_{name}") for name in required_columns
    ]
    if only is not None:
        reasons.append(F.when(~only.eqNullSafe(True), UNWANTED))
    return events.withColumn("reason", F.coalesce("reason", *reasons))


@dataclass
class MicroBatch:
    """The rows of one micro-batch, with methods for writing its output and state. All writes are idempotent on replay.

    ``notes`` holds small JSON-serializable values, such as counters, that persist from one batch to the next.
    """

    run: "LiveRun"
    id: int
    rows: DataFrame
    notes: dict
    previous_watermark: timedelta = BEFORE_TIME
    watermark: timedelta = BEFORE_TIME
    cached: list[DataFrame] = field(default_factory=list)

    @property
    def since(self) -> Column:
        """The previous batch's watermark as a timestamp literal. Everything before it has been processed."""
        return timestamp_literal(self.previous_watermark)

    @property
    def until(self) -> Column:
        """The current watermark as a timestamp literal. No more rows with an earlier event time are expected."""
        return timestamp_literal(self.watermark)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the end of this batch, for reuse across multiple outputs."""
        self.cached.append(df.persist())
        return df

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``seq`` column that continues each feed's line numbering. ``df`` must be all of the batch's cached lines.

        The numbers match those a backfill assigns, regardless of batch boundaries.
        """
        if "origin" not in df.columns:
            return df
        line_offsets = Counter(self.notes.get("lines"))
        self.notes["lines"] = line_offsets + Counter(
            dict(df.groupBy(get_feed_column(df)).count().collect())
        )
        return self.cache(with_seq(df, line_offsets))

    def usable(self, df: DataFrame, is_late: Column | None = None) -> DataFrame:
        """Return the unflagged rows of a cached ``df``. Invalid and late rows go to ``rejects``, or fail a strict run."""
        if is_late is not None:
            df = df.withColumn("reason", F.coalesce("reason", F.when(is_late, LATE)))
        rejects = df.filter(F.col("reason") != UNWANTED)
        # The count also evaluates the whole batch, which Spark needs in order to commit its state, even on replay.
        reject_count = rejects.count()
        if reject_count and self.run.strict:
            sort_column = next(
                name
                for name in ("seq", "origin", "record_offset")
                if name in rejects.columns
            )
            first_reject = (
                rejects.orderBy(sort_column).select(F.to_json(F.struct("*"))).first()[0]
            )
            raise RejectedInputError(
                f"{reject_count} rows cannot be used, the first being {first_reject}"
            )
        if reject_count or self.id == 0:
            self.append(REJECTS_TABLE, rejects)
        return df.filter(F.col("reason").isNull()).drop("reason")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an output table."""
        self.run.output.table(name).append(df, self.id)
        self._echo(name, df)

    def route(
        self, df: DataFrame, statuses_by_table: Mapping[str, Collection[str]]
    ) -> None:
        """Append each row to the output table that lists its ``status``."""
        for name, statuses in statuses_by_table.items():
            self.append(name, df.filter(F.col("status").isin(*statuses)))

    def upsert(self, name: str, changes: DataFrame, merge_spec: MergeSpec) -> None:
        """Upsert ``changes`` into an output table; see ``Table.upsert``."""
        self.run.output.table(name).upsert(
            changes if changes.is_cached else self.cache(changes), self.id, merge_spec
        )
        self._echo(name, changes)

    def stored(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows that an upserted table held before this batch and that match ``df`` on ``keys``."""
        stored_df = self.run.output.table(name).read_before(
            self.id, like=df.select(*keys).distinct()
        )
        return df.limit(0) if stored_df is None else stored_df

    def in_stored_range(self, name: str) -> Column:
        """Return a predicate for rows within the range of an upserted table's first column before this batch."""
        return self.run.output.table(name).in_range_before(self.id)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save pending rows as state for the next batch. Does nothing after the end of input, when none are pending."""
        if self.watermark < CALENDAR_END:
            self.run.output.table(f"_carried/{name}").replace(df, self.id)

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state that an earlier batch last saved under ``name``."""
        state_df = self.run.output.table(f"_carried/{name}").read_before(self.id)
        if state_df is None or self.previous_watermark >= CALENDAR_END:
            return df
        return df.unionByName(state_df.select(df.columns))

    def _echo(self, name: str, df: DataFrame) -> None:
        if self.run.echo and not name.startswith("_"):
            df.select(F.lit(name).alias("output"), "*").show(
                self.run.echo, truncate=False
            )


BatchHandler = Callable[[MicroBatch], None]


@dataclass
class LiveRun:
    """Configures and runs a streaming job. The checkpoint is stored in ``output``, so reusing an output resumes the job.

    ``follow`` mode runs until stopped, triggering a batch every ``interval``. ``catch_up`` processes the available
    input and stops, leaving windows and pending matches open. ``finish`` also marks the input as complete, which
    closes them all. Invalid and late rows go to the ``rejects`` table, or fail a ``strict`` run. ``echo`` is the
    maximum number of rows to print for each write.
    """

    output: Output
    mode: str = FOLLOW
    input_format: str = PARQUET
    files_per_batch: int | None = None
    interval: timedelta = 10 * SECOND
    strict: bool = False
    echo: int = 0

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        configure_session(self.spark)

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    def read(self, log: Log, path: str) -> DataFrame:
        """Read ``log`` as a stream of decoded events, each with a rejection ``reason`` that is null if it is valid."""
        return log.decode(self.read_raw(log, path))

    def read_raw(self, log: Log, path: str) -> DataFrame:
        """Read ``log`` as a stream of raw rows or lines."""
        return stream_files(
            self.spark, path, self.input_format, log.schema, self.files_per_batch
        )

    def end_of_input(self) -> DataFrame:
        """Return a stream that is empty until a run finishes, then emits one marker row with ``is_end`` set."""
        self._end_folder.make_folder()
        return self.spark.readStream.text(self._end_folder.path).select(
            F.lit(True).alias("is_end")
        )

    def execute(
        self, events: DataFrame, handler: BatchHandler, numbered: bool = False
    ) -> None:
        """Call ``handler`` on each micro-batch of valid ``events``, adding ``seq`` to text lines if ``numbered``."""

        def process_batch(batch: MicroBatch) -> None:
            df = batch.cache(batch.rows)
            batch.rows = batch.usable(batch.numbered(df) if numbered else df)
            handler(batch)

        self.drive(events if numbered else _drop_filtered_rows(events), process_batch)

    def execute_stateful(
        self,
        events: DataFrame,
        stateful_transform: Callable[[DataFrame], DataFrame],
        handler: Callable[[MicroBatch, DataFrame], None],
        bypass_from: Column,
        output_mode: str = "append",
        when_idle: BatchHandler | None = None,
    ) -> None:
        """Apply ``stateful_transform`` to ``events`` under Spark's watermark and call ``handler`` on each micro-batch.

        Spark's stateful operators silently drop late events, so events are also routed around them. The second
        argument of ``handler`` holds the invalid events and those whose ``bypass_from`` time the watermark has reached.

        A no-data batch has no such events. ``when_idle``, if given, may handle it instead of ``handler``. It receives
        the uncached output of the stateful operator and must consume all of it exactly once.
        """
        results = stateful_transform(events.drop("line"))
        bypass = _drop_filtered_rows(events).select(
            F.struct(*events.columns).alias("_event"), bypass_from.alias("_from")
        )
        is_first_batch = True

        def process_batch(batch: MicroBatch) -> None:
            nonlocal is_first_batch
            batch.previous_watermark, batch.watermark = self._watermark(
                batch.id - 1
            ), self._watermark(batch.id)
            # when_idle must read the rows once: a run's first batch may be a replay that reads none, and echo rereads them.
            if (
                when_idle
                and not is_first_batch
                and not self.echo
                and self._is_idle(batch.id)
            ):
                batch.rows = batch.rows.select(results.columns)
                when_idle(batch)
                return
            is_first_batch = False
            is_result, is_invalid = (
                F.col("_event").isNull(),
                F.col("_event.reason").isNotNull(),
            )
            df = batch.cache(
                batch.rows.filter(
                    is_result | is_invalid | (F.col("_from") <= batch.since)
                )
            )
            batch.rows = df.filter(is_result).select(results.columns)
            handler(batch, with_line_order(df.filter(~is_result).select("_event.*")))

        self.drive(union_all_by_name(results, bypass), process_batch, output_mode)

    def drive(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Run the streaming query in the configured mode, calling ``handler`` on each micro-batch of ``stream``."""
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self._checkpoint.path)
            .foreachBatch(lambda df, batch_id: self._process(df, batch_id, handler))
        )
        if self.mode == FOLLOW:
            writer = writer.trigger(
                processingTime=f"{self.interval // MILLISECOND} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        if self.mode == FINISH and self._end_folder.exists():
            if self.files_per_batch:
                # Drain the backlog first, so the end-of-input marker is not processed ahead of pending files.
                writer.start().awaitTermination()
            if not (self._end_folder / "reached").exists():
                self._end_folder.write_text("reached", "end\n")
        writer.start().awaitTermination()

    @property
    def _checkpoint(self) -> Location:
        return self.output.folder / "_checkpoint"

    @property
    def _end_folder(self) -> Location:
        return self._checkpoint / "end-of-input"

    def _process(self, df: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        # The stream's own session has adaptive query execution off, so move the rows to the job's session via a view.
        view_name = f"batch_{uuid.uuid4().hex}"
        df.createGlobalTempView(view_name)
        df = self.spark.table(
            f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        previous_notes = self._notes_before(batch_id)
        batch = MicroBatch(
            self, batch_id, with_line_order(df), deepcopy(previous_notes)
        )
        try:
            with scratch_scope(self.spark):
                handler(batch)
        finally:
            for cached_df in reversed(batch.cached):
                cached_df.unpersist()
            self.spark.catalog.dropGlobalTempView(view_name)
        if batch.notes != previous_notes:
            self._checkpoint.write_text(
                "notes",
                json.dumps(
                    {"batch": batch_id, "before": previous_notes, "after": batch.notes}
                ),
            )

    def _notes_before(self, batch_id: int) -> dict:
        notes_file = self._checkpoint / "notes"
        if not notes_file.exists():
            return {}
        saved_notes = json.loads(notes_file.read_text())
        return saved_notes["after" if saved_notes["batch"] < batch_id else "before"]

    def _watermark(self, batch_id: int) -> timedelta:
        """Read Spark's watermark for a batch from the checkpoint, since ``foreachBatch`` does not expose it."""
        if batch_id < 0:
            return BEFORE_TIME
        metadata, _ = self._offset_log(batch_id)
        return metadata["batchWatermarkMs"] * MILLISECOND or BEFORE_TIME

    def _is_idle(self, batch_id: int) -> bool:
        """Return whether this is a no-data batch, triggered only because the previous batch advanced the watermark."""
        (_, previous_offsets), (_, current_offsets) = self._offset_log(
            batch_id - 1
        ), self._offset_log(batch_id)
        return previous_offsets == current_offsets

    def _offset_log(self, batch_id: int) -> tuple[dict, list[str]]:
        """Read a batch's metadata and per-source end offsets from Spark's offset log."""
        version, metadata, *offsets = (
            (self._checkpoint / f"offsets/{batch_id}").read_text().splitlines()
        )
        if version != OFFSET_LOG_VERSION:
            raise RuntimeError(
                f"cannot read the watermark from an offset log of version {version!r}"
            )
        return json.loads(metadata), offsets


def _drop_filtered_rows(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("reason").eqNullSafe(UNWANTED))
