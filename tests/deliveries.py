"""Helpers that feed the edge-case logs to a streaming job in batches, with restarts and injected failures."""

import inspect
import random
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from clickweir.functions.times import SECOND
from clickweir.sources.tables import Output, Table
from clickweir.streaming.run import CATCH_UP, FINISH, REJECTS_TABLE, LiveRun
from clickweir.streaming.shoppers import cart_conversion_stream
from tests import odd_logs

# Cutoffs fall in dense traffic, so bursts, waits, windows and the click limit all span a batch boundary.
DELIVERY_CUTOFFS = [odd_logs.MIDNIGHT + 4, odd_logs.MIDNIGHT + 903]
MAX_OUT_OF_ORDERNESS = 2 * SECOND


def split(
    table_name: str, rows: list[tuple], in_order: bool = False
) -> list[list[tuple]]:
    """Split rows into three input batches.

    Unless split in order, timestamped rows are delayed by up to ``MAX_OUT_OF_ORDERNESS`` and may land in the
    next batch. Duplicates within a batch always move to the next one, if there is one.
    """
    if in_order or table_name in ("access_log", "feed_lines"):
        batch_size = len(rows) // 3
        return [
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        ]
    rng = random.Random(table_name)
    batches = [[], [], []]
    for row in rows:
        arrival_time = (
            _get_event_seconds(table_name, row)
            + rng.random() * MAX_OUT_OF_ORDERNESS.total_seconds()
        )
        batch_index = sum(arrival_time >= cutoff for cutoff in DELIVERY_CUTOFFS)
        batches[min(batch_index + (row in batches[batch_index]), 2)].append(row)
    return batches


def _get_event_seconds(table_name: str, row: tuple) -> float:
    if table_name != "topic_records":
        return (row[-1] or 0) / (1000 if table_name == "marketing_log" else 1)
    ts_match = re.match(r"(?:[^,]*,){4}(\+?[0-9]+)", row[3] or "")
    return int(ts_match[1]) if ts_match else 0


def write_input_file(base_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Write ``rows`` as a new Parquet file in the table's directory and return the directory path."""
    table_dir = base_dir / table_name
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        odd_logs.table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


@contextmanager
def crash_after_writes(count: int) -> Iterator[None]:
    """Make a job fail right after ``count`` completed writes, excluding writes to the rejects table."""
    original_publish = Table._publish
    completed_writes = []

    def publish_then_fail(table: Table, name: str, write: Callable) -> bool:
        is_new = original_publish(table, name, write)
        if is_new and not table.folder.path.endswith(REJECTS_TABLE):
            completed_writes.append(name)
            if len(completed_writes) == count:
                raise OSError("planned crash")
        return is_new

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


def make_crashing_replay(
    base_dir: Path, writes_before_crash: int = 1
) -> Callable[..., Output]:
    """Return a ``replay`` replacement that runs the job once per batch and crashes it once after the first batch."""

    def replay(
        spark: SparkSession, _data_dir: str, job: Callable, *tables: str, **options
    ) -> Output:
        in_order = job is cart_conversion_stream
        if not in_order and "disorder" in inspect.signature(job).parameters:
            options.setdefault("disorder", MAX_OUT_OF_ORDERNESS)
        rows_by_table = odd_logs.generate_edge_case_rows()
        paths = [str(base_dir / table_name) for table_name in tables]
        batch_indices = iter(range(3))

        def run_next_batch(mode: str) -> None:
            for batch_index, table_name in product(islice(batch_indices, 1), tables):
                write_input_file(
                    base_dir,
                    table_name,
                    split(table_name, rows_by_table[table_name], in_order)[batch_index],
                )
            job(
                LiveRun(Output(spark, str(base_dir / "output")), mode),
                *paths,
                **options,
            )

        run_next_batch(CATCH_UP)
        with crash_after_writes(writes_before_crash):
            run_next_batch(CATCH_UP)
            # Only reached if the job had nothing to write for the second batch.
            run_next_batch(FINISH)
        run_next_batch(FINISH)
        return Output(spark, str(base_dir / "output"))

    return replay
