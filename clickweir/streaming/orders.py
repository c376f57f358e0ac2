"""Streaming monitoring of orders awaiting payment."""

from datetime import timedelta

from pyspark.sql import functions as F

from clickweir.functions.times import SECOND
from clickweir.plans.orders import (
    CREATE,
    GRACE_PERIOD,
    REQUIRED_COLUMNS,
    OUTCOME_TABLES,
    PAY,
    PAYMENT_TIMEOUT,
    TIMEOUT_TABLES,
    has_event_type,
    compute_order_waits,
    classify_order_timeouts,
    classify_wait_outcomes,
    match_creates_to_payments,
)
from clickweir.sources.logs import ORDERS
from clickweir.streaming.ordering import process_ordered_events
from clickweir.streaming.run import LiveRun, MicroBatch, BatchHandler, flag_invalid_rows


def order_timeout_stream(
    run: LiveRun,
    orders: str,
    *,
    within: timedelta = PAYMENT_TIMEOUT,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Write each create event to ``paid`` when its payment arrives, or to ``timeouts`` if its deadline passes first."""

    def process_batch(batch: MicroBatch) -> None:
        creates = batch.cache(
            match_creates_to_payments(batch.with_carried("unpaid", batch.rows), within)
        )
        is_resolved = F.col("follower").isNotNull() | (F.col("deadline") <= batch.until)
        batch.route(
            classify_order_timeouts(creates.filter(is_resolved)), TIMEOUT_TABLES
        )
        batch.carry("unpaid", creates.filter(~is_resolved))

    _process_order_events(run, orders, process_batch, disorder)


def order_status_stream(
    run: LiveRun,
    orders: str,
    *,
    within: timedelta = PAYMENT_TIMEOUT,
    grace: timedelta = GRACE_PERIOD,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Classify orders into five outcomes, writing the two successful ones to ``paid`` and the rest to ``exceptions``.

    A create event waits ``within`` plus ``grace`` for a payment, and a payment waits ``grace`` for a create event.
    Duplicate events during a wait are ignored, and the order's state resets once the wait ends.
    """

    def process_batch(batch: MicroBatch) -> None:
        waits = batch.cache(
            compute_order_waits(
                batch.with_carried("waiting", batch.rows), within, grace
            )
        )
        is_resolved = F.col("ended_ts").isNotNull() | (F.col("deadline") < batch.until)
        batch.route(
            classify_wait_outcomes(waits.filter(is_resolved), within), OUTCOME_TABLES
        )
        event_type = F.when(F.col("side"), CREATE).otherwise(PAY).alias("event_type")
        batch.carry(
            "waiting",
            waits.filter(~is_resolved).select("order_id", "ts", "seq", event_type),
        )

    _process_order_events(run, orders, process_batch, disorder)


def _process_order_events(
    run: LiveRun, path: str, handler: BatchHandler, disorder: timedelta
) -> None:
    events = flag_invalid_rows(
        run.read(ORDERS, path), *REQUIRED_COLUMNS, only=has_event_type(CREATE, PAY)
    )
    process_ordered_events(
        run, events, handler, fields=["order_id", "event_type"], disorder=disorder
    )
