"""Streaming reconciliation of payments and receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import SECOND, shift_timestamp
from clickweir.operators.frames import union_all_by_name
from clickweir.plans.payments import (
    AFTER,
    BEFORE,
    PAIR_COLUMNS,
    PAY,
    RECEIPT,
    RECONCILE_TABLES,
    has_transaction_id,
    interval_join_receipts,
    build_reconciliation,
    match_ledger_entries,
)
from clickweir.sources.logs import ORDERS, RECEIPTS
from clickweir.streaming.ordering import process_arrivals, process_ordered_events
from clickweir.streaming.run import LiveRun, MicroBatch, flag_invalid_rows

LEDGER_COLUMNS = ["side", "tx_id", "order_id", "pay_channel"]


def tx_reconcile_stream(
    run: LiveRun,
    orders: str,
    receipts: str,
    *,
    pay_wait: timedelta = AFTER,
    receipt_wait: timedelta = BEFORE,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Match payments and receipts one-to-one. The watermark advances with the slower of the two streams.

    Writes ``matched``, ``unmatched_pays``, ``unmatched_receipts`` and ``superseded``.
    """

    def reconcile_batch(batch: MicroBatch) -> None:
        match_results = batch.cache(
            match_ledger_entries(
                batch.with_carried("waiting", batch.rows), pay_wait, receipt_wait
            )
        )
        is_resolved = F.col("successor").isNotNull() | (F.col("deadline") < batch.until)
        batch.route(
            build_reconciliation(match_results.filter(is_resolved)), RECONCILE_TABLES
        )
        batch.carry("waiting", match_results.filter(~is_resolved))

    entries = _read_ledger_entries(run, orders, receipts)
    process_ordered_events(
        run,
        entries,
        reconcile_batch,
        fields=LEDGER_COLUMNS,
        disorder=disorder,
        feeds=[PAY, RECEIPT],
    )


def tx_interval_match_stream(
    run: LiveRun,
    orders: str,
    receipts: str,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Interval-join payments to receipts, writing each match to ``pairs`` as soon as both sides have arrived.

    Each batch is joined to the buffered rows that can still match. The join is salted to handle skewed transaction IDs.
    """

    def join_batch(batch: MicroBatch) -> None:
        new_entries = batch.usable(batch.rows, is_late=F.col("ts") < batch.since)
        entries = batch.with_carried(
            "recent",
            new_entries.select(
                "seq", "ts", *LEDGER_COLUMNS, F.lit(True).alias("is_new")
            ),
        )

        def select_side(side: str, column: str) -> DataFrame:
            is_new = F.col("is_new").alias(f"new_{side}")
            return entries.filter(F.col("side") == side).select(
                "tx_id", "seq", "ts", column, is_new
            )

        pairs = interval_join_receipts(
            select_side(PAY, "order_id"),
            select_side(RECEIPT, "pay_channel"),
            before,
            after,
        )
        batch.append(
            "pairs",
            pairs.filter(F.col("new_pay") | F.col("new_receipt")).select(PAIR_COLUMNS),
        )
        match_deadline = F.when(
            F.col("side") == PAY, shift_timestamp("ts", after)
        ).otherwise(shift_timestamp("ts", before))
        batch.carry(
            "recent",
            entries.filter(match_deadline >= batch.until).withColumn(
                "is_new", F.lit(False)
            ),
        )

    process_arrivals(
        run,
        _read_ledger_entries(run, orders, receipts),
        join_batch,
        disorder=disorder,
        feeds=[PAY, RECEIPT],
    )


def _read_ledger_entries(run: LiveRun, orders: str, receipts: str) -> DataFrame:
    entries = union_all_by_name(
        run.read(ORDERS, orders).withColumn("side", F.lit(PAY)),
        run.read(RECEIPTS, receipts).withColumn("side", F.lit(RECEIPT)),
    )
    return flag_invalid_rows(
        entries.withColumn("feed", F.col("side")), "ts", only=has_transaction_id()
    )
