"""Reconciliation of payments against payment provider receipts.

A payment is any order event with a transaction ID. A receipt is on time if its timestamp falls in the
tolerance interval from ``pay_ts - before`` to ``pay_ts + after``, both inclusive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.times import (
    SECOND,
    ZERO,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from clickweir.operators.frames import union_all_by_name
from clickweir.operators.joins import band_join, asof_join
from clickweir.operators.sequences import match_event_pairs
from clickweir.operators.timeline import Timeline, count_before, last_before
from clickweir.plans.events import drop_nulls
from clickweir.plans.orders import PAYMENT_TIMEOUT, get_first_events
from clickweir.session import materialize

BEFORE, AFTER = 3 * SECOND, 5 * SECOND
PAY, RECEIPT = "pay", "receipt"
# Sorting by side puts a payment before a receipt with the same timestamp.
LEDGER_SORT_COLUMNS = ["ts", "side", "seq"]
MATCHED, SUPERSEDED = "matched", "superseded"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
PAIR_COLUMNS = [
    "tx_id",
    "pay_seq",
    "order_id",
    "pay_ts",
    "receipt_seq",
    "pay_channel",
    "receipt_ts",
]

# Map each output table to the statuses routed to it.
RECONCILE_TABLES = {
    "matched": [MATCHED],
    "unmatched_pays": [UNMATCHED_PAY],
    "unmatched_receipts": [UNMATCHED_RECEIPT],
    "superseded": [SUPERSEDED],
}


def has_transaction_id() -> Column:
    """Return a predicate for rows with a transaction ID. An empty string counts as missing."""
    return F.col("tx_id") != ""


def filter_transactions(events: DataFrame) -> DataFrame:
    """Return the order events or receipts that have both a timestamp and a transaction ID."""
    return drop_nulls(events, "ts").filter(has_transaction_id())


def build_ledger(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts, tagging each row's source in ``side``."""
    return filter_transactions(
        union_all_by_name(
            orders.withColumn("side", F.lit(PAY)),
            receipts.withColumn("side", F.lit(RECEIPT)),
        )
    )


def match_ledger_entries(
    ledger: DataFrame, pay_wait: timedelta | None, receipt_wait: timedelta | None
) -> DataFrame:
    """Run ``match_event_pairs`` on the output of ``build_ledger``, with a timeout per side. None means no timeout."""

    def compute_deadline(timeout: timedelta | None) -> Column:
        return (
            F.lit(None).cast("timestamp")
            if timeout is None
            else shift_timestamp("ts", timeout)
        )

    deadline = F.when(F.col("side") == PAY, compute_deadline(pay_wait)).otherwise(
        compute_deadline(receipt_wait)
    )
    return match_event_pairs(
        ledger.drop("event_type").withColumn("deadline", deadline),
        ["tx_id"],
        LEDGER_SORT_COLUMNS,
    )


def build_reconciliation(match_results: DataFrame) -> DataFrame:
    """Reshape the output of ``match_ledger_entries`` into pairs and unpaired rows, with nulls for a missing side."""
    current = F.struct(*match_results.schema["successor"].dataType.names)
    successor = F.col("successor")
    is_pay = F.col("side") == PAY
    counterpart = F.when(successor["side"] != F.col("side"), successor)
    status = (
        F.when(counterpart.isNotNull(), MATCHED)
        .when(successor.isNotNull(), SUPERSEDED)
        .when(is_pay, UNMATCHED_PAY)
        .otherwise(UNMATCHED_RECEIPT)
    )
    pairs = match_results.select(
        status.alias("status"),
        "tx_id",
        F.when(is_pay, current).otherwise(counterpart).alias("pay"),
        F.when(is_pay, counterpart).otherwise(current).alias("receipt"),
    )
    fields = (
        "pay.seq",
        "pay.order_id",
        "pay.ts",
        "receipt.seq",
        "receipt.pay_channel",
        "receipt.ts",
    )
    return pairs.select("status", "tx_id", *fields).toDF("status", *PAIR_COLUMNS)


def tx_reconcile(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    pay_wait: timedelta = AFTER,
    receipt_wait: timedelta = BEFORE,
) -> DataFrame:
    """Match payments and receipts one-to-one within each side's timeout. Every row appears exactly once.

    A pending row is superseded when another row from the same side arrives for the same transaction.
    """
    return build_reconciliation(
        match_ledger_entries(build_ledger(orders, receipts), pay_wait, receipt_wait)
    )


def tx_reconcile_unlimited(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match payments and receipts one-to-one with no timeout, for final reconciliation."""
    return build_reconciliation(
        match_ledger_entries(build_ledger(orders, receipts), None, None)
    )


def interval_join_receipts(
    payments: DataFrame, receipts: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Join payments to receipts on ``tx_id`` within the tolerance interval, using ``band_join``."""
    payments = payments.withColumnsRenamed({"seq": "pay_seq", "ts": "pay_ts"})
    receipts = receipts.withColumnsRenamed({"seq": "receipt_seq", "ts": "receipt_ts"})
    return band_join(
        payments, receipts, "tx_id", ("pay_ts", "receipt_ts"), -before, after
    )


def tx_interval_match(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Join each payment to every on-time receipt for the same transaction."""
    return interval_join_receipts(
        filter_transactions(orders), filter_transactions(receipts), before, after
    ).select(PAIR_COLUMNS)


def tx_timeline(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each transaction's events, numbered in time order, with the seconds since the previous event."""
    timeline = Timeline.of(
        build_ledger(orders, receipts), ["tx_id"], LEDGER_SORT_COLUMNS
    )
    steps = timeline.scan(earlier=count_before(), last_ts=last_before(F.col("ts"))).rows
    step = (F.col("earlier") + 1).alias("step")
    gap = seconds_between("last_ts", "ts").alias("gap_s")
    return steps.select(
        "side", "seq", "tx_id", "ts", "order_id", "event_type", "pay_channel", step, gap
    )


def unmatched_pays(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Return the payments without an on-time receipt, with the offset of the nearest receipt, if any."""
    payments = asof_join(
        filter_transactions(orders),
        _select_transaction_times(receipts),
        ["tx_id"],
        F.col("ts"),
        tie_is_before=False,
    )
    classified = _with_timing(
        payments,
        seconds_between("ts", "before.ts"),
        seconds_between("ts", "after.ts"),
        before,
        after,
    )
    unmatched = classified.filter(~F.col("in_time")).withColumnsRenamed(
        {"seq": "pay_seq", "ts": "pay_ts"}
    )
    return unmatched.select(
        "pay_seq", "order_id", "event_type", "tx_id", "pay_ts", "nearest_offset_s"
    )


def unmatched_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Return the receipts that are not on time for any payment, with their offset from the nearest payment, if any."""
    classified = _classify_receipt_timing(orders, receipts, before, after)
    unmatched = classified.filter(~F.col("in_time")).withColumnsRenamed(
        {"seq": "receipt_seq", "ts": "receipt_ts"}
    )
    return unmatched.select(
        "receipt_seq", "tx_id", "pay_channel", "receipt_ts", "nearest_offset_s"
    )


def channel_settlement_daily(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Count the receipts per day and provider that are on time, are mistimed or have no payment."""
    has_payment = F.col("nearest_offset_s").isNotNull()
    return (
        _classify_receipt_timing(orders, receipts, before, after)
        .groupBy(utc_day("ts").alias("receipt_day"), "pay_channel")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if("in_time").alias("in_time"),
            F.count_if(has_payment & ~F.col("in_time")).alias("mistimed"),
            F.count_if(~has_payment).alias("no_payment"),
        )
        .withColumn("in_time_share", F.col("in_time") / F.col("receipts"))
    )


def receipt_offset_profile(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Build a per-provider histogram of receipt offsets from the nearest payment, for tuning the tolerance interval.

    ``timing`` is ``in_time``, ``early``, ``late`` or ``no_payment``. Outside the interval, bins double in width
    moving away from its bounds. ``covered_share`` is the share of all the provider's receipts that would be on
    time if the interval were extended, on that side only, to include the bin. It is null for receipts without
    a payment, since no interval covers them.
    """
    offset = F.col("nearest_offset_s")
    lower_bound = -(before // SECOND)
    upper_bound = after // SECOND
    unmatched_timing = (
        F.when(offset.isNull(), "no_payment")
        .when(offset < 0, "early")
        .otherwise("late")
    )
    timing = F.when(F.col("in_time"), "in_time").otherwise(unmatched_timing)
    excess_s = F.when(
        ~F.col("in_time"), F.greatest(lower_bound - offset, offset - upper_bound)
    )
    bins = (
        _classify_receipt_timing(orders, receipts, before, after)
        .groupBy(
            "pay_channel",
            timing.alias("timing"),
            F.pow(2, F.length(F.bin(excess_s)) - 1).cast("long").alias("near"),
        )
        .agg(F.count("*").alias("receipts"))
    )

    def choose_by_timing(**values: Column | int) -> Column:
        return F.coalesce(
            *(F.when(F.col("timing") == name, value) for name, value in values.items())
        )

    # Window partitions stay small: each provider has fewer than 100 bins.
    provider_spec = Window.partitionBy("pay_channel")
    bin_min = F.col("near")
    bin_max = 2 * F.col("near") - 1
    on_time_count = F.coalesce(
        F.sum(choose_by_timing(in_time=F.col("receipts"))).over(provider_spec), F.lit(0)
    )
    cumulative_count = on_time_count + F.sum("receipts").over(
        Window.partitionBy("pay_channel", "timing").orderBy("near")
    )
    covered_count = choose_by_timing(
        early=cumulative_count, in_time=on_time_count, late=cumulative_count
    )
    return bins.select(
        "pay_channel",
        "timing",
        choose_by_timing(
            early=lower_bound - bin_max, in_time=lower_bound, late=upper_bound + bin_min
        ).alias("from_offset_s"),
        choose_by_timing(
            early=lower_bound - bin_min, in_time=upper_bound, late=upper_bound + bin_max
        ).alias("to_offset_s"),
        "receipts",
        (covered_count / F.sum("receipts").over(provider_spec)).alias("covered_share"),
    )


def order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    within: timedelta = PAYMENT_TIMEOUT,
    before: timedelta = BEFORE,
    after: timedelta = AFTER,
) -> DataFrame:
    """Return each order's settlement status from its first create, first payment and that payment's first on-time receipt."""
    first_events = get_first_events(orders, "tx_id").select(
        "order_id",
        F.col("create.ts").alias("create_ts"),
        F.col("pay.ts").alias("pay_ts"),
        "pay.seq",
        "pay.tx_id",
    )
    first_events = materialize(first_events)
    has_tx_id = F.coalesce(has_transaction_id(), F.lit(False))
    joined = asof_join(
        first_events.filter(has_tx_id),
        filter_transactions(receipts),
        ["tx_id"],
        shift_timestamp("pay_ts", -before),
        tie_is_before=False,
    )
    receipt = F.when(
        F.col("after.ts") <= shift_timestamp("pay_ts", after), F.col("after")
    )
    settlement = (
        F.when(F.col("pay_ts").isNull(), "unpaid")
        .when(receipt.isNotNull(), "confirmed")
        .when(F.coalesce("before", "after").isNull(), "no_receipt")
        .otherwise("mistimed")
    )
    return union_all_by_name(joined, first_events.filter(~has_tx_id)).select(
        "order_id",
        "create_ts",
        "pay_ts",
        F.coalesce(
            F.col("pay_ts") < shift_timestamp("create_ts", within), F.lit(False)
        ).alias("paid_in_time"),
        settlement.alias("settlement"),
        receipt["pay_channel"].alias("pay_channel"),
        receipt["ts"].alias("receipt_ts"),
    )


def _select_transaction_times(events: DataFrame) -> DataFrame:
    return filter_transactions(events).select("tx_id", "ts", "seq")


def _classify_receipt_timing(
    orders: DataFrame, receipts: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    joined = asof_join(
        filter_transactions(receipts),
        _select_transaction_times(orders),
        ["tx_id"],
        F.col("ts"),
        tie_is_before=True,
    )
    return _with_timing(
        joined,
        seconds_between("after.ts", "ts"),
        seconds_between("before.ts", "ts"),
        before,
        after,
    )


def _with_timing(
    df: DataFrame,
    early_offset: Column,
    late_offset: Column,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Add ``in_time`` and ``nearest_offset_s`` from the nearest negative (early) and non-negative (late) receipt offsets."""
    if before < ZERO or after < ZERO:
        raise ValueError("the band must include the time of the payment")
    in_time = (early_offset >= -before.total_seconds()) | (
        late_offset <= after.total_seconds()
    )
    nearest_offset = F.when(
        late_offset.isNull() | (-early_offset <= late_offset), early_offset
    ).otherwise(late_offset)
    return df.withColumns(
        {
            "in_time": F.coalesce(in_time, F.lit(False)),
            "nearest_offset_s": nearest_offset,
        }
    )
