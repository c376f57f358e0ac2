"""Order payment analytics: timeouts, outcomes, backlog, payment delays and duplicate payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from clickweir.operators.joins import lookup_join
from clickweir.operators.sequences import match_followed_by
from clickweir.operators.waits import compute_anchored_waits
from clickweir.operators.windows import SlidingWindow, sum_per_window
from clickweir.plans.events import drop_nulls

PAYMENT_TIMEOUT = 15 * MINUTE
GRACE_PERIOD = 3 * SECOND
REQUIRED_COLUMNS = ("order_id", "event_type", "ts")
CREATE, PAY = "create", "pay"
PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
PAID_BEFORE_CREATE = "paid_before_create"
PAY_WITHOUT_CREATE = "pay_without_create"

# Map each output table to the statuses routed to it.
TIMEOUT_TABLES = {"paid": [PAID], "timeouts": [TIMEOUT]}
OUTCOME_TABLES = {
    "paid": [PAID, PAID_BEFORE_CREATE],
    "exceptions": [PAID_LATE, TIMEOUT, PAY_WITHOUT_CREATE],
}


def has_event_type(*event_types: str) -> Column:
    """Return a predicate that is true when the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    """Return the create and pay events that have no nulls in the required columns."""
    return drop_nulls(orders, *REQUIRED_COLUMNS).filter(has_event_type(CREATE, PAY))


def match_creates_to_payments(orders: DataFrame, within: timedelta) -> DataFrame:
    """Return each create event with its ``deadline`` and, as ``follower``, the payment made before it, if any."""
    return match_followed_by(
        filter_create_and_pay_events(orders),
        ["order_id"],
        has_event_type(CREATE),
        has_event_type(PAY),
        within,
    )


def classify_order_timeouts(creates: DataFrame) -> DataFrame:
    """Classify each row from ``match_creates_to_payments`` as paid or timed out."""
    is_paid = F.col("follower").isNotNull()
    return creates.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.col("ts").alias("create_ts"),
        F.when(is_paid, PAID).otherwise(TIMEOUT).alias("status"),
        F.col("follower.ts").alias("pay_ts"),
        F.when(~is_paid, F.col("deadline")).alias("timeout_ts"),
    )


def order_timeout(
    orders: DataFrame, *, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Report for every create event, including duplicates, whether a payment followed in less than ``within``."""
    return classify_order_timeouts(match_creates_to_payments(orders, within))


def compute_order_waits(
    orders: DataFrame, within: timedelta, grace: timedelta
) -> DataFrame:
    """Run ``compute_anchored_waits`` on each order's create and pay events.

    A create event (``side`` is true) times out after ``within`` plus ``grace``, and a pay event after ``grace``.
    """
    deadline = F.when(
        has_event_type(CREATE), shift_timestamp("ts", within + grace)
    ).otherwise(shift_timestamp("ts", grace))
    tagged_events = filter_create_and_pay_events(orders).withColumns(
        {"side": has_event_type(CREATE), "deadline": deadline}
    )
    return compute_anchored_waits(tagged_events, ["order_id"])


def classify_wait_outcomes(waits: DataFrame, within: timedelta) -> DataFrame:
    """Assign one of five statuses to each row from ``compute_order_waits``."""
    opened_by_create = F.col("side")
    is_expired = F.col("ended_ts").isNull()
    status = (
        F.when(
            is_expired, F.when(opened_by_create, TIMEOUT).otherwise(PAY_WITHOUT_CREATE)
        )
        .when(~opened_by_create, PAID_BEFORE_CREATE)
        .when(F.col("ended_ts") < shift_timestamp("ts", within), PAID)
        .otherwise(PAID_LATE)
    )
    opened_cols = F.col("seq").alias("opened_seq"), F.col("ts").alias("opened_ts")
    return waits.select("order_id", *opened_cols, status.alias("status"))


def order_wait_outcomes(
    orders: DataFrame,
    *,
    within: timedelta = PAYMENT_TIMEOUT,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Reproduce the streaming order monitor's outcomes from historical data, to backfill its tables."""
    return classify_wait_outcomes(compute_order_waits(orders, within, grace), within)


def get_first_events(orders: DataFrame, *fields: str) -> DataFrame:
    """Return each order's first ``create`` and ``pay`` as structs of ``ts``, ``seq`` and ``fields``, or null if absent."""
    event = F.struct("ts", "seq", *fields)
    first_event_aggs = (
        F.min(F.when(has_event_type(event_type), event)).alias(event_type)
        for event_type in (CREATE, PAY)
    )
    return (
        filter_create_and_pay_events(orders).groupBy("order_id").agg(*first_event_aggs)
    )


def order_status(
    orders: DataFrame, *, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return each order's final status, based on the first create and first pay event in its full history."""
    create, pay = F.col(CREATE), F.col(PAY)
    status = (
        F.when(pay.isNull(), TIMEOUT)
        .when(create.isNull(), PAY_WITHOUT_CREATE)
        .when(pay < create, PAID_BEFORE_CREATE)
        .when(pay["ts"] < shift_timestamp(create["ts"], within), PAID)
        .otherwise(PAID_LATE)
    )
    timestamp_cols = create["ts"].alias("create_ts"), pay["ts"].alias("pay_ts")
    return get_first_events(orders).select(
        "order_id", *timestamp_cols, status.alias("status")
    )


def open_order_backlog(
    orders: DataFrame, *, within: timedelta = PAYMENT_TIMEOUT, step: timedelta = MINUTE
) -> DataFrame:
    """Count the orders awaiting payment at every ``step``, and how many of them will time out."""
    snapshot_windows = SlidingWindow(-(-within // step) * step, step)
    deadline = shift_timestamp("create_ts", within)

    def first_snapshot_from(ts: Column | str) -> Column:
        return snapshot_windows.first_ending_after(shift_timestamp(ts, -MICROSECOND))

    closed_ts = F.least("pay_ts", deadline)
    spans = (
        drop_nulls(_get_first_event_times(orders), "create_ts")
        .groupBy(
            first_snapshot_from("create_ts").alias("first"),
            (first_snapshot_from(closed_ts) - 1).alias("last"),
        )
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(closed_ts == deadline).alias("will_time_out"),
        )
    )
    totals = sum_per_window(
        spans, [], snapshot_windows, ["open_orders", "will_time_out"]
    )
    return totals.withColumnRenamed("window_end", "at_ts")


def pay_delay_quantiles_approx(
    orders: DataFrame, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the daily p50, p90 and p99 payment delay in seconds, with a rank error of at most 1 / ``accuracy``."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = F.percentile_approx("delay", list(quantiles.values()), accuracy)
    return (
        _get_first_event_times(orders)
        .withColumn("delay", seconds_between("create_ts", "pay_ts"))
        .filter(F.col("delay") >= 0)
        .groupBy(utc_day("create_ts").alias("create_day"))
        .agg(
            F.count("*").alias("paid_orders"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def duplicate_payments(orders: DataFrame) -> DataFrame:
    """Find orders charged through multiple transactions, and transactions shared by multiple orders."""
    payments = drop_nulls(orders, "order_id", "ts").filter(
        has_event_type(PAY) & (F.col("tx_id") != "")
    )
    charges = payments.groupBy("order_id", "tx_id").agg(
        F.min("ts").alias("first_pay_ts")
    )
    count_cols = {"order_id": "order_tx_count", "tx_id": "tx_order_count"}
    flagged = charges
    for key, count_col in count_cols.items():
        duplicate_keys = (
            charges.groupBy(key)
            .agg(F.count("first_pay_ts").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        flagged = lookup_join(flagged, duplicate_keys, [key], "left")
    return flagged.dropna(how="all", subset=list(count_cols.values())).fillna(
        1, list(count_cols.values())
    )


def _get_first_event_times(orders: DataFrame) -> DataFrame:
    first_ts_aggs = (
        F.min(F.when(has_event_type(event_type), F.col("ts"))).alias(f"{event_type}_ts")
        for event_type in (CREATE, PAY)
    )
    return filter_create_and_pay_events(orders).groupBy("order_id").agg(*first_ts_aggs)
