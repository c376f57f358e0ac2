"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import payments
from clickweir.queries import duck
from clickweir.queries.folders import load_logs, create_temp_output, replay
from clickweir.queries.orders import FIRST_EVENTS
from clickweir.sources.logs import ORDERS, RECEIPTS
from clickweir.streaming import payments as live

PAYMENT_EVENTS = f"(SELECT * FROM {duck.with_event_time('order_log')} WHERE tx_id <> '' AND t IS NOT NULL)"
RECEIPT_EVENTS = f"(SELECT * FROM {duck.with_event_time('receipt_log')} WHERE tx_id <> '' AND t IS NOT NULL)"
NEAREST_OFFSET = (
    "first(r.t - p.t ORDER BY abs(r.t - p.t), r.t - p.t) AS nearest_offset_s"
)
HAS_MATCH_IN_INTERVAL = "count(*) FILTER (r.t - p.t BETWEEN -3 AND 5) > 0"

TX_TIMELINE_SQL = f"""
    SELECT side, seq, tx_id, {duck.to_timestamp("t")} AS ts, order_id, event_type, pay_channel,
           row_number() OVER history AS step, t - lag(t) OVER history AS gap_s
    FROM (SELECT 'pay' AS side, * FROM {PAYMENT_EVENTS} UNION ALL BY NAME SELECT 'receipt' AS side, * FROM {RECEIPT_EVENTS})
    WINDOW history AS (PARTITION BY tx_id ORDER BY t, side, seq)
"""


def tx_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's payments and receipts, numbered in event-time order."""
    return payments.tx_timeline(*load_logs(spark, data_dir, ORDERS, RECEIPTS))


def _build_reconcile_sql(timeout_predicate: str) -> str:
    """Build a recursive query that matches each transaction's events in order.

    ``timeout_predicate`` must be true when the next row ``e`` occurs before the pending row ``w`` times out.
    """
    return f"""
        WITH RECURSIVE history AS MATERIALIZED ({TX_TIMELINE_SQL}), walk AS (
            SELECT *, true AS waits FROM history WHERE step = 1
            UNION ALL
            SELECT e.*, NOT (w.waits AND e.side <> w.side AND {timeout_predicate})
            FROM walk w JOIN history e ON e.tx_id = w.tx_id AND e.step = w.step + 1
        )
        SELECT status, tx_id, pay.seq AS pay_seq, pay.order_id, pay.ts AS pay_ts,
               receipt.seq AS receipt_seq, receipt.pay_channel, receipt.ts AS receipt_ts
        FROM (SELECT w.tx_id,
                     CASE WHEN NOT e.waits THEN 'matched' WHEN e.waits AND {timeout_predicate} THEN 'superseded'
                          ELSE 'unmatched_' || w.side END AS status,
                     CASE WHEN w.side = 'pay' THEN w WHEN NOT e.waits THEN e END AS pay,
                     CASE WHEN w.side = 'receipt' THEN w WHEN NOT e.waits THEN e END AS receipt
              FROM walk w LEFT JOIN walk e ON e.tx_id = w.tx_id AND e.step = w.step + 1 WHERE w.waits)
    """


TX_RECONCILE_SQL = _build_reconcile_sql("e.gap_s <= if(w.side = 'pay', 5, 3)")


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-to-one matches and unmatched events into one table per status."""
    reconciled_df = payments.tx_reconcile(*load_logs(spark, data_dir, ORDERS, RECEIPTS))
    return create_temp_output(spark).store_by_status(
        reconciled_df, payments.RECONCILE_TABLES
    )


def tx_reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches and unmatched events from all four outputs of the streaming job."""
    output = replay(
        spark, data_dir, live.tx_reconcile_stream, ORDERS.name, RECEIPTS.name
    )
    return output.read(*payments.RECONCILE_TABLES)


TX_RECONCILE_UNLIMITED_SQL = _build_reconcile_sql("true")


def tx_reconcile_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-to-one matches and unmatched events, with no timeout on matching."""
    return payments.tx_reconcile_unlimited(
        *load_logs(spark, data_dir, ORDERS, RECEIPTS)
    )


TX_INTERVAL_MATCH_SQL = f"""
    SELECT tx_id, p.seq AS pay_seq, order_id, {duck.to_timestamp("p.t")} AS pay_ts,
           r.seq AS receipt_seq, pay_channel, {duck.to_timestamp("r.t")} AS receipt_ts
    FROM {PAYMENT_EVENTS} p JOIN {RECEIPT_EVENTS} r USING (tx_id) WHERE r.t - p.t BETWEEN -3 AND 5
"""


def tx_interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with the interval join of payments and receipts."""
    matches_df = payments.tx_interval_match(
        *load_logs(spark, data_dir, ORDERS, RECEIPTS)
    )
    return create_temp_output(spark).store("tx_interval_match", matches_df)


def tx_interval_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment-receipt pair emitted by the streaming interval join."""
    return replay(
        spark, data_dir, live.tx_interval_match_stream, ORDERS.name, RECEIPTS.name
    ).read("pairs")


UNMATCHED_PAYS_SQL = f"""
    SELECT p.seq AS pay_seq, order_id, event_type, tx_id, {duck.to_timestamp("p.t")} AS pay_ts, {NEAREST_OFFSET}
    FROM {PAYMENT_EVENTS} p LEFT JOIN {RECEIPT_EVENTS} r USING (tx_id) GROUP BY ALL HAVING NOT {HAS_MATCH_IN_INTERVAL}
"""


def unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within the join interval."""
    return payments.unmatched_pays(*load_logs(spark, data_dir, ORDERS, RECEIPTS))


UNMATCHED_RECEIPTS_SQL = f"""
    SELECT r.seq AS receipt_seq, tx_id, pay_channel, {duck.to_timestamp("r.t")} AS receipt_ts, {NEAREST_OFFSET}
    FROM {RECEIPT_EVENTS} r LEFT JOIN {PAYMENT_EVENTS} p USING (tx_id) GROUP BY ALL HAVING NOT {HAS_MATCH_IN_INTERVAL}
"""


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within the join interval."""
    return payments.unmatched_receipts(*load_logs(spark, data_dir, ORDERS, RECEIPTS))


CHANNEL_SETTLEMENT_DAILY_SQL = f"""
    SELECT receipt_day, pay_channel, count(*) AS receipts, count(*) FILTER (fits) AS in_time,
           count(*) FILTER (NOT fits AND payments > 0) AS mistimed, count(*) FILTER (payments = 0) AS no_payment,
           in_time / receipts AS in_time_share
    FROM (SELECT r.seq, {duck.to_utc_date("r.t")} AS receipt_day, pay_channel, {HAS_MATCH_IN_INTERVAL} AS fits, count(p.seq) AS payments
          FROM {RECEIPT_EVENTS} r LEFT JOIN {PAYMENT_EVENTS} p USING (tx_id) GROUP BY ALL)
    GROUP BY receipt_day, pay_channel
"""


def channel_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily settlement metrics per payment channel."""
    return payments.channel_settlement_daily(
        *load_logs(spark, data_dir, ORDERS, RECEIPTS)
    )


RECEIPT_OFFSET_PROFILE_SQL = f"""
    WITH bins (timing, from_offset_s, to_offset_s) AS (
        SELECT 'in_time', -3, 5
        UNION ALL SELECT 'late', 5 + (1 << k), 4 + (2 << k) FROM range(40) powers (k)
        UNION ALL SELECT 'early', -2 - (2 << k), -3 - (1 << k) FROM range(40) powers (k)
    ), offsets AS (
        SELECT pay_channel, if(fits, 0, nearest_offset_s) AS offset_s
        FROM (SELECT r.seq, pay_channel, {HAS_MATCH_IN_INTERVAL} AS fits, {NEAREST_OFFSET}
              FROM {RECEIPT_EVENTS} r LEFT JOIN {PAYMENT_EVENTS} p USING (tx_id) GROUP BY ALL)
    )
    SELECT *, (
        SELECT count(*) FILTER (o.offset_s BETWEEN least(b.from_offset_s, -3) AND greatest(b.to_offset_s, 5))
               / nullif(count(*), 0)
        FROM offsets o WHERE o.pay_channel IS NOT DISTINCT FROM b.pay_channel AND b.timing <> 'no_payment'
    ) AS covered_share
    FROM (SELECT pay_channel, coalesce(timing, 'no_payment') AS timing, from_offset_s, to_offset_s, count(*) AS receipts
          FROM offsets LEFT JOIN bins ON offset_s BETWEEN from_offset_s AND to_offset_s GROUP BY ALL) b
"""


def receipt_offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of time offsets between receipts and their payments, per payment channel."""
    return payments.receipt_offset_profile(
        *load_logs(spark, data_dir, ORDERS, RECEIPTS)
    )


ORDER_SETTLEMENT_SQL = f"""
    SELECT order_id, {duck.to_timestamp("created")} AS create_ts, {duck.to_timestamp("paid")} AS pay_ts,
           coalesce(paid < created + 900, false) AS paid_in_time,
           CASE WHEN paid IS NULL THEN 'unpaid' WHEN r.seq IS NOT NULL THEN 'confirmed'
                WHEN o.tx_id IN (SELECT tx_id FROM {RECEIPT_EVENTS}) THEN 'mistimed' ELSE 'no_receipt' END AS settlement,
           pay_channel, {duck.to_timestamp("r.t")} AS receipt_ts
    FROM {FIRST_EVENTS} o LEFT JOIN {RECEIPT_EVENTS} r ON r.tx_id = o.tx_id AND r.t BETWEEN paid - 3 AND paid + 5
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.t, r.seq) = 1
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's settlement status with its creation, payment and receipt timestamps."""
    return payments.order_settlement(*load_logs(spark, data_dir, ORDERS, RECEIPTS))
