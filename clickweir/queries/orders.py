"""Order and payment queries."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import orders
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import ORDERS
from clickweir.streaming import orders as live

FIRST_EVENTS = f"""(
    SELECT order_id, min(t) FILTER (event_type = 'create') AS created, min(t) FILTER (event_type = 'pay') AS paid,
           first(event_type ORDER BY t, seq) AS first_type,
           first(tx_id ORDER BY t, seq) FILTER (event_type = 'pay') AS tx_id
    FROM {duck.ORDER_EVENTS} GROUP BY order_id
)"""

ORDER_TIMEOUT_SQL = f"""
    SELECT c.order_id, c.seq AS create_seq, {duck.to_timestamp("c.t")} AS create_ts,
           if(count(p.t) > 0, 'paid', 'timeout') AS status, {duck.to_timestamp("min(p.t)")} AS pay_ts,
           CASE WHEN count(p.t) = 0 THEN {duck.to_timestamp("c.t + 900")} END AS timeout_ts
    FROM {duck.ORDER_EVENTS} c LEFT JOIN {duck.ORDER_EVENTS} p
      ON p.order_id = c.order_id AND p.event_type = 'pay' AND (p.t, p.seq) > (c.t, c.seq) AND p.t < c.t + 900
    WHERE c.event_type = 'create' GROUP BY c.order_id, c.seq, c.t
"""


def order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create event as paid within 15 minutes or timed out, and backfill one table per status."""
    classified_orders = orders.order_timeout(load(spark, data_dir, ORDERS))
    return create_temp_output(spark).store_by_status(
        classified_orders, orders.TIMEOUT_TABLES
    )


def order_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paid and timed-out orders emitted by the streaming job."""
    return replay(spark, data_dir, live.order_timeout_stream, ORDERS.name).read(
        *orders.TIMEOUT_TABLES
    )


ORDER_STATUS_SQL = f"""
    SELECT order_id, {duck.to_timestamp("created")} AS create_ts, {duck.to_timestamp("paid")} AS pay_ts,
           CASE WHEN paid IS NULL THEN 'timeout' WHEN created IS NULL THEN 'pay_without_create'
                WHEN first_type = 'pay' THEN 'paid_before_create'
                WHEN paid - created < 900 THEN 'paid' ELSE 'paid_late' END AS status
    FROM {FIRST_EVENTS}
"""


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the final status of each order."""
    return create_temp_output(spark).store(
        "order_status", orders.order_status(load(spark, data_dir, ORDERS))
    )


ORDER_WAIT_OUTCOMES_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT order_id, t, event_type, row_number() OVER (PARTITION BY order_id ORDER BY t, seq) AS n,
               {{'seq': seq, 't': t, 'kind': event_type, 'deadline': t + if(event_type = 'create', 903, 3)}} AS own
        FROM {duck.ORDER_EVENTS}
    ), walk AS (
        SELECT *, own AS opener FROM numbered WHERE n = 1
        UNION ALL
        SELECT e.*, if(w.event_type = w.opener.kind AND e.t <= w.opener.deadline, w.opener, e.own)
        FROM walk w JOIN numbered e ON e.order_id = w.order_id AND e.n = w.n + 1
    )
    SELECT order_id, opener.seq AS opened_seq, {duck.to_timestamp("opener.t")} AS opened_ts,
           CASE WHEN ended IS NULL THEN if(opener.kind = 'create', 'timeout', 'pay_without_create')
                WHEN opener.kind = 'pay' THEN 'paid_before_create'
                WHEN ended - opener.t < 900 THEN 'paid' ELSE 'paid_late' END AS status
    FROM (SELECT order_id, opener, min(t) FILTER (event_type <> opener.kind) AS ended FROM walk GROUP BY ALL)
"""


def order_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outcomes of the streaming order status job, using the same two output tables."""
    outcomes = orders.order_wait_outcomes(load(spark, data_dir, ORDERS))
    return create_temp_output(spark).store_by_status(outcomes, orders.OUTCOME_TABLES)


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order outcomes from both output tables of the streaming job."""
    return replay(spark, data_dir, live.order_status_stream, ORDERS.name).read(
        *orders.OUTCOME_TABLES
    )


OPEN_ORDER_BACKLOG_SQL = f"""
    SELECT {duck.to_timestamp("instant")} AS at_ts, count(*) AS open_orders,
           count(*) FILTER (paid IS NULL OR paid >= created + 900) AS will_time_out
    FROM (SELECT *, {duck.floor_to_interval(60, "created")} + unnest(range(0, 960, 60)) AS instant FROM {FIRST_EVENTS})
    WHERE instant >= created AND instant < least(paid, created + 900) GROUP BY instant
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.open_order_backlog(load(spark, data_dir, ORDERS))


DUPLICATE_PAYMENTS_SQL = f"""
    SELECT order_id, tx_id, {duck.to_timestamp("min(t)")} AS first_pay_ts,
           count(*) OVER (PARTITION BY order_id) AS order_tx_count, count(*) OVER (PARTITION BY tx_id) AS tx_order_count
    FROM {duck.ORDER_EVENTS} WHERE event_type = 'pay' AND tx_id <> ''
    GROUP BY order_id, tx_id QUALIFY order_tx_count > 1 OR tx_order_count > 1
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple transactions and transactions linked to multiple orders."""
    return orders.duplicate_payments(load(spark, data_dir, ORDERS))


def pay_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the delay between order creation and payment."""
    return orders.pay_delay_quantiles_approx(load(spark, data_dir, ORDERS))
