"""Streaming alerts on failed logins."""

from datetime import timedelta

from pyspark.sql import functions as F

from clickweir.functions.times import MINUTE, SECOND, shift_timestamp
from clickweir.operators.joins import lookup_join
from clickweir.operators.windows import SlidingWindow
from clickweir.plans.logins import (
    FAIL,
    REQUIRED_COLUMNS,
    build_burst_alerts,
    find_failure_bursts,
    is_outcome_with_ip,
    login_fail_pairs,
    build_spray_alerts,
)
from clickweir.sources.logs import LOGINS
from clickweir.streaming.closing import process_closed_windows
from clickweir.streaming.ordering import process_ordered_events
from clickweir.streaming.run import LiveRun, MicroBatch, BatchHandler, flag_invalid_rows


def login_fail_bursts_stream(
    run: LiveRun,
    logins: str,
    *,
    min_fails: int = 2,
    within: timedelta = 2 * SECOND,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Write a row to ``alerts`` for each failure burst that reaches its deadline with no other login on the account."""

    def write_alerts(batch: MicroBatch) -> None:
        events = batch.with_carried("open_bursts", batch.rows)
        bursts = batch.cache(find_failure_bursts(events, within))
        is_expired = F.col("deadline") < batch.until
        batch.append(
            "alerts", build_burst_alerts(bursts.filter(is_expired), min_fails, within)
        )
        open_burst_starts = bursts.filter(~is_expired).select(
            "user_id", F.struct("ts", "seq").alias("opener")
        )
        open_burst_events = lookup_join(events, open_burst_starts, ["user_id"]).filter(
            F.struct("ts", "seq") >= F.col("opener")
        )
        batch.carry("open_bursts", open_burst_events.drop("opener"))

    _process_login_events(run, logins, write_alerts, disorder)


def login_fail_pairs_stream(
    run: LiveRun,
    logins: str,
    *,
    within: timedelta = 2 * SECOND,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Write a row to ``alerts`` for each pair of consecutive failures on an account less than ``within`` apart."""

    def write_alerts(batch: MicroBatch) -> None:
        events = batch.with_carried("last_logins", batch.rows)
        batch.append("alerts", login_fail_pairs(events, within=within))
        recent_events = events.filter(shift_timestamp("ts", within) > batch.until)
        last_logins = recent_events.groupBy("user_id").agg(
            F.max(F.struct("ts", "seq", "event_type")).alias("last")
        )
        batch.carry("last_logins", last_logins.select("user_id", "last.*"))

    _process_login_events(run, logins, write_alerts, disorder)


def login_spray_ips_stream(
    run: LiveRun,
    logins: str,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    min_accounts: int = 10,
    disorder: timedelta = 3 * SECOND,
) -> None:
    """Write a row to ``alerts`` for each IP with failed logins on at least ``min_accounts`` accounts in a closed window."""
    failures = flag_invalid_rows(
        run.read(LOGINS, logins), *REQUIRED_COLUMNS, only=is_outcome_with_ip(FAIL)
    )
    windows = SlidingWindow(size, slide)

    def write_alerts(batch: MicroBatch) -> None:
        batch.append("alerts", build_spray_alerts(batch.rows, windows, min_accounts))

    time_bounds = [F.min("ts").alias("earliest"), F.max("ts").alias("latest")]
    process_closed_windows(
        run,
        failures,
        write_alerts,
        keys=["ip", "user_id"],
        measures=time_bounds,
        windows=windows,
        disorder=disorder,
    )


def _process_login_events(
    run: LiveRun, path: str, handler: BatchHandler, disorder: timedelta
) -> None:
    events = flag_invalid_rows(run.read(LOGINS, path), *REQUIRED_COLUMNS)
    process_ordered_events(
        run, events, handler, fields=["user_id", "event_type"], disorder=disorder
    )
