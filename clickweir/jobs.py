"""Job registry and the batch runner, which reads a job's inputs and writes its results."""

import inspect
from collections.abc import Callable, Mapping

from clickweir.models import (
    abuse,
    forecast,
    login_anomaly,
    propensity,
    recommendations,
    segments,
)
from clickweir.plans import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    risk,
    shoppers,
    site,
    visitors,
)
from clickweir.sources import logs
from clickweir.sources.lines import PARQUET
from clickweir.sources.tables import Output
from clickweir.streaming import ads as live_ads
from clickweir.streaming import feeds, ingest
from clickweir.streaming import items as live_items
from clickweir.streaming import logins as live_logins
from clickweir.streaming import marketing as live_marketing
from clickweir.streaming import orders as live_orders
from clickweir.streaming import pages as live_pages
from clickweir.streaming import payments as live_payments
from clickweir.streaming import shoppers as live_shoppers
from clickweir.streaming import visitors as live_visitors

# Input logs keyed by parameter name. All jobs use the same parameter name for a given log.
INPUTS: dict[str, logs.Log] = {
    "behavior": logs.BEHAVIOR,
    "requests": logs.ACCESS,
    "marketing": logs.MARKETING,
    "clicks": logs.AD_CLICKS,
    "logins": logs.LOGINS,
    "orders": logs.ORDERS,
    "receipts": logs.RECEIPTS,
    "reviews": logs.REVIEWS,
    "lines": logs.FEED_LINES,
}

BATCH_JOBS = [
    items.hot_items,
    items.hot_items_report,
    items.hot_items_corrections,
    items.hot_item_streaks,
    items.hot_items_per_category,
    items.hot_items_by_visitors,
    items.rising_items,
    items.category_window_counts,
    items.item_daily_counts,
    items.items_bought_together,
    pages.hot_pages,
    pages.hot_pages_revisions,
    pages.late_page_requests,
    pages.heavy_pages_approx,
    pages.page_navigation_rank,
    pages.page_engagement_daily,
    pages.frequent_page_paths,
    visitors.unique_visitors,
    visitors.unique_visitors_bloom,
    visitors.running_visitor_counts,
    visitors.sliding_unique_visitors,
    visitors.visitor_retention,
    visitors.visitor_sketch_rollup,
    visitors.category_audience_overlap_approx,
    shoppers.behavior_transitions,
    shoppers.view_to_buy_matches,
    shoppers.abandoned_carts,
    shoppers.purchase_funnel,
    shoppers.user_sessions,
    marketing.marketing_by_channel,
    marketing.marketing_total,
    marketing.marketing_channel_funnel,
    marketing.channel_removal_effect,
    ads.ad_click_blacklist,
    ads.ad_clicks_by_province,
    ads.ad_fraud_impact,
    ads.click_limit_sensitivity,
    ads.ad_purchase_attribution,
    ads.lockstep_clickers_approx,
    logins.login_fail_bursts,
    logins.login_fail_pairs,
    logins.login_spray_ips,
    logins.account_takeover_alerts,
    logins.failed_login_rings,
    orders.order_timeout,
    orders.order_status,
    orders.order_wait_outcomes,
    orders.open_order_backlog,
    orders.pay_delay_quantiles_approx,
    orders.duplicate_payments,
    payments.tx_reconcile,
    payments.tx_reconcile_unlimited,
    payments.tx_interval_match,
    payments.tx_timeline,
    payments.unmatched_pays,
    payments.unmatched_receipts,
    payments.channel_settlement_daily,
    payments.receipt_offset_profile,
    payments.order_settlement,
    risk.user_risk_profile,
    risk.blacklist_exposure_hops,
    site.hourly_site_overview,
    site.feed_disorder_audit,
    site.late_rows_by_disorder,
    site.csv_ingest_rejects,
    abuse.abusive_account_scores,
    abuse.rescore_accounts,
    propensity.purchase_propensity,
    recommendations.item_recommendations,
    segments.user_segments,
    forecast.category_traffic_forecast,
    login_anomaly.login_anomaly_scores,
]

STREAMING_JOBS = [
    live_items.hot_items_stream,
    live_items.hot_items_sql,
    live_items.hot_items_table,
    live_items.hot_items_from_topic,
    live_items.item_daily_counts_upsert,
    live_pages.hot_pages_stream,
    live_pages.hot_pages_live_updates,
    live_visitors.unique_visitors_stream,
    live_visitors.unique_visitors_bloom_upsert,
    live_visitors.daily_visitors_approx_stream,
    live_shoppers.abandoned_carts_stream,
    live_shoppers.cart_conversion_stream,
    live_shoppers.behavior_dedup_stream,
    live_marketing.marketing_by_channel_stream,
    live_marketing.marketing_total_stream,
    live_ads.ad_click_blacklist_stream,
    live_ads.ad_clicks_by_province_stream,
    live_logins.login_fail_bursts_stream,
    live_logins.login_fail_pairs_stream,
    live_logins.login_spray_ips_stream,
    live_orders.order_timeout_stream,
    live_orders.order_status_stream,
    live_payments.tx_reconcile_stream,
    live_payments.tx_interval_match_stream,
    feeds.feed_resequence_stream,
    ingest.csv_ingest,
    ingest.access_log_ingest,
    ingest.topic_ingest_merge,
]

STATUS_TABLES = {
    ads.ad_click_blacklist: ads.CLICK_STATUS_TABLES,
    orders.order_timeout: orders.TIMEOUT_TABLES,
    orders.order_wait_outcomes: orders.OUTCOME_TABLES,
    payments.tx_reconcile: payments.RECONCILE_TABLES,
    payments.tx_reconcile_unlimited: payments.RECONCILE_TABLES,
}


def run_batch(
    job: Callable,
    output: Output,
    job_args: Mapping[str, object],
    input_format: str = PARQUET,
    time_range: logs.Period = logs.ALL_TIME,
) -> None:
    """Run a batch job, reading its inputs from the paths in ``job_args``. A rerun overwrites the result.

    The result is written to a table named after the job, or to one table per status. Jobs with multiple results
    accept ``output`` and write them directly. Input logs are filtered to the events in ``time_range``.
    """
    job_args = {
        name: (
            INPUTS[name].read(output.spark, value, input_format, time_range)
            if name in INPUTS
            else value
        )
        for name, value in job_args.items()
    }
    if "output" in inspect.signature(job).parameters:
        job(output, **job_args)
    elif job in STATUS_TABLES:
        output.store_by_status(job(**job_args), STATUS_TABLES[job])
    else:
        output.store(job.__name__, job(**job_args))
