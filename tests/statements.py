"""Mappings from batch and streaming queries to their DuckDB reference SQL, for queries that have one."""

from clickweir.queries import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    shoppers,
    site,
    visitors,
)

BATCH_QUERIES = {
    items.hot_items: items.HOT_ITEMS_SQL,
    items.hot_items_report: items.HOT_ITEMS_REPORT_SQL,
    items.hot_items_corrections: items.HOT_ITEMS_CORRECTIONS_SQL,
    items.hot_item_streaks: items.HOT_ITEM_STREAKS_SQL,
    items.hot_items_per_category: items.HOT_ITEMS_PER_CATEGORY_SQL,
    items.hot_items_by_visitors: items.HOT_ITEMS_BY_VISITORS_SQL,
    items.rising_items: items.RISING_ITEMS_SQL,
    items.category_window_counts: items.CATEGORY_WINDOW_COUNTS_SQL,
    items.items_bought_together: items.ITEMS_BOUGHT_TOGETHER_SQL,
    pages.hot_pages: pages.HOT_PAGES_SQL,
    pages.hot_pages_revisions: pages.HOT_PAGES_REVISIONS_SQL,
    pages.late_page_requests: pages.LATE_PAGE_REQUESTS_SQL,
    pages.page_navigation_rank: pages.PAGE_NAVIGATION_RANK_SQL,
    pages.page_engagement_daily: pages.PAGE_ENGAGEMENT_SQL,
    pages.frequent_page_paths: pages.FREQUENT_PAGE_PATHS_SQL,
    visitors.unique_visitors: visitors.UNIQUE_VISITORS_SQL,
    visitors.unique_visitors_bloom: visitors.HIDDEN_VISITORS_SQL,
    visitors.running_visitor_counts: visitors.RUNNING_VISITOR_COUNTS_SQL,
    visitors.sliding_unique_visitors: visitors.SLIDING_UNIQUE_VISITORS_SQL,
    visitors.visitor_retention: visitors.VISITOR_RETENTION_SQL,
    shoppers.behavior_transitions: shoppers.BEHAVIOR_TRANSITIONS_SQL,
    shoppers.view_to_buy_matches: shoppers.VIEW_TO_BUY_MATCHES_SQL,
    shoppers.abandoned_carts: shoppers.ABANDONED_CARTS_SQL,
    shoppers.purchase_funnel: shoppers.PURCHASE_FUNNEL_SQL,
    shoppers.user_sessions: shoppers.USER_SESSIONS_SQL,
    marketing.marketing_by_channel: marketing.MARKETING_BY_CHANNEL_SQL,
    marketing.marketing_total: marketing.MARKETING_TOTAL_SQL,
    marketing.marketing_channel_funnel: marketing.MARKETING_CHANNEL_FUNNEL_SQL,
    ads.ad_clicks_by_province: ads.AD_CLICKS_BY_PROVINCE_SQL,
    ads.ad_click_blacklist: ads.CLICK_VERDICTS_SQL,
    ads.ad_fraud_impact: ads.AD_FRAUD_IMPACT_SQL,
    ads.click_limit_sensitivity: ads.CLICK_LIMIT_SENSITIVITY_SQL,
    ads.ad_purchase_attribution: ads.AD_PURCHASE_ATTRIBUTION_SQL,
    logins.login_fail_bursts: logins.LOGIN_FAIL_BURSTS_SQL,
    logins.login_fail_pairs: logins.LOGIN_FAIL_PAIRS_SQL,
    logins.login_spray_ips: logins.LOGIN_SPRAY_IPS_SQL,
    logins.account_takeover_alerts: logins.ACCOUNT_TAKEOVER_ALERTS_SQL,
    orders.order_timeout: orders.ORDER_TIMEOUT_SQL,
    orders.order_status: orders.ORDER_STATUS_SQL,
    orders.order_wait_outcomes: orders.ORDER_WAIT_OUTCOMES_SQL,
    orders.open_order_backlog: orders.OPEN_ORDER_BACKLOG_SQL,
    orders.duplicate_payments: orders.DUPLICATE_PAYMENTS_SQL,
    payments.tx_timeline: payments.TX_TIMELINE_SQL,
    payments.tx_reconcile: payments.TX_RECONCILE_SQL,
    payments.tx_reconcile_unlimited: payments.TX_RECONCILE_UNLIMITED_SQL,
    payments.tx_interval_match: payments.TX_INTERVAL_MATCH_SQL,
    payments.unmatched_pays: payments.UNMATCHED_PAYS_SQL,
    payments.unmatched_receipts: payments.UNMATCHED_RECEIPTS_SQL,
    payments.channel_settlement_daily: payments.CHANNEL_SETTLEMENT_DAILY_SQL,
    payments.receipt_offset_profile: payments.RECEIPT_OFFSET_PROFILE_SQL,
    payments.order_settlement: payments.ORDER_SETTLEMENT_SQL,
    ingest.csv_ingest_rejects: ingest.REJECTED_FEED_LINES_SQL,
    ingest.topic_publish: ingest.PUBLISHED_MESSAGES_SQL,
    site.hourly_site_overview: site.HOURLY_SITE_OVERVIEW_SQL,
    site.feed_disorder_audit: site.FEED_DISORDER_AUDIT_SQL,
    site.late_rows_by_disorder: site.LATE_ROWS_SQL,
    site.user_risk_profile: site.USER_RISK_PROFILE_SQL,
}

LIVE_QUERIES = {
    items.hot_items_stream: items.HOT_ITEMS_SQL,
    items.hot_items_sql: items.NUMBERED_HOT_ITEMS_SQL,
    items.hot_items_table: items.NUMBERED_HOT_ITEMS_SQL,
    items.hot_items_from_topic: items.HOT_ITEMS_FROM_TOPIC_SQL,
    items.item_daily_counts_upsert: items.ITEM_DAILY_COUNTS_SQL,
    pages.hot_pages_stream: pages.REVISED_HOT_PAGES_SQL,
    visitors.unique_visitors_stream: visitors.UNIQUE_VISITORS_SQL,
    visitors.unique_visitors_bloom_upsert: visitors.HASHED_VISITORS_SQL,
    shoppers.abandoned_carts_stream: shoppers.ABANDONED_CARTS_SQL,
    shoppers.cart_conversion_stream: shoppers.CART_CONVERSION_SQL,
    shoppers.behavior_dedup_stream: shoppers.DISTINCT_EVENTS_SQL,
    marketing.marketing_by_channel_stream: marketing.MARKETING_BY_CHANNEL_SQL,
    marketing.marketing_total_stream: marketing.MARKETING_TOTAL_SQL,
    ads.ad_clicks_by_province_stream: ads.AD_CLICKS_BY_PROVINCE_SQL,
    ads.ad_click_blacklist_stream: ads.CLICK_WARNINGS_SQL,
    logins.login_fail_bursts_stream: logins.LOGIN_FAIL_BURSTS_SQL,
    logins.login_fail_pairs_stream: logins.LOGIN_FAIL_PAIRS_SQL,
    logins.login_spray_ips_stream: logins.LOGIN_SPRAY_IPS_SQL,
    orders.order_timeout_stream: orders.ORDER_TIMEOUT_SQL,
    orders.order_status_stream: orders.ORDER_WAIT_OUTCOMES_SQL,
    payments.tx_reconcile_stream: payments.TX_RECONCILE_SQL,
    payments.tx_interval_match_stream: payments.TX_INTERVAL_MATCH_SQL,
    ingest.csv_ingest: ingest.TYPED_FEED_LINES_SQL,
    ingest.access_log_ingest: ingest.PARSED_ACCESS_LINES_SQL,
    ingest.topic_ingest_merge: ingest.LANDED_RECORDS_SQL,
    ingest.feed_resequence_stream: ingest.RESEQUENCED_LINES_SQL,
}
