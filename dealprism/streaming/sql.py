"""DuckDB reference queries that compute the streaming jobs' final output from the raw tables."""

from dealprism.plans.sql import CAMPAIGN_IMPRESSIONS, CAMPAIGN_VIEWS

TIMELY_CAMPAIGN_VIEWS = (
    f"{CAMPAIGN_VIEWS} AND loaded_at::DATE - event_date BETWEEN 0 AND 7"
)

CLICK_WINDOWS = """
SELECT time_bucket(INTERVAL 3 HOURS, loaded_at) - to_hours(earlier) AS window_start,
       count(*) AS click_rows,
       count(*) FILTER (bot_ind = 1) AS bot_rows,
       count(*) - count(*) FILTER (bot_ind IN (0, 1)) AS unflagged_rows,
       count(page_campaign) AS campaign_rows,
       count(*) FILTER (loaded_at::DATE - event_date >= 2) AS late_rows
FROM (SELECT *, unnest([0, 3]) AS earlier FROM fact_clickstream)
GROUP BY window_start
"""

DEAL_IMPRESSIONS_BY_CAMPAIGN = f"""
SELECT log_date, content_name, page_campaign, count(*) AS deal_impressions
FROM ({CAMPAIGN_IMPRESSIONS})
WHERE content_name IN (SELECT permalink FROM dim_deal)
GROUP BY ALL
"""

ORDERS_MATCHED_IN_TIME = """
WITH placed AS (
    SELECT event_date, parent_page_view_id, deal_key, order_id, loaded_at AS ordered_at
    FROM order_events WHERE COLUMNS(*) IS NOT NULL
), matches AS (
    SELECT placed.*, content_name
    FROM placed JOIN dim_deal USING (deal_key)
    JOIN widget_contents
      ON page_id = parent_page_view_id AND log_date = event_date AND content_name = permalink
    WHERE content_type = 'deal'
      AND loaded_at BETWEEN ordered_at - INTERVAL 48 HOURS AND ordered_at + INTERVAL 48 HOURS
)
SELECT DISTINCT event_date, parent_page_view_id, deal_key, order_id, content_name
FROM placed LEFT JOIN matches USING (event_date, parent_page_view_id, deal_key, order_id)
"""

ORDER_TOTALS = """
SELECT order_id, count(*) AS bookings,
       sum(gross_bookings) AS gb, sum(gross_revenue) AS gr,
       sum(net_operational_bookings) AS nob, sum(net_operational_revenue) AS nor,
       sum(units_sold)::BIGINT AS units, max(arrived_at)::DATE AS last_changed_on
FROM (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS arrived_at FROM fact_order_master GROUP BY ALL
)
GROUP BY order_id
"""
