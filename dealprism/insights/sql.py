"""Reference DuckDB SQL that computes each analysis from the raw tables."""

from dealprism.plans.sql import (
    BOOKINGS,
    CAMPAIGN_IMPRESSIONS,
    CAMPAIGN_VIEWS,
    DEAL_ROLLUP,
    HUMAN_IMPRESSIONS,
    IMPRESSION_DETAILS,
    REPORT,
    TAXONOMY_ROLLUP,
)

_MONTH_START = "date_trunc('month', log_date)::DATE AS month_start"

_COUNT_SUMS = (
    "sum(deal_impressions)::BIGINT AS impressions, sum(orders)::BIGINT AS orders"
)

_HEADLINE_SUMS = f"{_COUNT_SUMS}, coalesce(sum(gb), 0) AS gb"

_IN_CAMPAIGN_ROWS = f"""
SELECT * RENAME (
    in_campaign_deal_impressions AS deal_impressions, in_campaign_orders AS orders,
    in_campaign_gb AS gb, in_campaign_gr AS gr, in_campaign_nob AS nob, in_campaign_nor AS nor
), {_MONTH_START}
FROM ({REPORT})
"""

CAMPAIGN_SCORECARD = f"""
SELECT *, (in_orders / in_impressions) / (nullif(out_orders, 0) / out_impressions) AS lift
FROM (
    SELECT page_campaign,
           count(DISTINCT content_name) AS deals, count(DISTINCT log_date) AS active_days,
           sum(impressions)::BIGINT AS in_impressions,
           sum(total_deal_impressions - impressions)::BIGINT AS out_impressions,
           sum(orders)::BIGINT AS in_orders, sum(total_orders - orders)::BIGINT AS out_orders,
           sum(gb) AS in_gb, sum(coalesce(total_gb, 0) - gb) AS out_gb
    FROM (
        SELECT page_campaign, log_date, content_name,
               total_deal_impressions, total_orders, total_gb, {_HEADLINE_SUMS}
        FROM ({_IN_CAMPAIGN_ROWS})
        WHERE page_campaign <> 'NO CAMPAIGN'
        GROUP BY ALL
    )
    GROUP BY page_campaign
)
"""

CAMPAIGN_DAILY_TREND = f"""
WITH daily AS (
    SELECT page_campaign, log_date, {_HEADLINE_SUMS} FROM ({_IN_CAMPAIGN_ROWS}) GROUP BY ALL
), calendar AS (
    SELECT page_campaign,
           unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM daily GROUP BY page_campaign
), series AS (
    SELECT page_campaign, log_date, coalesce(impressions, 0) AS impressions,
           coalesce(orders, 0) AS orders, coalesce(gb, 0) AS gb
    FROM calendar LEFT JOIN daily USING (page_campaign, log_date)
)
SELECT *, (sum(impressions) OVER week)::BIGINT AS impressions_7d,
       (sum(orders) OVER week)::BIGINT AS orders_7d,
       orders_7d / nullif(impressions_7d, 0) AS order_rate_7d,
       sum(gb) OVER (PARTITION BY page_campaign ORDER BY log_date) AS gb_to_date
FROM series
WINDOW week AS (PARTITION BY page_campaign ORDER BY log_date ROWS 6 PRECEDING)
"""

CAMPAIGN_TAXONOMY_CUBE = f"""
SELECT grouping(month_start, page_campaign, txnmy_pds_v3_name)::INT AS rolled_up,
       month_start, page_campaign, txnmy_pds_v3_name,
       count(DISTINCT content_name) AS deals, {_COUNT_SUMS},
       sum(gb) AS gb, sum(gr) AS gr, sum(nob) AS nob, sum(nor) AS nor
FROM ({_IN_CAMPAIGN_ROWS})
GROUP BY CUBE (month_start, page_campaign, txnmy_pds_v3_name)
HAVING count(*) > 0
"""

CAMPAIGN_TOP_DEALS = f"""
SELECT page_campaign, month_start, (row_number() OVER chart)::INT AS deal_rank,
       content_name, impressions, orders, gb
FROM (
    SELECT page_campaign, month_start, content_name, {_HEADLINE_SUMS}
    FROM ({_IN_CAMPAIGN_ROWS})
    WHERE page_campaign <> 'NO CAMPAIGN'
    GROUP BY ALL
)
WINDOW chart AS (
    PARTITION BY page_campaign, month_start ORDER BY gb DESC, impressions DESC, content_name
)
QUALIFY deal_rank <= 10
"""

CAMPAIGN_STRATIFIED_LIFT = f"""
WITH impressions AS (
    SELECT log_date, content_name, page_id, count(order_id) > 0 AS converted,
           list(DISTINCT page_campaign) FILTER (page_campaign IS NOT NULL) AS campaigns
    FROM ({IMPRESSION_DETAILS})
    GROUP BY ALL
), treated AS (
    SELECT log_date, content_name, page_campaign, count(*) AS n1, count(*) FILTER (converted) AS a
    FROM (SELECT *, unnest(campaigns) AS page_campaign FROM impressions)
    GROUP BY ALL
), controls AS (
    SELECT log_date, content_name, count(*) AS n0, count(*) FILTER (converted) AS b
    FROM impressions WHERE campaigns IS NULL
    GROUP BY ALL
)
SELECT page_campaign, count(*) AS deal_days,
       sum(n1)::BIGINT AS impressions, sum(a)::BIGINT AS converted,
       sum(n0)::BIGINT AS control_impressions, sum(b)::BIGINT AS control_converted,
       sum(a * n0 / (n1 + n0)) / nullif(sum(b * n1 / (n1 + n0)), 0) AS lift
FROM treated JOIN controls USING (log_date, content_name)
GROUP BY page_campaign
"""

CAMPAIGN_OVERLAP = f"""
WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY page_campaign) AS views FROM ({CAMPAIGN_VIEWS})
)
SELECT a.page_campaign AS campaign_a, b.page_campaign AS campaign_b,
       a.views AS views_a, b.views AS views_b, count(*) AS shared_views,
       count(*) / (a.views + b.views - count(*)) AS overlap
FROM claims AS a JOIN claims AS b USING (event_date, page_view_id)
WHERE a.page_campaign < b.page_campaign
GROUP BY a.page_campaign, b.page_campaign, a.views, b.views
"""

CAMPAIGN_DEAL_RUNS = f"""
WITH daily AS (
    SELECT page_campaign, content_name, log_date, {_HEADLINE_SUMS}
    FROM ({DEAL_ROLLUP}) WHERE page_campaign IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, lag(log_date) OVER feature IS DISTINCT FROM log_date - 1 AS starts_run
    FROM daily WINDOW feature AS (PARTITION BY page_campaign, content_name ORDER BY log_date)
), numbered AS (
    SELECT *, (sum(starts_run::INT) OVER feature)::INT AS run_number
    FROM marked WINDOW feature AS (PARTITION BY page_campaign, content_name ORDER BY log_date)
)
SELECT page_campaign, content_name, min(log_date) AS first_day, max(log_date) AS last_day,
       count(*)::INT AS run_days, run_number,
       sum(impressions)::BIGINT AS impressions, sum(orders)::BIGINT AS orders, sum(gb) AS gb
FROM numbered
GROUP BY ALL
"""

CAMPAIGN_ENTRY_BEFORE_AFTER = f"""
WITH totals AS ({DEAL_ROLLUP}), entries AS (
    SELECT page_campaign AS entered, content_name, min(log_date) AS entry_day
    FROM totals WHERE page_campaign IS NOT NULL GROUP BY ALL
), fortnights AS (
    SELECT *, log_date < entry_day AS is_before,
           log_date >= entry_day AND page_campaign IS NOT DISTINCT FROM entered AS is_own
    FROM entries JOIN totals USING (content_name)
    WHERE entry_day BETWEEN DATE '2014-09-08' AND DATE '2015-07-25'
      AND log_date BETWEEN entry_day - 7 AND entry_day + 6
)
SELECT entered AS page_campaign, content_name, entry_day,
       sum(if(is_before, deal_impressions, 0))::BIGINT AS impressions_before,
       sum(if(is_before, orders, 0))::BIGINT AS orders_before,
       sum(if(is_before, 0, deal_impressions))::BIGINT AS impressions_after,
       sum(if(is_before, 0, orders))::BIGINT AS orders_after,
       sum(if(is_own, deal_impressions, 0))::BIGINT AS campaign_impressions_after,
       sum(if(is_own, orders, 0))::BIGINT AS campaign_orders_after
FROM fortnights
GROUP BY entered, content_name, entry_day
"""

_DAILY_IMPRESSIONS = f"""
SELECT content_name, log_date, count(*) AS impressions FROM ({HUMAN_IMPRESSIONS}) GROUP BY ALL
"""

DEAL_IMPRESSION_BINS = f"""
WITH bins AS (SELECT 1::BIGINT << n AS bin_low, 2 * bin_low - 1 AS bin_high FROM range(60) AS t(n))
SELECT *, impressions / sum(impressions) OVER (PARTITION BY month_start) AS impression_share
FROM (
    SELECT {_MONTH_START}, bin_low, bin_high, count(*) AS deal_days,
           count(DISTINCT content_name) AS deals, sum(impressions)::BIGINT AS impressions
    FROM ({_DAILY_IMPRESSIONS}) JOIN bins ON impressions BETWEEN bin_low AND bin_high
    GROUP BY ALL
)
"""

DEAL_IMPRESSION_SPIKES = f"""
SELECT *, (count(*) OVER recent)::INT AS prior_days, median(impressions) OVER recent AS prior_median
FROM ({_DAILY_IMPRESSIONS})
WINDOW recent AS (
    PARTITION BY content_name ORDER BY log_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY prior_days >= 7 AND impressions >= 10 AND impressions > 3 * prior_median
"""

DEALS_SHOWN_TOGETHER = f"""
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY content_name) AS pages FROM ({HUMAN_IMPRESSIONS})
), pairs AS (
    SELECT one.content_name, other.content_name AS other_name, one.pages, count(*) AS shared_pages
    FROM shown AS one JOIN shown AS other USING (log_date, page_id)
    WHERE one.content_name <> other.content_name
    GROUP BY ALL
)
SELECT content_name, (row_number() OVER partners)::INT AS partner_rank, other_name, shared_pages,
       shared_pages / pages AS page_share
FROM pairs
WINDOW partners AS (PARTITION BY content_name ORDER BY shared_pages DESC, other_name)
QUALIFY partner_rank <= 5
"""

DEAL_BOOKINGS_CONCENTRATION = f"""
SELECT content_name, row_number() OVER best_first AS deal_rank, gb, impressions,
       sum(gb) OVER best_first AS cumulative_gb,
       cumulative_gb::DOUBLE / nullif(sum(gb) OVER (), 0)::DOUBLE AS cumulative_gb_share,
       sum(impressions) OVER best_first / sum(impressions) OVER () AS cumulative_impression_share
FROM (SELECT content_name, {_HEADLINE_SUMS} FROM ({DEAL_ROLLUP}) GROUP BY ALL)
WINDOW best_first AS (ORDER BY gb DESC, content_name)
"""

TAXONOMY_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT txnmy_pds_v3_name, {_MONTH_START}, {_HEADLINE_SUMS},
           sum(if(page_campaign IS NULL, 0, deal_impressions)) / sum(deal_impressions)
               AS campaign_share
    FROM ({TAXONOMY_ROLLUP})
    GROUP BY ALL
)
SELECT this.*, previous.gb AS previous_gb,
       (this.gb - previous.gb)::DOUBLE / nullif(previous.gb, 0)::DOUBLE AS gb_growth
FROM months AS this LEFT JOIN months AS previous
  ON previous.txnmy_pds_v3_name IS NOT DISTINCT FROM this.txnmy_pds_v3_name
 AND previous.month_start = this.month_start - INTERVAL 1 MONTH
"""

DEAL_AGE_CURVE = f"""
WITH totals AS ({DEAL_ROLLUP}), launches AS (
    SELECT *, count(*) OVER (PARTITION BY launch_month) AS launched_deals
    FROM (
        SELECT content_name, min(log_date) AS launch_day,
               date_trunc('month', min(log_date))::DATE AS launch_month
        FROM totals GROUP BY content_name
    )
)
SELECT launch_month, ((log_date - launch_day) // 7)::INT AS age_weeks, launched_deals,
       count(DISTINCT content_name) AS active_deals, {_COUNT_SUMS}
FROM totals JOIN launches USING (content_name)
GROUP BY ALL
"""

_GROUP_KEYS = """
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT one.deal_key AS via, other.deal_key AS next
    FROM dim_deal AS one JOIN dim_deal AS other USING (permalink)
), reachable AS (
    SELECT deal_key, deal_key AS via FROM dim_deal
    UNION
    SELECT deal_key, next FROM reachable JOIN neighbours USING (via)
)
SELECT deal_key, min(via) AS group_key FROM reachable GROUP BY deal_key
"""

DEAL_ALIAS_GROUPS = f"""
SELECT DISTINCT deal_key, group_key, count(DISTINCT deal_key) OVER offer AS group_keys,
       count(DISTINCT permalink) OVER offer AS group_permalinks
FROM dim_deal JOIN ({_GROUP_KEYS}) USING (deal_key)
WINDOW offer AS (PARTITION BY group_key)
"""

OFFER_RESULTS = f"""
SELECT group_key, count(DISTINCT content_name) AS names_shown,
       last(content_name ORDER BY log_date, content_name) AS latest_name,
       min(log_date) AS first_day, max(log_date) AS last_day, {_HEADLINE_SUMS}
FROM ({DEAL_ROLLUP})
JOIN (SELECT DISTINCT permalink, group_key FROM dim_deal JOIN ({_GROUP_KEYS}) USING (deal_key))
  ON permalink = content_name
GROUP BY group_key
"""

PLACEMENT_FUNNEL = f"""
WITH placed AS (
    SELECT DISTINCT log_date, page_id, content_name, page_type_name, browse_header
    FROM ({IMPRESSION_DETAILS})
), followed AS (
    SELECT placed.*, count(deal_key) AS visits, count(order_id) AS orders
    FROM placed LEFT JOIN (order_events JOIN dim_deal USING (deal_key))
      ON event_date = log_date AND parent_page_view_id = page_id AND permalink = content_name
    GROUP BY ALL
)
SELECT page_type_name, browse_header, count(*) AS impressions,
       count(*) FILTER (visits > 0) AS opened, count(*) FILTER (orders > 0) AS ordered,
       opened / impressions AS open_rate, ordered / nullif(opened, 0) AS order_rate
FROM followed
GROUP BY page_type_name, browse_header
"""

ORDER_VALUES = (
    f"SELECT order_id, sum(gross_bookings) AS value FROM ({BOOKINGS}) GROUP BY order_id"
)

FRACTIONAL_ORDER_CREDIT = f"""
WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS n
    FROM (SELECT DISTINCT order_id, log_date, page_campaign FROM ({IMPRESSION_DETAILS}))
    WHERE order_id IS NOT NULL
)
SELECT log_date, page_campaign, count(*) AS orders_touched, sum(1 / n) AS order_credit,
       sum(coalesce(value, 0)::DOUBLE / n) AS gb_credit
FROM claims LEFT JOIN ({ORDER_VALUES}) USING (order_id)
GROUP BY ALL
"""

CAMPAIGN_REFUNDS = f"""
SELECT page_campaign, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (net_operational_bookings < 0) AS refunded_orders,
       sum(gross_bookings) AS gb, sum(net_operational_bookings) AS nob,
       refunded_orders / orders AS refund_rate, nob::DOUBLE / nullif(gb, 0)::DOUBLE AS net_share
FROM (SELECT DISTINCT page_campaign, order_id FROM ({IMPRESSION_DETAILS}))
JOIN ({BOOKINGS}) USING (order_id)
GROUP BY page_campaign
"""

LOOKBACK_ORDER_ATTRIBUTION = f"""
WITH matches AS (
    SELECT page_campaign, order_id, min(event_date - log_date)::INT AS lag_days
    FROM order_events JOIN dim_deal USING (deal_key)
    JOIN ({CAMPAIGN_IMPRESSIONS}) ON page_id = parent_page_view_id AND content_name = permalink
    WHERE order_id IS NOT NULL AND event_date - log_date BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT page_campaign, lag_days, count(*) AS orders,
       (sum(count(*)) OVER (PARTITION BY page_campaign ORDER BY lag_days))::BIGINT AS orders_within
FROM matches
GROUP BY page_campaign, lag_days
"""

EXPERIMENT_RESULTS = f"""
WITH views AS (
    SELECT event_date, page_view_id, min(page_campaign) AS page_campaign, min(arm) AS arm
    FROM campaign_assignments SEMI JOIN ({CAMPAIGN_VIEWS}) USING (event_date, page_view_id)
    WHERE page_campaign IS NOT NULL AND arm IN ('campaign', 'holdout')
    GROUP BY event_date, page_view_id
    HAVING count(DISTINCT (page_campaign, arm)) = 1
), sales AS (
    SELECT DISTINCT event_date, parent_page_view_id AS page_view_id, order_id FROM order_events
), outcomes AS (
    SELECT page_campaign, arm, count(DISTINCT order_id)::DECIMAL(38, 2) AS orders,
           coalesce(sum(gross_bookings), 0) AS gb, coalesce(sum(gross_revenue), 0) AS gr,
           coalesce(sum(net_operational_bookings), 0) AS nob,
           coalesce(sum(net_operational_revenue), 0) AS nor
    FROM views
    LEFT JOIN sales USING (event_date, page_view_id)
    LEFT JOIN ({BOOKINGS}) USING (order_id)
    GROUP BY event_date, page_view_id, page_campaign, arm
), by_arm AS (
    SELECT page_campaign, metric,
           if(arm = 'campaign', outcome, NULL) AS treated,
           if(arm = 'holdout', outcome, NULL) AS held
    FROM (UNPIVOT outcomes ON orders, gb, gr, nob, nor INTO NAME metric VALUE outcome)
)
SELECT page_campaign, metric, count(treated) AS campaign_views, count(held) AS holdout_views,
       avg(treated) AS campaign_mean, avg(held) AS holdout_mean,
       campaign_mean - holdout_mean AS effect,
       sqrt(var_samp(treated) / campaign_views + var_samp(held) / holdout_views) AS standard_error,
       (campaign_views - holdout_views) ** 2 > 9 * (campaign_views + holdout_views) AS unbalanced
FROM by_arm
GROUP BY page_campaign, metric
"""

BOOKINGS_BRIDGE = f"""
WITH cells AS (
    SELECT page_campaign, content_name, {_MONTH_START}, {_HEADLINE_SUMS}
    FROM ({DEAL_ROLLUP}) GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM cells
), deals AS (
    SELECT coalesce(now.page_campaign, was.page_campaign) AS page_campaign,
           coalesce(now.month_start, was.month_start) AS month_start,
           was.gb AS old, now.gb AS new,
           (now.impressions - was.impressions) * (was.gb * 100)::HUGEINT AS cents,
           (2 * abs(cents) + was.impressions) // (2 * was.impressions) AS rounded,
           sign(cents) * rounded::BIGINT * 0.01 AS exposure
    FROM cells AS now FULL JOIN earlier AS was
      ON was.page_campaign IS NOT DISTINCT FROM now.page_campaign
     AND was.content_name = now.content_name AND was.month_start = now.month_start
)
SELECT page_campaign, month_start,
       coalesce(sum(old), 0) AS previous_gb,
       coalesce(sum(new) FILTER (old IS NULL), 0) AS new_deals_gb,
       coalesce(-sum(old) FILTER (new IS NULL), 0) AS ended_deals_gb,
       coalesce(sum(exposure), 0) AS exposure_gb,
       coalesce(sum(new - old - exposure), 0) AS yield_gb,
       coalesce(sum(new), 0) AS gb
FROM deals
WHERE month_start BETWEEN DATE '2014-10-01' AND DATE '2015-07-01'
GROUP BY ALL
"""
