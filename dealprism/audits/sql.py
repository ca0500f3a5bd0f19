"""Reference implementations of the audits in DuckDB SQL over the raw tables."""

from dealprism.jobs.sql import FEED_RECORDS, ROLLUP_WITHOUT_SEARCH_ANOMALIES
from dealprism.plans.sql import (
    BOOKINGS,
    DEAL_ROLLUP,
    DEAL_TAXONOMY,
    IMPRESSION_DETAILS,
    IN_REPORT_PERIOD,
    PAGE_ROWS,
    REPORT,
    TAXONOMY_ROLLUP,
    VIEW_ORDERS,
)
from dealprism.sources.schemas import SOURCE_SCHEMAS, STRING, record_schema


def _build_column_profile_sql(table: str, column: str) -> str:
    blank_count, max_length = "NULL", "NULL"
    if SOURCE_SCHEMAS[table][column].dataType == STRING:
        blank_count = f"count(*) FILTER (trim({column}, ' ') = '')"
        max_length = f"max(length({column}))"
    return f"""
    SELECT '{table}' AS source_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           ({blank_count})::BIGINT AS blank_count, ({max_length})::INT AS max_length
    FROM {table}
    """


SOURCE_PROFILE = " UNION ALL ".join(
    _build_column_profile_sql(table, name)
    for table in SOURCE_SCHEMAS
    for name in record_schema(table).names
)

DAILY_FEED_COVERAGE = f"""
WITH feed_rows AS (
    SELECT 'clicks' AS feed, event_date AS feed_date FROM fact_clickstream
    UNION ALL SELECT 'pages', event_date FROM ({PAGE_ROWS})
    UNION ALL SELECT 'widgets', log_date FROM widget_contents
    UNION ALL SELECT 'orders', event_date FROM order_events
), calendar AS (
    SELECT DATE '2014-01-01' + n::INT AS feed_date,
           unnest(['clicks', 'pages', 'widgets', 'orders']) AS feed
    FROM range(730) AS days(n)
), counted AS (
    SELECT feed_date, feed, count(feed_rows.feed) AS row_count
    FROM calendar LEFT JOIN feed_rows USING (feed_date, feed)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(row_count) OVER week_before, 0)::BIGINT AS prior_rows
    FROM counted
    WINDOW week_before AS (
        PARTITION BY feed ORDER BY feed_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN 28 * row_count < prior_rows THEN 'thin' ELSE 'ok' END AS status
FROM compared
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT *, sum(records) OVER (PARTITION BY source_name ORDER BY lag_days)
              / sum(records) OVER (PARTITION BY source_name) AS arrived_share
FROM (
    SELECT source_name, (arrived_at::DATE - day)::INT AS lag_days,
           count(*) AS records, sum(copies - 1)::BIGINT AS repeats
    FROM ({FEED_RECORDS})
    WHERE day IS NOT NULL
    GROUP BY ALL
)
"""

IMPRESSION_SETTLING = f"""
WITH impressions AS (
    SELECT log_date, min(greatest(widget.loaded_at, click.loaded_at, page.loaded_at)) AS complete_at
    FROM fact_clickstream AS click JOIN ({PAGE_ROWS}) AS page USING (event_date, page_view_id)
    JOIN widget_contents AS widget ON log_date = event_date AND page_id = page_view_id
    WHERE content_type = 'deal' AND content_name IS NOT NULL AND bot_ind = 0
      AND log_date {IN_REPORT_PERIOD}
    GROUP BY log_date, page_id, content_name
), lags AS (
    SELECT date_trunc('month', log_date)::DATE AS month_start,
           greatest(complete_at::DATE - log_date, 0)::INT AS lag_days, count(*) AS impressions
    FROM impressions GROUP BY ALL
)
SELECT *, sum(impressions) OVER (PARTITION BY month_start ORDER BY lag_days)
              / sum(impressions) OVER (PARTITION BY month_start) AS settled_share
FROM lags
"""


def _build_view_placements_sql(table: str) -> str:
    return f"""
    SELECT event_date, page_view_id,
           list([page_type_name, browse_header] ORDER BY page_type_name, browse_header) AS pairs
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table})
    GROUP BY ALL
    """


EXTRACT_OVERLAP = f"""
SELECT event_date,
       count(*) FILTER (recent.pairs IS NULL) AS only_archive,
       count(*) FILTER (archive.pairs IS NULL) AS only_recent,
       count(*) FILTER (archive.pairs IS NOT DISTINCT FROM recent.pairs) AS agreeing,
       count(*) - only_archive - only_recent - agreeing AS differing
FROM ({_build_view_placements_sql("page_extract_archive")}) AS archive
FULL JOIN ({_build_view_placements_sql("page_extract_recent")}) AS recent USING (event_date, page_view_id)
WHERE event_date IS NOT NULL
GROUP BY event_date
HAVING count(archive.pairs) > 0 AND count(recent.pairs) > 0
"""

_VIEW_JOIN_CONDITION = "page_view_id = page_id AND event_date = log_date"

IMPRESSION_ATTRITION = f"""
SELECT log_date, outcome, count(*) AS widget_rows
FROM (
    SELECT log_date, CASE
        WHEN log_date IS NULL OR log_date NOT {IN_REPORT_PERIOD} THEN 'out_of_range'
        WHEN content_type IS DISTINCT FROM 'deal' THEN 'not_deal'
        WHEN NOT EXISTS (FROM fact_clickstream WHERE {_VIEW_JOIN_CONDITION}) THEN 'no_click'
        WHEN NOT EXISTS (FROM fact_clickstream WHERE {_VIEW_JOIN_CONDITION} AND bot_ind = 0) THEN 'not_human'
        WHEN NOT EXISTS (FROM ({PAGE_ROWS}) WHERE {_VIEW_JOIN_CONDITION}) THEN 'no_page'
        WHEN NOT EXISTS (FROM dim_deal WHERE permalink = content_name) THEN 'unknown_deal'
        WHEN NOT EXISTS (
            FROM dim_deal JOIN dim_deal_attr USING (deal_key) WHERE permalink = content_name
        ) THEN 'no_attributes'
        ELSE 'kept' END AS outcome
    FROM widget_contents
)
GROUP BY ALL
"""

DEAL_DIMENSION_AUDIT = f"""
SELECT *, CASE WHEN deal_keys = 0 THEN 'unknown'
               WHEN taxonomy_names = 0 THEN 'no_attributes'
               WHEN taxonomy_names > 1 THEN 'several_names'
               WHEN deal_keys > 1 THEN 'several_keys' ELSE 'ok' END AS status
FROM (
    SELECT *,
           (SELECT count(DISTINCT deal_key) FROM dim_deal WHERE permalink = shown.content_name)
               AS deal_keys,
           (SELECT count(*) FROM ({DEAL_TAXONOMY}) WHERE content_name = shown.content_name)
               AS taxonomy_names
    FROM (
        SELECT content_name, count(*) AS widget_rows
        FROM widget_contents
        WHERE content_type = 'deal' AND content_name IS NOT NULL
        GROUP BY ALL
    ) AS shown
)
"""

CAMPAIGN_SPELLING_VARIANTS = """
SELECT *, first(page_campaign) OVER (PARTITION BY folded ORDER BY page_views DESC, page_campaign)
              AS usual_spelling
FROM (
    SELECT page_campaign, lower(trim(page_campaign, ' ')) AS folded,
           count(DISTINCT page_view_id) AS page_views
    FROM fact_clickstream
    WHERE page_campaign IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

CAMPAIGN_TRAFFIC_QUALITY = f"""
WITH views AS (
    SELECT event_date AS log_date, page_view_id AS page_id, page_campaign,
           min(bot_ind) FILTER (bot_ind IN (0, 1)) AS flag
    FROM fact_clickstream
    WHERE event_date IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, EXISTS (FROM ({PAGE_ROWS}) WHERE {_VIEW_JOIN_CONDITION} AND browse_header = 'query-search')
                  AS is_search
    FROM views
)
SELECT date_trunc('month', log_date)::DATE AS month_start, page_campaign,
       count(*) FILTER (flag = 0) AS human_views,
       count(*) FILTER (flag = 1) AS bot_views,
       count(*) FILTER (flag IS NULL) AS unflagged_views,
       count(page_campaign) FILTER (flag = 0 AND is_search) AS search_anomalies
FROM placed
GROUP BY ALL
"""

ORDER_ATTRIBUTION_GAPS = f"""
SELECT log_date AS event_date, page_id AS parent_page_view_id, order_id, key AS deal_key, reason
FROM (
    SELECT *, CASE
        WHEN page_id IS NULL THEN 'no_parent'
        WHEN NOT EXISTS (FROM dim_deal WHERE deal_key = key AND permalink IS NOT NULL)
            THEN 'unknown_deal'
        WHEN NOT EXISTS (
            FROM widget_contents AS widget JOIN dim_deal ON permalink = content_name
            WHERE content_type = 'deal' AND deal_key = key
              AND widget.page_id = visit.page_id AND widget.log_date = visit.log_date
        ) THEN 'not_shown'
        WHEN NOT EXISTS (FROM fact_clickstream WHERE {_VIEW_JOIN_CONDITION} AND bot_ind = 0)
            THEN 'no_human_click'
        WHEN NOT EXISTS (FROM ({PAGE_ROWS}) WHERE {_VIEW_JOIN_CONDITION}) THEN 'no_page'
        END AS reason
    FROM ({VIEW_ORDERS}) AS visit(log_date, page_id, order_id, key)
    WHERE log_date {IN_REPORT_PERIOD}
)
WHERE reason IS NOT NULL
"""

ORDER_MASTER_RECONCILIATION = f"""
WITH events AS (
    SELECT order_id, count(DISTINCT deal_key) AS keys
    FROM order_events WHERE order_id IS NOT NULL GROUP BY ALL
), booked AS (
    SELECT order_id, count(*) AS entries,
           sum(gross_bookings) AS gb, sum(net_operational_bookings) AS nob,
           least(count(gross_bookings), count(gross_revenue),
                 count(net_operational_bookings), count(net_operational_revenue)) AS filled
    FROM ({BOOKINGS}) GROUP BY ALL
)
SELECT order_id, coalesce(keys, 0) AS deal_keys, coalesce(entries, 0) AS bookings, gb, nob,
       CASE WHEN entries IS NULL THEN 'no_master'
            WHEN keys IS NULL THEN 'no_event'
            WHEN filled < entries THEN 'null_amount'
            WHEN entries > 1 THEN 'several_bookings' ELSE 'ok' END AS status
FROM events FULL JOIN booked USING (order_id)
"""

ORDER_DOUBLE_COUNTING = f"""
SELECT order_id, count(*) AS placements,
       count(DISTINCT content_name) AS deals,
       count(DISTINCT page_id) AS page_views,
       count(DISTINCT [page_campaign]) AS campaigns,
       sum(gb) AS counted_gb, min(gb) AS booked_gb, sum(gb) - min(gb) AS excess_gb
FROM (
    SELECT order_id, log_date, content_name, page_id, page_type_name, browse_header, page_campaign,
           coalesce(sum(gross_bookings), 0) AS gb
    FROM ({IMPRESSION_DETAILS})
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY order_id
HAVING count(*) > 1
"""

STAGE_CONTROL_TOTALS = f"""
WITH stage_rows AS (
    SELECT 'rollup' AS stage, * FROM ({DEAL_ROLLUP})
    UNION ALL BY NAME SELECT 'taxonomy' AS stage, * FROM ({TAXONOMY_ROLLUP})
    UNION ALL BY NAME SELECT 'cleaned' AS stage, * FROM ({ROLLUP_WITHOUT_SEARCH_ANOMALIES})
    UNION ALL BY NAME
    SELECT 'report' AS stage, log_date, content_name,
           in_campaign_deal_impressions AS deal_impressions,
           in_campaign_orders AS orders, in_campaign_gb AS gb
    FROM ({REPORT})
), expected AS (
    SELECT log_date, unnest(['rollup', 'taxonomy', 'cleaned', 'report']) AS stage
    FROM (SELECT DISTINCT log_date FROM stage_rows)
)
SELECT log_date, stage, count(content_name) AS row_count, count(DISTINCT content_name) AS deals,
       coalesce(sum(deal_impressions), 0)::BIGINT AS impressions,
       coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(gb), 0) AS gb
FROM expected LEFT JOIN stage_rows USING (log_date, stage)
GROUP BY ALL
"""
