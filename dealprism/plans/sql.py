"""Reference implementations of the plans in plain DuckDB SQL over the raw tables.

The queries favour clarity over performance. Tests compare the plans' output against them.
"""

from dealprism.sources.schemas import SOURCE_SCHEMAS, STRING

IN_REPORT_PERIOD = "BETWEEN DATE '2014-09-01' AND DATE '2015-07-31'"

CAMPAIGN_VIEWS = """
SELECT DISTINCT event_date, page_view_id, page_campaign
FROM fact_clickstream
WHERE bot_ind = 0 AND event_date IS NOT NULL
"""

PAGE_ROWS = """
SELECT *, 'page_extract_archive' AS source_name
FROM page_extract_archive WHERE year(event_date) < 2015
UNION ALL
SELECT *, 'page_extract_recent'
FROM page_extract_recent WHERE year(event_date) >= 2015
"""

ROUTED_PAGES = f"""
SELECT DISTINCT event_date, page_view_id, page_type_name, browse_header, source_name
FROM ({PAGE_ROWS})
WHERE event_date {IN_REPORT_PERIOD}
"""

PAGE_INFO_ALL_DAYS = f"""
SELECT DISTINCT event_date, page_view_id, page_type_name, browse_header, page_campaign
FROM ({PAGE_ROWS}) JOIN ({CAMPAIGN_VIEWS}) USING (event_date, page_view_id)
"""

PAGE_INFO = f"SELECT * FROM ({PAGE_INFO_ALL_DAYS}) WHERE event_date {IN_REPORT_PERIOD}"

VIEW_ORDERS = """
SELECT DISTINCT event_date, parent_page_view_id, order_id, deal_key
FROM order_events
WHERE order_id IS NOT NULL AND event_date IS NOT NULL
"""

BOOKINGS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM fact_order_master"

CAMPAIGN_IMPRESSIONS = f"""
SELECT DISTINCT log_date, page_id, content_name, page_campaign
FROM widget_contents JOIN ({CAMPAIGN_VIEWS}) ON event_date = log_date AND page_view_id = page_id
WHERE content_type = 'deal' AND content_name IS NOT NULL
"""

HUMAN_IMPRESSIONS = (
    f"SELECT DISTINCT log_date, page_id, content_name FROM ({CAMPAIGN_IMPRESSIONS})"
)

DETAILS_WITH_DUPLICATES = f"""
WITH views AS (
    SELECT * RENAME (event_date AS log_date, page_view_id AS page_id)
    FROM ({PAGE_INFO_ALL_DAYS})
), slots AS (
    SELECT log_date, page_id, content_name, deal_key
    FROM widget_contents JOIN dim_deal ON permalink = content_name
    WHERE content_type = 'deal'
), sales AS (
    SELECT event_date AS log_date, parent_page_view_id AS page_id, deal_key, order_id,
           master.* EXCLUDE (order_id, loaded_at)
    FROM order_events LEFT JOIN fact_order_master AS master USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT log_date, content_name, page_id, page_type_name, browse_header, page_campaign,
       sales.* EXCLUDE (log_date, page_id, deal_key)
FROM views
JOIN slots USING (log_date, page_id)
LEFT JOIN sales USING (log_date, page_id, deal_key)
"""

DETAILS_ALL_DAYS = f"SELECT DISTINCT * FROM ({DETAILS_WITH_DUPLICATES})"

IMPRESSION_DETAILS = (
    f"SELECT * FROM ({DETAILS_ALL_DAYS}) WHERE log_date {IN_REPORT_PERIOD}"
)

_ROLLUP_COLUMNS = """
    log_date, content_name, browse_header, page_campaign,
    sum(gross_bookings) AS gb,
    sum(gross_revenue) AS gr,
    sum(net_operational_bookings) AS nob,
    sum(net_operational_revenue) AS nor,
    count(DISTINCT page_id) AS deal_impressions,
    count(DISTINCT order_id) AS orders
"""

DEAL_ROLLUP = f"SELECT {_ROLLUP_COLUMNS} FROM ({IMPRESSION_DETAILS}) GROUP BY ALL"

ROLLUP_WITH_DUPLICATES = f"""
SELECT {_ROLLUP_COLUMNS}, count(*) AS detail_rows
FROM ({DETAILS_WITH_DUPLICATES})
WHERE log_date {IN_REPORT_PERIOD}
GROUP BY ALL
"""

DEAL_TAXONOMY = """
SELECT DISTINCT permalink AS content_name, txnmy_pds_v3_name
FROM dim_deal JOIN dim_deal_attr USING (deal_key)
"""

TAXONOMY_ROLLUP_ALL_DAYS = f"""
SELECT log_date, content_name, txnmy_pds_v3_name, totals.* EXCLUDE (log_date, content_name)
FROM (SELECT {_ROLLUP_COLUMNS} FROM ({DETAILS_ALL_DAYS}) GROUP BY ALL) AS totals
JOIN ({DEAL_TAXONOMY}) USING (content_name)
"""

TAXONOMY_ROLLUP = (
    f"SELECT * FROM ({TAXONOMY_ROLLUP_ALL_DAYS}) WHERE log_date {IN_REPORT_PERIOD}"
)

IS_NOT_SEARCH_ANOMALY = (
    "(browse_header IS DISTINCT FROM 'query-search' OR page_campaign IS NULL)"
)

EXPOSED_DEALS_ALL_DAYS = f"""
SELECT *, (count(DISTINCT page_campaign) OVER deal_day)::INT AS page_campaign_count
FROM (
    SELECT DISTINCT * REPLACE (coalesce(page_campaign, 'NO CAMPAIGN') AS page_campaign)
    FROM ({TAXONOMY_ROLLUP_ALL_DAYS})
    WHERE {IS_NOT_SEARCH_ANOMALY}
)
WINDOW deal_day AS (PARTITION BY log_date, content_name)
QUALIFY bool_or(page_campaign <> 'NO CAMPAIGN') OVER deal_day
"""

EXPOSED_DEALS = (
    f"SELECT * FROM ({EXPOSED_DEALS_ALL_DAYS}) WHERE log_date {IN_REPORT_PERIOD}"
)

AMOUNT_INITIALS = ("gb", "gr", "nob", "nor")

_SPLIT_AMOUNTS = ", ".join(
    f"own.{name} AS in_campaign_{name}, whole.{name} - own.{name} AS out_campaign_{name},"
    f" whole.{name} AS total_{name}"
    for name in AMOUNT_INITIALS
)

IN_OUT_SPLIT_ALL_DAYS = f"""
WITH own AS ({EXPOSED_DEALS_ALL_DAYS}), whole AS (
    SELECT log_date, content_name,
           sum(COLUMNS(['deal_impressions', 'orders']))::BIGINT,
           sum(COLUMNS({list(AMOUNT_INITIALS)}))
    FROM own GROUP BY log_date, content_name
)
SELECT page_campaign, content_name, txnmy_pds_v3_name, log_date, browse_header,
       own.deal_impressions AS in_campaign_deal_impressions,
       whole.deal_impressions - own.deal_impressions AS out_campaign_impressions,
       whole.deal_impressions AS total_deal_impressions,
       own.orders AS in_campaign_orders,
       whole.orders - own.orders AS out_campaign_orders,
       whole.orders AS total_orders,
       {_SPLIT_AMOUNTS}
FROM own JOIN whole USING (log_date, content_name)
"""

IN_OUT_SPLIT = (
    f"SELECT * FROM ({IN_OUT_SPLIT_ALL_DAYS}) WHERE log_date {IN_REPORT_PERIOD}"
)

_REPAIRED_AMOUNTS = ", ".join(
    f"coalesce(out_campaign_{name}, if(out_campaign_orders = 0, NULL, total_{name}))"
    f" AS out_campaign_{name}"
    for name in AMOUNT_INITIALS
)

REPORT_ALL_DAYS = (
    f"SELECT * REPLACE ({_REPAIRED_AMOUNTS}) FROM ({IN_OUT_SPLIT_ALL_DAYS})"
)

REPORT = f"SELECT * FROM ({REPORT_ALL_DAYS}) WHERE log_date {IN_REPORT_PERIOD}"

REPORT_WITH_DUPLICATES = REPORT.replace(DETAILS_ALL_DAYS, DETAILS_WITH_DUPLICATES)


def _case_folded_cte(table: str) -> str:
    columns = ", ".join(
        (
            f"lower(rtrim({field.name}, ' ')) AS {field.name}"
            if field.dataType == STRING
            else field.name
        )
        for field in SOURCE_SCHEMAS[table]
    )
    return f"{table} AS (SELECT {columns} FROM main.{table})"


CASE_INSENSITIVE_REPORT = f"""
WITH {", ".join(map(_case_folded_cte, SOURCE_SCHEMAS))}
{REPORT.replace("'NO CAMPAIGN'", "'no campaign'")}
"""
