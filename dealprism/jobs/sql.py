"""Reference DuckDB SQL that computes each batch job's expected output from the raw tables."""

from dealprism.plans.sql import (
    AMOUNT_INITIALS,
    EXPOSED_DEALS,
    IMPRESSION_DETAILS,
    IN_OUT_SPLIT,
    IS_NOT_SEARCH_ANOMALY,
    REPORT,
    REPORT_ALL_DAYS,
    TAXONOMY_ROLLUP,
    TAXONOMY_ROLLUP_ALL_DAYS,
)
from dealprism.sources.schemas import DAY_COLUMNS, ORDER_MASTER

ROLLUP_OF_LAST_DAY = (
    f"SELECT * FROM ({TAXONOMY_ROLLUP}) WHERE log_date = DATE '2015-07-31'"
)

ROLLUP_OF_LAST_TWO_DAYS = (
    f"SELECT * FROM ({TAXONOMY_ROLLUP}) WHERE log_date >= DATE '2015-07-30'"
)

ROLLUP_OF_ARCHIVE_DAYS = (
    f"SELECT * FROM ({TAXONOMY_ROLLUP}) WHERE year(log_date) = 2014"
)

ROLLUP_WITHOUT_SEARCH_ANOMALIES = (
    f"SELECT * FROM ({TAXONOMY_ROLLUP}) WHERE {IS_NOT_SEARCH_ANOMALY}"
)

LABELLED_ROLLUP = f"""
SELECT DISTINCT
    * REPLACE (
        coalesce(page_campaign, if(month(log_date) = 8, NULL, 'NO CAMPAIGN')) AS page_campaign
    ),
    NULL::INT AS page_campaign_count
FROM ({TAXONOMY_ROLLUP_ALL_DAYS})
"""

_CLEANED_AND_LABELLED = f"{LABELLED_ROLLUP} WHERE {IS_NOT_SEARCH_ANOMALY}"

CAMPAIGN_COUNTS = f"""
SELECT log_date, content_name, count(DISTINCT page_campaign)::INT AS campaign_count
FROM ({_CLEANED_AND_LABELLED})
GROUP BY ALL
"""

COUNTED_ROLLUP = f"""
SELECT labelled.* REPLACE (if(month(log_date) = 8, NULL, campaign_count) AS page_campaign_count)
FROM ({_CLEANED_AND_LABELLED}) AS labelled JOIN ({CAMPAIGN_COUNTS}) USING (log_date, content_name)
"""

_FILLED_AMOUNTS = ", ".join(
    f"coalesce(out_campaign_{name}, total_{name}) AS out_campaign_{name}"
    for name in AMOUNT_INITIALS
)
_FILLABLE_AMOUNTS = " + ".join(
    f"(out_campaign_{name} IS NULL AND total_{name} IS NOT NULL)::INT"
    for name in AMOUNT_INITIALS
)

REPAIRED_REPORT_ROWS = f"""
SELECT * REPLACE ({_FILLED_AMOUNTS})
FROM (SELECT *, {_FILLABLE_AMOUNTS} AS amounts_repaired FROM ({IN_OUT_SPLIT}))
WHERE out_campaign_orders <> 0 AND amounts_repaired > 0
"""

REFRESHED_REPORT = f"""
SELECT * FROM ({REPORT_ALL_DAYS})
WHERE log_date BETWEEN DATE '2014-09-01' AND DATE '2015-08-14'
"""


def _build_as_of_sql(cutoff_date: str, query: str) -> str:
    """Wrap `query` so it reads only rows loaded before the start of `cutoff_date`."""
    feed_ctes = ", ".join(
        f"{table} AS (SELECT * FROM main.{table} WHERE loaded_at < TIMESTAMP '{cutoff_date}')"
        for table in (*DAY_COLUMNS, ORDER_MASTER)
    )
    return f"WITH {feed_ctes} {query}"


_LOAD_STAGE_TABLES = [
    ("details", IMPRESSION_DETAILS, "gross_bookings"),
    ("rollup", TAXONOMY_ROLLUP, "gb"),
]
_FINAL_STAGE_TABLES = [
    ("rollup", ROLLUP_WITHOUT_SEARCH_ANOMALIES, "gb"),
    ("exposed", EXPOSED_DEALS, "gb"),
    ("report", REPORT, "in_campaign_gb"),
]
_RUNS = {
    1: ("2015-07-01", _LOAD_STAGE_TABLES),
    2: ("2015-08-01", _LOAD_STAGE_TABLES),
    3: ("2015-08-01", _FINAL_STAGE_TABLES),
    4: ("infinity", _FINAL_STAGE_TABLES),
}

TOTALS_AFTER_EACH_RUN = " UNION ALL ".join(
    f"""
    SELECT {run_number} AS run_number, '{table_name}' AS table_name, log_date,
           count(*) AS row_count, coalesce(sum({amount_col}), 0) AS gb
    FROM ({_build_as_of_sql(cutoff_date, query)}) GROUP BY log_date
    """
    for run_number, (cutoff_date, tables) in _RUNS.items()
    for table_name, query, amount_col in tables
)

RESTATED_ROLLUP_ROWS = f"""
WITH was AS ({_build_as_of_sql("2015-08-01", TAXONOMY_ROLLUP)}),
     now AS ({TAXONOMY_ROLLUP} EXCEPT SELECT * FROM was)
SELECT now.*,
       if(was.log_date IS NULL, 'insert', 'update') AS change,
       was.deal_impressions AS old_deal_impressions, was.orders AS old_orders, was.nob AS old_nob
FROM now LEFT JOIN was
  ON was.log_date = now.log_date
 AND was.content_name = now.content_name
 AND was.txnmy_pds_v3_name IS NOT DISTINCT FROM now.txnmy_pds_v3_name
 AND was.browse_header IS NOT DISTINCT FROM now.browse_header
 AND was.page_campaign IS NOT DISTINCT FROM now.page_campaign
"""

FEED_RECORDS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, {day_column} AS day, copies, arrived_at
    FROM (
        SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS arrived_at
        FROM {table} GROUP BY ALL
    )
    """ for table, day_column in DAY_COLUMNS.items())

LANDING_MANIFEST = f"""
SELECT source_name, if(year(day) IN (2014, 2015), day, NULL) AS partition_day,
       sum(copies)::BIGINT AS rows_read, count(*) AS rows_stored
FROM ({FEED_RECORDS})
GROUP BY ALL
"""

EXTRACT_CONTROL_TOTALS = f"""
SELECT date_trunc('month', log_date)::DATE AS month_start,
       count(*) AS row_count,
       count(DISTINCT page_campaign) AS campaigns,
       count(DISTINCT content_name) AS deals,
       count(*) - count(browse_header) AS null_headers,
       sum(in_campaign_deal_impressions)::BIGINT AS impressions,
       sum(in_campaign_gb) AS gb
FROM ({REPORT})
GROUP BY ALL
"""
