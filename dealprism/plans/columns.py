"""The grains, measures and schemas of the derived tables."""

from dealprism.functions.measures import MONEY
from dealprism.operators.split import MeasureSplit
from dealprism.sources.schemas import AMOUNT, BIGINT, DATE, INT, STRING, make_schema

# Attribution never crosses midnight, so the date is part of every grain. Sort keys start with
# their highest-cardinality column, so most comparisons need only that column.
VIEW_KEY = ["page_id", "log_date"]
IMPRESSION_KEY = ["page_id", "log_date", "content_name"]
DEAL_DAY_KEY = ["content_name", "log_date"]
PLACEMENT_COLUMNS = ["page_type_name", "browse_header"]
ROLLUP_GROUP = ["log_date", "content_name", "browse_header", "page_campaign"]
ROLLUP_KEY = [
    "log_date",
    "content_name",
    "txnmy_pds_v3_name",
    "browse_header",
    "page_campaign",
]

# The encoded deal name used in shuffles. It is never persisted.
DEAL_CODE = "deal_code"

# The four booking amount columns, keyed by the aliases of their sums.
AMOUNTS = {
    "gb": "gross_bookings",
    "gr": "gross_revenue",
    "nob": "net_operational_bookings",
    "nor": "net_operational_revenue",
}

# The report's measure columns. Dashboards depend on their exact names and order.
COUNT_SPLITS = [
    MeasureSplit(
        "deal_impressions",
        "in_campaign_deal_impressions",
        "out_campaign_impressions",
        "total_deal_impressions",
    ),
    MeasureSplit("orders", "in_campaign_orders", "out_campaign_orders", "total_orders"),
]
MONEY_SPLITS = [
    MeasureSplit(name, f"in_campaign_{name}", f"out_campaign_{name}", f"total_{name}")
    for name in AMOUNTS
]

DETAILS_SCHEMA = make_schema(
    log_date=DATE,
    content_name=STRING,
    page_id=BIGINT,
    page_type_name=STRING,
    browse_header=STRING,
    page_campaign=STRING,
    order_id=BIGINT,
    **dict.fromkeys(AMOUNTS.values(), AMOUNT),
    units_sold=INT,
)

_ROLLUP_COLUMNS = dict(
    log_date=DATE,
    content_name=STRING,
    txnmy_pds_v3_name=STRING,
    browse_header=STRING,
    page_campaign=STRING,
    **dict.fromkeys(AMOUNTS, MONEY),
    deal_impressions=BIGINT,
    orders=BIGINT,
)
ROLLUP_SCHEMA = make_schema(**_ROLLUP_COLUMNS)
LABELLED_SCHEMA = make_schema(**_ROLLUP_COLUMNS, page_campaign_count=INT)
CAMPAIGN_COUNTS_SCHEMA = make_schema(
    log_date=DATE, content_name=STRING, campaign_count=INT
)

REPORT_SCHEMA = make_schema(
    page_campaign=STRING,
    content_name=STRING,
    txnmy_pds_v3_name=STRING,
    log_date=DATE,
    browse_header=STRING,
    **{name: BIGINT for _, *names in COUNT_SPLITS for name in names},
    **{name: MONEY for _, *names in MONEY_SPLITS for name in names},
)
