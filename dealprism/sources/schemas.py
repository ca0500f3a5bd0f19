"""Schema definitions for the eight raw tables and the experiment log."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)
BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

WIDGETS = "widget_contents"
CLICKS = "fact_clickstream"
RECENT_PAGES = "page_extract_recent"
ARCHIVED_PAGES = "page_extract_archive"
ORDER_EVENTS = "order_events"
ORDER_MASTER = "fact_order_master"
DEALS = "dim_deal"
DEAL_ATTRIBUTES = "dim_deal_attr"
ASSIGNMENTS = "campaign_assignments"


class SchemaMismatchError(ValueError):
    """Raised when data has a missing or mistyped column, or is incompatible with a table."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *make_schema(**columns)])


def require_columns(
    label: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` if an expected column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaMismatchError(f"{label}: {'; '.join(errors)}")


_PAGE_EXTRACT_SCHEMA = make_schema(
    page_view_id=BIGINT,
    event_date=DATE,
    page_type_name=STRING,
    browse_header=STRING,
    loaded_at=TIMESTAMP_NTZ,
)

SOURCE_SCHEMAS = {
    WIDGETS: make_schema(
        log_date=DATE,
        page_id=BIGINT,
        content_name=STRING,
        content_type=STRING,
        loaded_at=TIMESTAMP_NTZ,
    ),
    CLICKS: make_schema(
        page_view_id=BIGINT,
        event_date=DATE,
        page_campaign=STRING,
        bot_ind=INT,
        loaded_at=TIMESTAMP_NTZ,
    ),
    RECENT_PAGES: _PAGE_EXTRACT_SCHEMA,
    ARCHIVED_PAGES: _PAGE_EXTRACT_SCHEMA,
    ORDER_EVENTS: make_schema(
        parent_page_view_id=BIGINT,
        event_date=DATE,
        deal_key=BIGINT,
        order_id=BIGINT,
        loaded_at=TIMESTAMP_NTZ,
    ),
    ORDER_MASTER: make_schema(
        order_id=BIGINT,
        gross_bookings=AMOUNT,
        gross_revenue=AMOUNT,
        net_operational_bookings=AMOUNT,
        net_operational_revenue=AMOUNT,
        units_sold=INT,
        loaded_at=TIMESTAMP_NTZ,
    ),
    DEALS: make_schema(deal_key=BIGINT, permalink=STRING),
    DEAL_ATTRIBUTES: make_schema(deal_key=BIGINT, txnmy_pds_v3_name=STRING),
}

# The experiment log is stored alongside the report's sources, but the report does not require it.
INPUT_SCHEMAS = {
    **SOURCE_SCHEMAS,
    ASSIGNMENTS: make_schema(
        page_view_id=BIGINT,
        event_date=DATE,
        page_campaign=STRING,
        arm=STRING,
        loaded_at=TIMESTAMP_NTZ,
    ),
}

# The event date column of each of the five dated feeds.
DAY_COLUMNS = {
    WIDGETS: "log_date",
    CLICKS: "event_date",
    RECENT_PAGES: "event_date",
    ARCHIVED_PAGES: "event_date",
    ORDER_EVENTS: "event_date",
}

# The partition column of a landed feed: the event date, or null in the default partition.
PARTITION_DAY = "partition_day"


def record_schema(source: str) -> StructType:
    """Return a source's schema without the `loaded_at` ingestion timestamp."""
    return StructType(
        [field for field in SOURCE_SCHEMAS[source] if field.name != "loaded_at"]
    )
