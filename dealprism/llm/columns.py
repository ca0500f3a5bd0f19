"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty(column: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(sanitize_utf8(column), lit(""))


def with_fields(rows: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Evaluate a struct once, and add or replace a column for each of the named fields."""
    struct_df = rows.withColumn(field_names[0], struct)
    return struct_df.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )
