"""String normalization for comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, rtrim


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Lowercase every string column and trim trailing spaces.

    Comparing the results emulates a warehouse collation that ignores case and trailing spaces.
    """
    return df.withColumns(
        {name: lower(rtrim(name)) for name, dtype in df.dtypes if dtype == "string"}
    )
