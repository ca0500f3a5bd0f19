"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter

from dealprism.session import session_settings

# Disable automatic broadcast joins and lower skew thresholds to plan small tables like large ones.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the text of a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_plan_with_exchange_reuse(df: DataFrame) -> str:
    """Return the physical plan with AQE disabled, so each reused shuffle appears only once."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return get_physical_plan(df)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of each subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_capture_plan)
    return plans
