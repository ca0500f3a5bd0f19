"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from dealprism.functions.measures import first_matching_label

HOLDOUT_MODULUS = 5


def role(label_col: str, id_col: str) -> Column:
    """Assign a `role`: 'unlabelled' for null labels, 'test' for every fifth id, else 'train'."""
    conditions = {
        "unlabelled": isnull(label_col),
        "test": col(id_col) % HOLDOUT_MODULUS == 0,
    }
    return first_matching_label(conditions, otherwise="train").alias("role")
