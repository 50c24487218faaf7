"""Churn label definitions. They differ only in how they handle a null or invalid attrition flag."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from holdfast.schema import CHURNED, ATTRITION_FLAG, RETAINED


def training_label() -> Column:
    """Return 1 for customers flagged as churned and 0 otherwise. Used for model training."""
    return col(ATTRITION_FLAG).eqNullSafe(CHURNED).cast("int")


def mapped_label() -> Column:
    """Return 1 for churned, 0 for retained and null for any other flag. Used for analyses."""
    return when(col(ATTRITION_FLAG) == CHURNED, 1).when(
        col(ATTRITION_FLAG) == RETAINED, 0
    )


def fallback_label() -> Column:
    """Return 0 for customers flagged as retained and 1 otherwise. Used for data that only flags retained customers."""
    return (~col(ATTRITION_FLAG).eqNullSafe(RETAINED)).cast("int")


def has_valid_flag() -> Column:
    return col(ATTRITION_FLAG).isin(CHURNED, RETAINED)
