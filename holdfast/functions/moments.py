"""Mean, variance and correlation aggregates that are exact for constant columns.

Merging partial aggregates introduces floating-point error, so Spark's built-ins can report a tiny nonzero variance
for a constant column, and dividing by it gives meaningless results. Comparing min and max detects constants reliably.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)


def is_non_constant(x: Column) -> Column:
    return F.min(x) < F.max(x)


def mean(x: Column) -> Column:
    return when(is_non_constant(x), avg(x)).otherwise(F.min(x))


def sample_variance(x: Column) -> Column:
    return var_samp(x) * is_non_constant(x).cast("int")


def sample_deviation(x: Column) -> Column:
    return sqrt(sample_variance(x))


def pearson_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two columns that have no missing values.

    Returns null if either column is constant, where ``corr`` would raise.
    """
    corr = when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))),
    )
    return when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
