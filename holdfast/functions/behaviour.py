"""Row-level behavioural features derived from the numeric columns.

A feature is null if an input is missing, a denominator is 0 or a logarithm is undefined.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log1p, try_divide, when

from holdfast.functions.values import number


def trans_change_ratio() -> Column:
    """Return the transaction count divided by one plus its Q4-to-Q1 change ratio."""
    return try_divide(number("total_trans_ct"), number("total_ct_chng_q4_q1") + 1)


def inactivity_score() -> Column:
    """Return inactive months times utilization, which is high for inactive customers who carry a balance."""
    return number("months_inactive_12_mon") * number("avg_utilization_ratio")


def engagement_score() -> Column:
    """Return a weighted sum of transaction amount and count, with a penalty for inactive months."""
    return (
        0.4 * number("total_trans_amt")
        + 0.4 * number("total_trans_ct")
        - 0.2 * number("months_inactive_12_mon")
    )


def activity_index() -> Column:
    return log1p(number("total_trans_amt") * number("total_trans_ct"))


def avg_transaction_amount() -> Column:
    return log1p(try_divide(number("total_trans_amt"), number("total_trans_ct") + 1))


def risk_score() -> Column:
    """Score reliance on credit as a weighted sum of utilization and log revolving balance."""
    return 0.4 * number("avg_utilization_ratio") + 0.6 * log1p(
        number("total_revolving_bal")
    )


def utilization_risk_level() -> Column:
    """Bucket credit utilization: 0 up to 30%, 1 up to 60%, 2 up to 100%, null if out of range. Missing counts as 0%."""
    utilization = coalesce(number("avg_utilization_ratio"), lit(0.0))
    return (
        when(utilization < 0, None)
        .when(utilization <= 0.3, 0)
        .when(utilization <= 0.6, 1)
        .when(utilization <= 1, 2)
    )


Feature = Callable[[], Column]

TRAINING_FEATURES = (
    trans_change_ratio,
    inactivity_score,
    engagement_score,
    utilization_risk_level,
)
ADVISER_FEATURES = (
    activity_index,
    avg_transaction_amount,
    risk_score,
    inactivity_score,
)
ALL_FEATURES = (
    trans_change_ratio,
    inactivity_score,
    engagement_score,
    activity_index,
    avg_transaction_amount,
    risk_score,
    utilization_risk_level,
)


def get_feature_names(features: Iterable[Feature]) -> tuple[str, ...]:
    return tuple(feature.__name__ for feature in features)


def build_feature_columns(features: Iterable[Feature]) -> dict[str, Column]:
    """Map each feature's column name to its expression, for use with ``withColumns``."""
    return {feature.__name__: feature() for feature in features}
