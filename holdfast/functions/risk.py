"""Map churn probabilities to classes, grades and targeting tiers. Grade and tier lower bounds are inclusive."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

DECISION_THRESHOLD = 0.5
AT_RISK_THRESHOLD = 0.6
HIGH_TIER_THRESHOLD = 0.7
MID_TIER_THRESHOLD = 0.5

# Customer grades (danger, caution, safe) with their minimum probabilities, followed by the default (ordinary).
GRADE_THRESHOLDS = (("위험", 0.8), ("주의", AT_RISK_THRESHOLD), ("안전", 0.4))
DEFAULT_GRADE = "일반"


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the decision threshold. A tie is classified as retained."""
    return (probability > DECISION_THRESHOLD).cast("int")


def meets_threshold(probability: Column, threshold: float) -> Column:
    """Check that the probability is at least ``threshold`` and not null or NaN. Spark orders NaN above all numbers."""
    return probability.isNotNull() & (probability >= threshold) & ~isnan(probability)


def at_risk(probability: Column) -> Column:
    return meets_threshold(probability, AT_RISK_THRESHOLD)


def grade(probability: Column) -> Column:
    matching_grades = (
        when(meets_threshold(probability, threshold), name)
        for name, threshold in GRADE_THRESHOLDS
    )
    return coalesce(*matching_grades, lit(DEFAULT_GRADE))


def build_grade_columns(probability: Column) -> dict[str, Column]:
    """Return the ``grade`` and ``at_risk`` expressions, for use with ``withColumns``."""
    return {"grade": grade(probability), "at_risk": at_risk(probability)}


def build_tier_conditions(probability: Column) -> dict[str, Column]:
    """Return the filter condition for each targeting tier. A missing probability matches no tier."""
    return {
        "all": meets_threshold(probability, float("-inf")),
        "high": meets_threshold(probability, HIGH_TIER_THRESHOLD),
        "mid": (probability >= MID_TIER_THRESHOLD)
        & (probability < HIGH_TIER_THRESHOLD),
        "low": probability < MID_TIER_THRESHOLD,
    }
