"""Model evaluation metrics and significance tests."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when

from holdfast.functions.values import divide_or_zero, clamp_near_zero

SIGNIFICANCE_LEVEL = 0.05


def f2_score(precision: Column, recall: Column) -> Column:
    """Compute the F2 score, which favours recall because a missed churner costs more than an unnecessary offer."""
    return divide_or_zero(5 * precision * recall, 4 * precision + recall)


def meta_score(f2: Column, pr_auc: Column, roc_auc: Column) -> Column:
    """Compute the composite score used to rank models and experiments."""
    return 0.5 * f2 + 0.3 * pr_auc + 0.2 * roc_auc


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of a Student's t statistic.

    Uses the complement for ``t`` near 0, where the direct form's argument would round to 1.
    """
    t_squared = t * t
    half_dof = degrees_of_freedom / 2
    direct = _regularized_beta(
        degrees_of_freedom / (degrees_of_freedom + t_squared), half_dof, lit(0.5)
    )
    complement = 1 - _regularized_beta(
        t_squared / (degrees_of_freedom + t_squared), lit(0.5), half_dof
    )
    return clamp_near_zero(
        when(t_squared < 1, complement).when(t_squared >= 1, direct), 1e-300
    )


def significance_stars(p_value: Column) -> Column:
    stars = (
        when(p_value < 0.001, "***")
        .when(p_value < 0.01, "**")
        .when(p_value < SIGNIFICANCE_LEVEL, "*")
    )
    return stars.otherwise("")


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Commons Math, which ships with Spark."""
    java_method = (lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta"))
    return reflect(*java_method, x, a, b).cast("double")
