"""Soft and hard voting over the base models' probabilities."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import col

from holdfast.functions.risk import predicted_class
from holdfast.schema import BASE_PROBABILITIES

# Weights of the random forest, depthwise and leafwise models, in that order.
VOTE_WEIGHTS = (1, 2, 2)


def weighted_sum(weights: Sequence[float]) -> Column:
    return reduce(
        add,
        (
            weight * col(name)
            for weight, name in zip(weights, BASE_PROBABILITIES, strict=True)
        ),
    )


def soft_vote(weights: Sequence[float] = VOTE_WEIGHTS) -> Column:
    """Return the weighted mean of the three base model probabilities."""
    return weighted_sum(weights) / sum(weights)


def churn_votes(weights: Sequence[float] = VOTE_WEIGHTS) -> Column:
    """Return the total weight of the models that predict churn."""
    pairs = zip(weights, BASE_PROBABILITIES, strict=True)
    return reduce(add, (weight * predicted_class(col(name)) for weight, name in pairs))


def hard_vote(weights: Sequence[float] = VOTE_WEIGHTS) -> Column:
    """Return the weighted fraction of models that predict churn. A value above 0.5 is a majority for churn."""
    return churn_votes(weights) / sum(weights)
