"""Column helpers for missing values, safe division and conditional arrays."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    from_json,
    isnan,
    lit,
    when,
)


def number(name: str) -> Column:
    """Cast the numeric column ``name`` to double and convert NaN, which also means missing, to null."""
    return expr(f"nanvl(double(`{name}`), NULL)")


def all_non_missing(names: Iterable[str]) -> Column:
    """Check that none of the given numeric columns is null or NaN."""
    return reduce(and_, (col(name).isNotNull() & ~isnan(name) for name in names))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def clamp_near_zero(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0, treating them as floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order. A null condition counts as false."""
    return drop_null_names(
        when(condition, name) for name, condition in conditions.items()
    )


def drop_null_names(names: Iterable[Column]) -> Column:
    """Return an array of the non-null names. Avoids ``array_compact``, which would disable whole-stage codegen."""
    empty_string = lit("")
    return array_remove(array(*(coalesce(name, empty_string) for name in names)), "")


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)
