"""Feature preprocessing shared by training and scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from holdfast.functions import behaviour
from holdfast.functions.values import number
from holdfast.operators import selection
from holdfast.operators.columns import to_source_names
from holdfast.operators.preparation import (
    MAX_LEVELS,
    Fills,
    Preparation,
    get_one_hot_names,
    encode_ordinal,
)
from holdfast.schema import ATTRIBUTES, CATEGORIES, MEASURES, MissingColumnsError

INPUTS_COL = "_inputs"
# Spark ML trees do not support missing values. A sentinel below every real value still lets a split isolate them.
TREE_MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class FeatureSet:
    """A model's features: the ``numeric`` ones (raw and derived), then a one-hot indicator per encoded level.

    Each row's inputs are stored in one array: the numeric values, then the level index of each categorical column
    (0 if the level is not encoded). The indices are expanded to one-hot indicators only when a model reads them.
    """

    numeric: Sequence[str]
    encoded_levels: dict[str, list[str]] = field(default_factory=dict)
    fills: Fills = field(default_factory=lambda: Fills({}, {}))

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        prepare: bool = True,
        derive: bool = False,
        max_levels: int = MAX_LEVELS,
    ) -> Self:
        """Fit a feature set on ``customers``, including the derived features if ``derive`` is true.

        If ``prepare`` is false, missing values are not imputed and categorical columns are excluded.
        """
        numeric = [
            *MEASURES,
            *(
                behaviour.get_feature_names(behaviour.TRAINING_FEATURES)
                if derive
                else ()
            ),
        ]
        if not prepare:
            return cls(numeric)
        params = Preparation.fit(customers, max_levels=max_levels)
        return cls(numeric, params.encoded_levels, params.fills)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *get_one_hot_names(self.encoded_levels)]

    def selected(self, labelled_df: DataFrame) -> Self:
        """Select the features that are non-constant and associated with churn in ``labelled_df``."""
        report = selection.build_feature_report(
            self.prepared(labelled_df), self.numeric, self.encoded_levels
        )
        return type(self)(
            *selection.get_selected_features(report, self.numeric, self.encoded_levels),
            self.fills,
        )

    def prepared(self, df: DataFrame) -> DataFrame:
        """Rename columns to their source names, impute missing values and add the derived features.

        Missing numeric columns default to 0 and missing categorical columns to null. Raises ``MissingColumnsError``
        if ``df`` has none of the attribute columns.
        """
        df = to_source_names(df)
        existing_cols = {name.lower() for name in df.columns}
        if existing_cols.isdisjoint(ATTRIBUTES):
            raise MissingColumnsError("the table to score", list(ATTRIBUTES))
        default_cols = {
            name: lit(None).cast("string") if name in CATEGORIES else lit(0.0)
            for name in ATTRIBUTES
            if name not in existing_cols
        }
        derived_cols = behaviour.build_feature_columns(
            feature
            for feature in behaviour.ALL_FEATURES
            if feature.__name__ in self.numeric
        )
        # Reapply the defaults after imputation, which would otherwise overwrite them as missing values.
        return (
            self.fills.apply(df.withColumns(default_cols))
            .withColumns(default_cols)
            .withColumns(derived_cols)
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the input array column to ``df``, leaving the existing columns unchanged."""
        level_indices = (
            encode_ordinal(name, levels) for name, levels in self.encoded_levels.items()
        )
        inputs = array(*map(number, self.numeric), *level_indices)
        return self.prepared(df.withColumn("_row", struct("*"))).select(
            "_row.*", inputs.alias(INPUTS_COL)
        )

    def spelt_out(self) -> list[Column]:
        """Expand the input array into one numeric column per feature in :attr:`names`, with missing values as 0."""
        return [F.expr(expr) for expr in self._expressions(0.0)]

    def for_trees(self) -> Column:
        """Return the expanded features as one array, with missing values replaced by ``TREE_MISSING_SENTINEL``."""
        return F.expr(f"array({', '.join(self._expressions(TREE_MISSING_SENTINEL))})")

    def _expressions(self, fill_value: float) -> list[str]:
        exprs = [
            f"coalesce({INPUTS_COL}[{i}], {fill_value}D)"
            for i in range(len(self.numeric))
        ]
        for i, levels in enumerate(self.encoded_levels.values(), len(self.numeric)):
            exprs += [
                f"double({INPUTS_COL}[{i}] = {level})"
                for level in range(1, len(levels) + 1)
            ]
        return exprs

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        return cls(
            document["numeric"], document["encoded_levels"], Fills(**document["fills"])
        )
