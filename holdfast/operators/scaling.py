"""Feature scaling for linear models. Missing values stay missing, and a constant column is scaled to 0."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from holdfast.functions.values import number
from holdfast.operators.columns import aggregate_per_measure


@dataclass(frozen=True)
class ScalingParams:
    """The offset (``origin``) and scale (``unit``) of each measure, applied as ``(value - origin) / unit``."""

    scales: dict[str, tuple[float | None, float]]

    @classmethod
    def standard(cls, df: DataFrame, measures: Sequence[str]) -> Self:
        """Fit standardization to mean 0 and population standard deviation 1."""
        return cls._fit(df, measures, origin="avg({})", unit="stddev_pop({})")

    @classmethod
    def min_max(cls, df: DataFrame, measures: Sequence[str]) -> Self:
        """Fit min-max scaling to the range [0, 1]."""
        return cls._fit(df, measures, origin="min({})", unit="max({}) - min({})")

    @classmethod
    def _fit(
        cls, df: DataFrame, measures: Sequence[str], origin: str, unit: str
    ) -> Self:
        scales = {}
        for name, stats in aggregate_per_measure(
            df, measures, origin=origin, unit=unit, low="min({})", high="max({})"
        ).items():
            # Detect constant columns by min and max, which are exact; mean and stddev can have rounding error.
            scales[name] = (
                (stats["low"], 1.0)
                if stats["low"] == stats["high"]
                else (stats["origin"], stats["unit"])
            )
        return cls(scales)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (number(name) - origin) / unit
                for name, (origin, unit) in self.scales.items()
            }
        )
