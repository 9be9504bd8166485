"""Z-score standardisation of numeric columns using the population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and standard deviation. A constant column has a standard deviation of 0."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Mapping[str, Column]) -> Scaling:
        """Compute statistics for all ``columns`` in one pass. Values must not be null or NaN."""

        def build_stats(column: Column) -> Column:
            # Detect constant columns by min and max, since their stddev can be non-zero from floating-point error.
            stddev = F.when(
                F.min(column) < F.max(column), F.stddev_pop(column)
            ).otherwise(0.0)
            return F.struct(F.avg(column).alias("mean"), stddev.alias("deviation"))

        stats = df.agg(
            *[build_stats(column).alias(name) for name, column in columns.items()]
        ).first()
        return cls(
            {name: stats[name].mean for name in columns},
            {name: stats[name].deviation for name in columns},
        )

    def apply(self, columns: Mapping[str, Column]) -> dict[str, Column]:
        """Return the z-score of each column, or 0 for a column that was constant during fitting."""
        return {
            name: (
                (column - self.means[name]) / self.deviations[name]
                if self.deviations[name]
                else F.lit(0.0)
            )
            for name, column in columns.items()
        }
