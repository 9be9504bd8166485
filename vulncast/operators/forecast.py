"""Build ranked forecasts for multiple target years from each segment's base probabilities."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vulncast.functions.basic import clip, lookup, string_array
from vulncast.functions.time import as_utc
from vulncast.operators.rankings import SEGMENT
from vulncast.operators.relational import filter_without_pushdown
from vulncast.rules.forecast import (
    DEFAULT_FORECAST_RULES,
    LIST_SIZE,
    ForecastRules,
    TechnologyGrowth,
)

PROBABILITY_FLOOR = 0.001
MAX_TREND_WEIGHT = 3.0
MAX_GROWTH_PERIODS = 4.0
UNCERTAINTY_PER_YEAR = 0.15
MIN_CERTAINTY = 0.2
DECAY_PER_RANK = 0.08
NOTABLE_TREND = 0.1
COMPARED_DECIMALS = 9


@dataclass(frozen=True)
class Forecaster:
    """Forecast ``target_years`` relative to ``as_of``, without reading the system clock.

    The input has one row per segment and class: ``keys``, ``class_idx``, ``vulnerability``, ``trend`` and ``p``.
    `top_ten` runs the full pipeline, and each step can be used on its own. Rules are applied as expressions rather
    than joins, and no window spans segments, so input partitioned by segment is not shuffled again.
    """

    as_of: datetime
    target_years: Sequence[int]
    noise: bool = False
    rules: ForecastRules = DEFAULT_FORECAST_RULES
    keys: Sequence[str] = SEGMENT

    def __post_init__(self) -> None:
        if not self.target_years:
            raise ValueError("Name at least one target year.")
        if min(self.target_years) < self._this_year:
            raise ValueError(
                f"Target year {min(self.target_years)} lies before the as-of year {self._this_year}."
            )

    def top_ten(self, base_df: DataFrame) -> DataFrame:
        """Return each list's top ten with ``forecast_rank``, ``confidence``, ``factors`` and ``prediction_date``."""
        adjusted_df = self.adjust(base_df).drop("multiplier")
        scored_df = self.with_confidence(
            self.perturb(adjusted_df) if self.noise else adjusted_df
        )
        top_df = filter_without_pushdown(
            self.pin(self.rank(scored_df)), F.col("forecast_rank") <= LIST_SIZE
        )
        return self.with_factors(top_df).withColumn(
            "prediction_date", F.lit(as_utc(self.as_of))
        )

    def adjust(self, base_df: DataFrame) -> DataFrame:
        """Apply the trend, growth and threat adjustments to the probabilities for each target year."""
        return self.threat_adjust(self.growth_adjust(self.trend_adjust(base_df)))

    def trend_adjust(self, base_df: DataFrame) -> DataFrame:
        """Explode rows by ``target_year`` if that column is missing, then scale ``p`` by the risk's trend.

        A positive trend increases ``p``, even though it means the risk has been moving down the ranking.
        """
        years = F.explode(F.lit(sorted(set(self.target_years))))
        yearly_df = (
            base_df
            if "target_year" in base_df.columns
            else base_df.withColumn("target_year", years)
        )
        return self.normalize(
            yearly_df, F.col("p") * (1 + F.col("trend") * self._trend_weight / 5)
        )

    def growth_adjust(self, df: DataFrame) -> DataFrame:
        """Scale ``p`` by a ``multiplier`` for compounding technology growth."""
        periods = F.least(self._horizon / 1.5, F.lit(MAX_GROWTH_PERIODS))
        rule = {
            name: self._by_risk(
                {
                    risk: getattr(growth, name)
                    for risk, growth in self.rules.growth.items()
                },
                0,
            )
            for name in TechnologyGrowth._fields
        }
        compounded = 1 + rule["impact"] * F.pow(1 + rule["yearly_growth"], periods) * (
            rule["technologies"] / 3
        )
        long_range = F.when(
            periods >= MAX_GROWTH_PERIODS, 1 + rule["long_range_impact"] / 2
        ).otherwise(1.0)
        return self.normalize(
            df.withColumn("multiplier", compounded * long_range),
            F.col("p") * F.col("multiplier"),
        )

    def threat_adjust(self, df: DataFrame) -> DataFrame:
        """Scale ``p`` by a ``multiplier`` for the emerging threats that affect the risk."""
        exposure = self._horizon / 2
        multipliers = {
            risk: math.prod(1 + impact * exposure for impact in impacts.values())
            for risk, impacts in self.rules.threats.items()
        }
        multiplier_df = df.withColumn("multiplier", self._by_risk(multipliers, 1.0))
        return self.normalize(
            multiplier_df, F.col("p") * F.col("multiplier"), floor=0.0
        )

    def perturb(self, df: DataFrame) -> DataFrame:
        """Add Gaussian noise ``z``, scaled by the horizon, to ``p`` and keep the original value in ``p_before``.

        The noise is derived from a hash of the row key, so unlike ``randn`` it is deterministic across reruns,
        retries and repartitioning.
        """
        u1, u2 = (self._uniform(salt) for salt in ("radius", "angle"))
        noise_df = df.withColumns(
            {"p_before": F.col("p"), "z": F.sqrt(-2 * F.log(u1)) * F.cos(math.tau * u2)}
        )
        return self.normalize(noise_df, F.col("p") + self.noise_scale * F.col("z"))

    def normalize(
        self, df: DataFrame, weight: Column, floor: float = PROBABILITY_FLOOR
    ) -> DataFrame:
        """Set ``p`` to ``weight`` clipped to [floor, 1] and normalized to sum to 1 per segment and target year."""
        clipped_df = df.withColumn("p", clip(weight, floor, 1.0))
        return clipped_df.withColumn("p", F.col("p") / F.sum("p").over(self._each_list))

    def with_confidence(self, df: DataFrame) -> DataFrame:
        """Add ``confidence``: ``p`` weighted by trend strength, horizon and the target year's multipliers."""
        return df.withColumn(
            "confidence", F.least(F.lit(1.0), self.weighed(F.col("p")))
        )

    def weighed(self, p: Column) -> Column:
        """Return a row's confidence for probability ``p``, before it is capped at 1."""
        certainty = F.greatest(F.lit(MIN_CERTAINTY), 1 - self.noise_scale)
        multipliers = {
            year: self._by_risk(mapping, 1.0)
            for year, mapping in self.rules.year_multipliers.items()
        }
        year_multiplier = lookup(F.col("target_year"), multipliers, 1.0)
        return (
            p * (1 + F.abs("trend") * self._trend_weight) * certainty * year_multiplier
        )

    def with_factors(self, df: DataFrame) -> DataFrame:
        """Add ``factors``, an ordered array of contributing factors that may be empty but is never null."""
        trend = F.col("trend")
        empty_array = string_array([])

        def lookup_factors(
            condition: Column, mapping: Mapping[str, Sequence[str]]
        ) -> Column:
            factors = self._by_risk(
                {risk: string_array(texts) for risk, texts in mapping.items()},
                empty_array,
            )
            return F.when(condition, factors).otherwise(empty_array)

        trend_factors = (
            F.when(
                trend > NOTABLE_TREND, string_array(["Historical trend: increasing"])
            )
            .when(
                trend < -NOTABLE_TREND, string_array(["Historical trend: decreasing"])
            )
            .otherwise(empty_array)
        )
        technology_factors = lookup_factors(
            self._horizon > 3, self.rules.technology_factors
        )
        long_range_factors = lookup_factors(
            self.is_long_range, self.rules.long_range_factors
        )
        return df.withColumn(
            "factors", F.concat(trend_factors, technology_factors, long_range_factors)
        )

    def rank(self, df: DataFrame) -> DataFrame:
        """Add ``forecast_rank`` by descending confidence, then decay the confidence linearly by rank.

        Confidences are compared at nine decimals so that floating-point summation order cannot break a tie.
        """
        window = self._each_list.orderBy(
            F.round("confidence", COMPARED_DECIMALS).desc(), "class_idx"
        )
        ranked_df = df.withColumn("forecast_rank", F.row_number().over(window))
        decay = 1 - DECAY_PER_RANK * (F.col("forecast_rank") - 1)
        return ranked_df.withColumn("confidence", F.col("confidence") * decay)

    def pin(self, ranked_df: DataFrame) -> DataFrame:
        """Move the pinned risks of long-range lists into their rank ranges using sequential swaps.

        A risk outside its range is swapped with the risk at the range's first rank; later swaps may undo
        earlier ones. Each row carries the pinned risks' initial ranks, so it can apply all swaps independently.
        """
        if not self.rules.pinned_ranks:
            return ranked_df
        name = F.col("vulnerability")
        rank = F.col("forecast_rank")
        start_ranks = [
            F.max(F.when(name == risk, rank)).over(self._each_list)
            for risk in self.rules.pinned_ranks
        ]
        rules = [
            F.struct(
                F.lit(index).alias("slot"),
                F.lit(first).alias("first"),
                F.lit(last).alias("last"),
            )
            for index, (first, last) in enumerate(
                self.rules.pinned_ranks.values(), start=1
            )
        ]

        def apply_rule(ranks: Column, rule: Column) -> Column:
            current = ranks[rule["slot"]]
            first = rule["first"]
            swapped = F.transform(
                ranks,
                lambda x: F.when(x == current, first)
                .when(x == first, current)
                .otherwise(x),
            )
            return F.when(
                (F.col("_length") >= first) & ~current.between(first, rule["last"]),
                swapped,
            ).otherwise(ranks)

        df = ranked_df.withColumns(
            {
                "_ranks": F.array(rank, *start_ranks),
                "_length": F.count("*").over(self._each_list),
            }
        )
        final_rank = F.when(
            self.is_long_range, F.aggregate(F.array(*rules), "_ranks", apply_rule)[0]
        ).otherwise(rank)
        return df.withColumn("forecast_rank", final_rank).drop("_ranks", "_length")

    @property
    def noise_scale(self) -> Column:
        """The standard deviation of the noise in a row's target year."""
        return UNCERTAINTY_PER_YEAR * self._horizon

    @property
    def is_long_range(self) -> Column:
        """Whether pinned ranks and long-range factors apply in a row's target year."""
        return F.col("target_year") >= self.rules.long_range_year

    @property
    def _this_year(self) -> int:
        return as_utc(self.as_of).year

    @property
    def _horizon(self) -> Column:
        return F.col("target_year") - self._this_year

    @property
    def _trend_weight(self) -> Column:
        return F.least(self._horizon / 2, F.lit(MAX_TREND_WEIGHT))

    @property
    def _each_list(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "target_year")

    @staticmethod
    def _by_risk(mapping: Mapping[str, object], default: object) -> Column:
        return lookup(F.col("vulnerability"), mapping, default)

    def _uniform(self, salt: str) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(salt), *self.keys, "target_year", "vulnerability"), 12
        )
        return (bits + 0.5) / float(2**52)
