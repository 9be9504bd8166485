"""Monte Carlo estimates of forecast rank uncertainty, obtained by re-ranking each list under sampled noise."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.operators.forecast import COMPARED_DECIMALS, PROBABILITY_FLOOR, Forecaster
from vulncast.rules.forecast import LIST_SIZE
from vulncast.shipping import ship_library

# With this many draws, the standard error of an estimated probability is at most 0.011.
DRAWS = 2048
_VALUES_PER_BATCH = 1 << 18


def rank_chances(
    base_df: DataFrame, forecaster: Forecaster, draws: int = DRAWS
) -> DataFrame:
    """Estimate ``rank_chances``, the probability of each top-ten rank, for every class in each list.

    ``forecast_rank`` is the noise-free rank, or null outside the top ten. Each list is seeded by its keys and year,
    so results are reproducible and independent of other lists. A list's draws are generated and aggregated within
    one task and are never expanded into rows.
    """
    list_keys = [*forecaster.keys, "target_year"]
    ranked = forecaster.pin(
        forecaster.rank(forecaster.with_confidence(forecaster.adjust(base_df)))
    )
    rank = F.when(F.col("forecast_rank") <= LIST_SIZE, F.col("forecast_rank")).alias(
        "forecast_rank"
    )
    entry = F.struct(
        "class_idx",
        "vulnerability",
        rank,
        "p",
        forecaster.weighed(F.lit(1.0)).alias("weight"),
    )
    lists = ranked.groupBy(*list_keys).agg(
        F.sort_array(F.collect_list(entry)).alias("classes")
    )
    pinned_ranks = dict(forecaster.rules.pinned_ranks)

    def simulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            probabilities = [
                _simulate_rank_probabilities(
                    **params, pinned_ranks=pinned_ranks, draws=draws
                ).tolist()
                for params in batch.to_pylist()
            ]
            yield pa.array(probabilities, pa.list_(pa.list_(pa.float64())))

    ship_library(base_df.sparkSession)
    simulation_params = F.struct(
        *[
            F.col("classes")[name].alias(name)
            for name in ("vulnerability", "p", "weight")
        ],
        forecaster.noise_scale.alias("noise"),
        forecaster.is_long_range.alias("is_long_range"),
        F.shiftrightunsigned(F.xxhash64(*list_keys), 1).alias("seed"),
    )
    simulated = lists.withColumn(
        "rank_chances", F.arrow_udf(simulate, "ARRAY<ARRAY<DOUBLE>>")(simulation_params)
    )
    per_class = simulated.select(
        *list_keys, F.inline_outer(F.arrays_zip("classes", "rank_chances"))
    )
    class_cols = [
        F.col("classes")[name].alias(name)
        for name in ("class_idx", "vulnerability", "forecast_rank")
    ]
    return per_class.select(*list_keys, *class_cols, "rank_chances")


def final_ranks(
    confidences: np.ndarray, pins: Sequence[tuple[int, int, int]]
) -> np.ndarray:
    """Apply the NumPy equivalent of `Forecaster.rank` and `Forecaster.pin` to each row of class confidences.

    Each pin is a ``(class_idx, min_rank, max_rank)`` tuple giving a class's allowed rank range.
    """
    ranks = (
        np.argsort(
            -confidences.round(COMPARED_DECIMALS), axis=1, kind="stable"
        ).argsort(axis=1)
        + 1
    )
    for class_idx, min_rank, max_rank in pins:
        current_rank = ranks[:, [class_idx]]
        swapped = np.where(
            ranks == current_rank,
            min_rank,
            np.where(ranks == min_rank, current_rank, ranks),
        )
        ranks = np.where(
            (min_rank <= ranks.shape[1])
            & ((current_rank < min_rank) | (current_rank > max_rank)),
            swapped,
            ranks,
        )
    return ranks


def _simulate_rank_probabilities(
    vulnerability: list[str],
    p: list[float],
    weight: list[float],
    noise: float,
    is_long_range: bool,
    seed: int,
    pinned_ranks: Mapping[str, tuple[int, int]],
    draws: int,
) -> np.ndarray:
    """Simulate one list and return the fraction of draws in which each class takes each rank."""
    pins = [
        (vulnerability.index(name), *rank_range)
        for name, rank_range in pinned_ranks.items()
        if name in vulnerability
    ]
    rng = np.random.default_rng(seed)
    draws = draws if noise else 1
    batch_size = max(1, _VALUES_PER_BATCH // len(p))
    counts = np.zeros((len(p), LIST_SIZE + 1))
    for offset in range(0, draws, batch_size):
        noisy_p = np.clip(
            p + noise * rng.standard_normal((min(batch_size, draws - offset), len(p))),
            PROBABILITY_FLOOR,
            1,
        )
        confidences = np.minimum(
            1, noisy_p / noisy_p.sum(axis=1, keepdims=True) * weight
        )
        rank_indices = np.minimum(
            final_ranks(confidences, pins if is_long_range else []) - 1, LIST_SIZE
        )
        np.add.at(counts, (np.arange(len(p)), rank_indices), 1)
    return counts[:, :LIST_SIZE] / draws
