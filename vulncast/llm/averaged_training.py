"""Distributed training of a window network on a full corpus by parameter averaging (McDonald et al., 2010).

Workers are logical: text chunks are assigned to them by hash, and the word count determines how many there are.
The model is therefore independent of input partitioning and cluster size. Training runs in stages. All workers in a
stage start from the same weights, and the next stage starts from their mean. Workers that start from poor weights
diverge from each other, so early stages use only a few; each later stage has as many as all previous stages combined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import case_when
from vulncast.llm.batches import to_byte_buffer
from vulncast.llm.window_network import Trainer, WindowNetwork, Windows
from vulncast.session import get_shuffle_partitions
from vulncast.sources.filesystem import Folder
from vulncast.sources.tables import overwrite_table

_FIRST_STAGES = (2, 2, 2, 2)
# Fixed-point scale factor. Weights are summed as integers so the mean does not depend on summation order.
_WEIGHT_STEPS = 1 << 20
_WORDS_PER_VOTE = 1024


@dataclass(frozen=True)
class Training:
    """Training settings. Each worker trains on up to about ``worker_words`` words in batches of up to ``batch_words``.

    On a small corpus the batch size is reduced so that each worker still takes about ``least_steps`` steps.
    """

    epochs: int = 1
    rate: float = 0.02
    worker_words: int = 1 << 21
    batch_words: int = 2048
    least_steps: int = 128
    seed: int = 0

    def workers_by_stage(self, num_words: int) -> list[int]:
        worker_counts = list(_FIRST_STAGES)
        while sum(worker_counts) * self.worker_words < num_words:
            worker_counts.append(sum(worker_counts))
        return worker_counts

    def run(
        self,
        chunks: DataFrame,
        num_words: int,
        network: WindowNetwork,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Train on each of the ``num_words`` words once per epoch and return the final weights.

        ``chunks`` has a hash column ``lot`` and a ``symbols`` column (see ``Windows.chunk``). It is written once,
        partitioned by stage.
        """
        worker_counts = self.workers_by_stage(num_words)
        worker_id = F.pmod("lot", F.lit(sum(worker_counts))).cast("int")
        stage = case_when(
            [
                (worker_id < end, stage_id)
                for stage_id, end in enumerate(accumulate(worker_counts))
            ],
            None,
        )
        schedule = list(enumerate(worker_counts)) * self.epochs
        with Folder.scratch(chunks.sparkSession, "training") as scratch:
            assigned_chunks = chunks.withColumns({"worker": worker_id, "stage": stage})
            stored_chunks = overwrite_table(
                assigned_chunks, scratch.path, "chunks", ["stage"]
            )
            for round_id, (stage_id, num_workers) in enumerate(schedule):
                num_partitions = min(
                    num_workers, get_shuffle_partitions(chunks.sparkSession)
                )
                shards = stored_chunks.filter(
                    F.col("stage") == stage_id
                ).repartitionById(num_partitions, "worker")
                weights = self._averaged(
                    shards,
                    network,
                    weights,
                    self.rate * (1 - round_id / len(schedule)),
                    round_id,
                )
        return weights

    def _averaged(
        self,
        chunks: DataFrame,
        network: WindowNetwork,
        weights: np.ndarray,
        learning_rate: float,
        round_id: int,
    ) -> np.ndarray:
        """Train each worker and average their weights, weighted by word count. Failed workers are simply rerun."""

        def train_worker(shard: pa.Table) -> pa.Table:
            sorted_symbols = shard.sort_by(
                [("lot", "ascending"), ("symbols", "ascending")]
            )["symbols"].combine_chunks()
            windows = Windows.from_chunks(
                *to_byte_buffer(sorted_symbols), network.reach
            )
            batch_size = min(self.batch_words, -(-len(windows) // self.least_steps))
            trainer = Trainer(network, weights, learning_rate)
            for contexts, targets in windows.shuffled(
                np.random.default_rng([self.seed, round_id])
            ).batches(batch_size):
                trainer.step(contexts, targets)
            mixing_weights = np.full(len(weights), -(-len(windows) // _WORDS_PER_VOTE))
            weighted_params = (
                np.rint(trainer.weights * _WEIGHT_STEPS).astype(np.int64)
                * mixing_weights
            )
            return pa.table(
                {
                    "place": np.arange(len(weights)),
                    "total": weighted_params,
                    "votes": mixing_weights,
                }
            )

        worker_results = chunks.groupBy("worker").applyInArrow(
            train_worker, "place BIGINT, total BIGINT, votes BIGINT"
        )
        weighted_mean = F.sum("total") / F.sum("votes") / _WEIGHT_STEPS
        means = (
            worker_results.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
        )
        result = weights.copy()
        result[means["place"].to_numpy()] = means["weight"].to_numpy()
        return result
