"""Inference with a user-supplied text model over every record, in Arrow batches.

A scorer is any picklable callable that takes a list of texts and returns one score per text. It may return None
or NaN for a text, or raise; either way only that text fails.
"""

from __future__ import annotations

import functools
import logging
import math
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.functions.text import model_text
from vulncast.rules.feeds import NO_DESCRIPTION
from vulncast.session import materialize

log = logging.getLogger(__name__)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[list[str]], Sequence[float | None]]

NEUTRAL_SCORE = 0.5

# The input length of common sentiment models, in characters.
MODEL_INPUT_LENGTH = 512

_ERROR_LENGTH = 300


def score_texts(
    records: DataFrame,
    scorer: Scorer | None = None,
    input_length: int | None = MODEL_INPUT_LENGTH,
) -> DataFrame:
    """Score each description, adding the columns ``scored_length``, ``score``, ``failed`` and ``error``.

    Texts are truncated to ``input_length`` characters unless it is None. The score defaults to neutral when
    scoring fails or no scorer is given.
    """
    text = model_text(F.col("description"))
    texts = records.withColumn(
        "_text", text if input_length is None else F.substring(text, 1, input_length)
    )

    def score_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _answers(scorer, batch.tolist(), math.isqrt(len(batch))),
            columns=["score", "error"],
        )

    if scorer is None:
        result = F.struct(
            F.lit(NEUTRAL_SCORE).alias("score"),
            F.lit(None).cast("string").alias("error"),
        )
    else:
        result = F.pandas_udf(score_batch, "score DOUBLE, error STRING")("_text")
    return texts.withColumn("_answer", result).select(
        *records.columns,
        F.length("_text").alias("scored_length"),
        "_answer.score",
        F.col("_answer.error").isNotNull().alias("failed"),
        "_answer.error",
    )


def with_sentiment(records: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Score once and add the ``sentiment`` column used by the forecast features. Log a warning on failures."""
    scored = materialize(score_texts(records, scorer))
    failures, total, error = scored.agg(
        F.count("error"), F.count("*"), F.first("error", ignorenulls=True)
    ).first()
    if failures:
        log.warning(
            "The scorer failed on %d of %d texts, which count as neutral. First: %s",
            failures,
            total,
            error,
        )
    return scored.select(*records.columns, F.col("score").alias("sentiment"))


def _answers(
    scorer: Scorer, texts: list[str], retry_batch_size: int
) -> list[tuple[float, str | None]]:
    """Return a (score, error) pair per text. If the scorer raises, retry in sub-batches, then one text at a time.

    With sub-batches of sqrt(n) texts, one bad text costs about 2 * sqrt(n) extra calls, and a scorer that always
    raises costs n + sqrt(n).
    """
    try:
        scores = np.asarray(scorer(texts), dtype=float).reshape(len(texts)).tolist()
    except Exception as error:
        if len(texts) <= 1:
            return [
                (NEUTRAL_SCORE, f"{type(error).__name__}: {error}"[:_ERROR_LENGTH])
            ] * len(texts)
        sub_batches = (
            texts[start : start + retry_batch_size]
            for start in range(0, len(texts), retry_batch_size)
        )
        return [
            result
            for sub_batch in sub_batches
            for result in _answers(scorer, sub_batch, 1)
        ]
    return [
        (NEUTRAL_SCORE, "No score was given.") if math.isnan(score) else (score, None)
        for score in scores
    ]


def make_batch_scorer(score_fn: Callable[[str], float]) -> Scorer:
    """Wrap a single-text scoring function as a batch scorer."""

    def score_or_none(text: str) -> float | None:
        try:
            return score_fn(text)
        except Exception:
            return None

    return lambda texts: [score_or_none(text) for text in texts]


def letter_share(texts: list[str]) -> list[float | None]:
    """Score legibility as the fraction of characters that are ASCII letters, or None if there are no such letters."""
    non_letter_bytes = bytes(code for code in range(256) if not bytes([code]).isalpha())
    return [
        len(text.encode().translate(None, non_letter_bytes)) / len(text) or None
        for text in texts
    ]


class OnnxSentiment:
    """Scorer that returns a pretrained classifier's top-class probability, regardless of the predicted label.

    ``model_dir`` contains ``model.onnx`` and ``tokenizer.json``. Both are read on the driver and serialised with the
    job, so executors need no local copy; ONNX limits a single-file model to 2 GB. Each task loads them once.
    """

    def __init__(self, model_dir: str, batch_size: int = 32, max_tokens: int = 512):
        self.batch_size = batch_size
        self.max_tokens = max_tokens
        self._model = Path(model_dir, "model.onnx").read_bytes()
        self._tokenizer = Path(model_dir, "tokenizer.json").read_bytes()
        # Fail fast if the model cannot run, rather than failing on every text later.
        self([NO_DESCRIPTION])

    def __call__(self, texts: list[str]) -> np.ndarray:
        starts = range(0, len(texts), self.batch_size)
        return np.concatenate(
            [
                self._confidence(texts[start : start + self.batch_size])
                for start in starts
            ]
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_runtime"}

    @functools.cached_property
    def _runtime(self) -> tuple:
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self._tokenizer)
        tokenizer.enable_truncation(self.max_tokens)
        if tokenizer.padding is None:
            tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(self._model, options)

    def _confidence(self, texts: list[str]) -> np.ndarray:
        tokenizer, session = self._runtime
        encodings = tokenizer.encode_batch(texts)
        fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        inputs = {
            spec.name: np.array(
                [getattr(encoding, fields[spec.name]) for encoding in encodings],
                dtype=np.int64,
            )
            for spec in session.get_inputs()
        }
        logits = session.run(None, inputs)[0]
        return 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
