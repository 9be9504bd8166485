"""Persistence of fitted feature and model state on shared storage."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from vulncast.sources.store import TableVersions
from vulncast.sources.tables import create_literal_table


class NotFittedError(RuntimeError):
    """Raised when a model is used or saved before it has been fitted."""


def save_state(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Write ``state`` as a single JSON document under ``path``."""
    create_literal_table(spark, [(json.dumps(state),)], "value STRING").write.mode(
        "overwrite"
    ).text(f"{path}/state")


def load_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the state written by `save_state`."""
    return json.loads(spark.read.text(f"{path}/state").first().value)


@contextmanager
def new_save(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new model version directory under ``path`` and commit it on success.

    The previous version stays current until all artifacts have been written.
    """
    versions = TableVersions(spark, path)
    next_version = versions.latest() + 1
    yield versions.path(next_version)
    versions.commit(next_version)


def latest_model_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed model version under ``path``."""
    versions = TableVersions(spark, path)
    latest_version = versions.latest()
    if latest_version < 0:
        raise NotFittedError(f"No trained model has been saved in {path}.")
    return versions.path(latest_version)
