"""Versioned model storage. Each training run adds a version, and scoring loads the current one."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from careloom.storage import Location


@contextmanager
def new_version(spark: SparkSession, model_dir: str) -> Iterator[str]:
    """Yield the path for a new model version, and mark it as current if the block succeeds."""
    version = uuid.uuid4().hex
    yield f"{model_dir}/{version}"
    Location(spark, f"{model_dir}/current.json").write_json({"version": version})


def get_current_version_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the last successfully saved model version."""
    metadata = Location(spark, f"{model_dir}/current.json").read_json()
    if metadata is None:
        raise FileNotFoundError(f"No model has been trained into {model_dir}.")
    return f"{model_dir}/{metadata['version']}"
