"""Streaming job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import fresh_path
from .stream_load import StreamLoad


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checkpointed classification stream over the hearings into a new target."""
    return StreamLoad(spark, data_dir, fresh_path(spark, "stream")).run()
