"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from playledger.sources.store import shared_dir


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    What is built on the result is not computed again when an executor is lost, and small results
    are known to be small, so Spark broadcasts them only then.
    """
    path = f"{shared_dir(frame.sparkSession)}/llm-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
