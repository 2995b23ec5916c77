"""Running a streaming query over everything that has landed, then stopping.

Used by jobs and tests that need the state "after the whole table": the query
processes all available input (resuming from its checkpoint if one exists)
and stops.  Output folders live under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from transitflow.session import checkpoint_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sink tables and checkpoints."""
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def drain(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
