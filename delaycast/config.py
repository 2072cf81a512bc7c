"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Label given to an origin station the region map does not know.  It is the
#: relay's original spelling, kept so dashboards built on it keep working.
DEFAULT_REGION = "unkown"

#: Fixed offset between the feed's local wall-clock times and UTC (summer time).
LOCAL_OFFSET_HOURS = 2

#: Zone used by the zone-aware time conversion.
LOCAL_ZONE = "Europe/Rome"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for lineage cuts, models and stream state.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or the one
    given to ``SparkContext.setCheckpointDir``).  Nothing machine-local is used, so
    work written there survives the loss of any executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
