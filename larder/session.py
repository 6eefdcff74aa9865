"""Session-level settings the jobs read: run timestamp and checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Optional session setting that pins the run timestamp (ISO text), so a rerun or
# backfill can stamp rows with the same load time.
RUN_TIMESTAMP_CONF = "larder.run.timestamp"


def run_timestamp(spark: SparkSession) -> str:
    """The run's timestamp as ISO text: the pinned setting, else now (UTC)."""
    pinned = spark.conf.get(RUN_TIMESTAMP_CONF, None)
    if pinned:
        return pinned
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return now.isoformat(sep=" ")


def timestamp_literal(ts: str) -> Column:
    """A ``timestamp_ntz`` literal for one run: the same value on every row."""
    return F.lit(ts).cast("timestamp_ntz")


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A job's folder for one source; a later session that has the same checkpoint folder finds it again."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{_configured_dir(spark) or ensure_checkpoint_dir(spark)}/jobs/{job}-{source}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return it.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is used when present.  Only a local session without the setting (tests,
    a laptop) gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-checkpoint-"))
    return sc.getCheckpointDir()
